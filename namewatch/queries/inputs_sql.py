"""SQL equivalents of the queries in `namewatch.queries.inputs`."""

from namewatch.queries.data_sql import ENTRIES, FOLDERS, LISTINGS, SUBSCRIPTIONS

_DESCRIPTION = "'[' || entity_type || '] ' || entity_name AS description"

PARSE_SUBSCRIPTIONS = f"WITH {SUBSCRIPTIONS} SELECT * FROM subscriptions"

PARSE_POSTS = (
    f"WITH {LISTINGS} SELECT fetch_id, pos, url, post_id, title, selftext FROM parsed"
)

PARSE_REJECTS = f"WITH {LISTINGS} SELECT * FROM rejects"

LOAD_DICTIONARY = f"""
WITH {FOLDERS}
SELECT entities_dir, row_number() OVER (PARTITION BY entities_dir ORDER BY file_no, line_no) AS entry_no,
       entity_type, entity_name, {_DESCRIPTION}
FROM folders"""

DICTIONARY_FILE_STATUS = f"""
WITH {FOLDERS},
checked AS (
    SELECT entities_dir, bool_or(found) AS found
    FROM (SELECT entities_dir, true AS found FROM dictionary_files UNION SELECT 'dict/absent', false) GROUP BY ALL)
SELECT c.entities_dir, m.file_name,
       CASE WHEN NOT found THEN 'no_folder'
            WHEN file_text IS NULL THEN 'missing' ELSE 'loaded' END AS status,
       (SELECT count(*) FROM folders e
        WHERE e.entities_dir = c.entities_dir AND e.file_name = m.file_name) AS entries,
       CASE status WHEN 'no_folder' THEN 'Error: entities directory ''' || c.entities_dir || ''' not found'
                   WHEN 'missing' THEN 'Warning: Could not load ' || c.entities_dir || '/' || m.file_name
       END AS message
FROM checked c JOIN manifest m ON true
LEFT JOIN dictionary_files f ON f.entities_dir = c.entities_dir AND f.file_name = m.file_name"""

LOAD_TYPED_ENTRIES = f"""
WITH {ENTRIES} SELECT entry_id, entity_type, entity_name, type_defaulted, {_DESCRIPTION} FROM entries"""
