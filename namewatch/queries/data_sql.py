"""Shared expressions and common table expressions (CTEs) for the reference SQL.

The SQL targets DuckDB and favours simplicity over scalability, so that it serves as an
independent check of the Spark code.
"""

SEPARATORS = r"'[ \t\n\x0B\f\r]+'"
IS_VALID_POST = (
    r"coalesce(title <> '' AND regexp_matches(selftext, '[^\x00-\x20]'), false)"
)
POST_TEXT = "title || ' ' || selftext"
POST_LENGTH = (
    r"length(regexp_replace(title || selftext, '[\x{10000}-\x{10FFFF}]', '..', 'g'))"
)
TYPES = "['Person', 'Organization', 'University', 'Place', 'Technology', 'ProgrammingLanguage']"

# Emulate UTF-16 ordering, where U+E000 to U+FFFF sort after all supplementary characters.
RANKING_ORDER = "n DESC, " + ", ".join(
    rf"regexp_replace({column}, '([\x{{E000}}-\x{{FFFF}}])', chr(1114111) || '\1', 'g')"
    for column in ("entity_type", "entity_name")
)

_TEXT_LIKE_JSON_TYPES = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"


def pieces(text: str) -> str:
    return f"regexp_extract_all({text}, '[^ \\t\\n\\x0B\\f\\r]+')"


def distinct_tokens_sql(text: str = POST_TEXT) -> str:
    return f"list_distinct({pieces(f'lower({text})')})"


def trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def utc_timestamp_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def typed_entries_sql(source: str) -> str:
    """Build SQL that parses entities from type_label and raw_name in `source`, skipping blanks and comments."""
    return f"""
    SELECT * FROM (
        SELECT *, NOT coalesce(list_contains({TYPES}, type_label), false) AS type_defaulted,
               if(type_defaulted, 'Person', type_label) AS entity_type, {trim_sql("raw_name")} AS entity_name
        FROM {source})
    WHERE entity_name <> '' AND entity_name NOT LIKE '#%'"""


def matching_ctes(posts: str = "posts", dictionary: str = "entities") -> str:
    """Build the `tokens`, `mentions` and `detections` CTEs, each with all columns of `posts`."""
    return f"""
tokens AS (SELECT *, unnest({distinct_tokens_sql()}) AS name FROM {posts} WHERE {IS_VALID_POST}),
mentions AS (SELECT * FROM tokens WHERE name IN (SELECT lower(entity_name) FROM {dictionary})),
detections AS (SELECT * FROM tokens JOIN {dictionary} ON name = lower(entity_name))"""


def _subscription_field_sql(key: str) -> str:
    value = trim_sql(f"json_extract_string(element, '$.{key}')")
    return f"if(json_type(element, '$.{key}') IN {_TEXT_LIKE_JSON_TYPES}, nullif({value}, ''), NULL) AS {key}"


CURRENT_POSTS = """
current_posts AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)"""

ENTRIES = f"entries AS ({typed_entries_sql('gazetteer')})"

SUBSCRIPTIONS = f"""
lists AS (
    SELECT file_path, file_text, if(json_valid(file_text), file_text, NULL)::JSON AS document,
           coalesce(json_type(document) = 'ARRAY', false) AS is_array
    FROM subscription_files),
elements AS (
    SELECT file_path, unnest(items) AS element, (generate_subscripts(items, 1) - 1)::INT AS pos
    FROM (SELECT file_path, json_extract(document, '$[*]') AS items FROM lists WHERE is_array)),
subscriptions AS (
    SELECT file_path, pos, {_subscription_field_sql("name")}, {_subscription_field_sql("url")},
           name IS NOT NULL AND url IS NOT NULL AS is_valid
    FROM elements)"""

LISTINGS = f"""
fetches AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document,
           CASE WHEN NOT json_valid(body) THEN 'invalid_json'
                WHEN json_type(document, '$.data.children') NOT IN ('ARRAY', 'NULL') THEN 'children_not_array'
           END AS fault
    FROM (SELECT DISTINCT * FROM feed_fetches)),
children AS (
    SELECT *, json_type(child, '$.data.title') AS title_type, json_type(child, '$.data.selftext') AS body_type,
           CASE WHEN title_type IS NULL OR body_type IS NULL THEN 'missing_field'
                WHEN title_type NOT IN {_TEXT_LIKE_JSON_TYPES} OR body_type NOT IN {_TEXT_LIKE_JSON_TYPES} THEN 'wrong_type'
           END AS reason
    FROM (SELECT fetch_id, url, fetched_at, unnest(items) AS child, (generate_subscripts(items, 1) - 1)::INT AS pos
          FROM (SELECT *, json_extract(document, '$.data.children[*]') AS items FROM fetches))),
parsed AS (
    SELECT fetch_id, pos, url, fetched_at,
           if(json_type(child, '$.data.id') = 'VARCHAR', json_extract_string(child, '$.data.id'), NULL) AS post_id,
           json_extract_string(child, '$.data.title') AS title,
           json_extract_string(child, '$.data.selftext') AS selftext
    FROM children WHERE reason IS NULL),
rejects AS (
    SELECT fetch_id, pos, url, reason FROM children WHERE reason IS NOT NULL
    UNION ALL SELECT fetch_id, -1, url, fault FROM fetches WHERE fault IS NOT NULL),
yields AS (
    SELECT fetch_id, url, fetched_at, body IS NOT NULL AS downloaded, fault,
           (SELECT count(*) FROM parsed p WHERE p.fetch_id = f.fetch_id) AS posts_parsed,
           (SELECT count(*) FROM parsed p WHERE p.fetch_id = f.fetch_id AND {IS_VALID_POST}) AS posts_kept,
           (SELECT sum({POST_LENGTH}) FROM parsed p WHERE p.fetch_id = f.fetch_id AND {IS_VALID_POST}) AS chars,
           (SELECT count(*) FROM rejects r WHERE r.fetch_id = f.fetch_id) AS rejected
    FROM fetches f)"""

FOLDERS = f"""
manifest(file_no, file_name, entity_type) AS (
    VALUES (1, 'people.txt', 'Person'), (2, 'universities.txt', 'University'),
           (3, 'languages.txt', 'ProgrammingLanguage'), (4, 'organizations.txt', 'Organization'),
           (5, 'places.txt', 'Place')),
folder_lines AS (
    SELECT entities_dir, file_no, file_name, entity_type, generate_subscripts(lines, 1) AS line_no,
           {trim_sql("unnest(lines)")} AS entity_name
    FROM (SELECT *, regexp_split_to_array(file_text, '[\\r\\n]') AS lines
          FROM dictionary_files JOIN manifest USING (file_name))),
folders AS (SELECT * FROM folder_lines WHERE entity_name <> '' AND entity_name NOT LIKE '#%'),
current_folder AS (SELECT * FROM folders WHERE entities_dir = 'dict/current')"""

# Aggregate expressions over the `yields` CTE.
STATISTICS = """
    count(*) FILTER (downloaded) AS feeds_success, count(*) FILTER (NOT downloaded) AS feeds_failed,
    coalesce(sum(posts_parsed), 0)::BIGINT AS posts_success,
    coalesce(sum(posts_parsed - posts_kept), 0)::BIGINT AS posts_filtered,
    coalesce(sum(chars) // nullif(sum(posts_kept), 0), 0)::BIGINT AS avg_chars"""

# Requires the `mentions` CTE.
PAIRS = """
members AS (SELECT DISTINCT post_id, name FROM mentions),
support AS (SELECT name, count(*) AS n FROM members GROUP BY name),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS n_both,
           (SELECT n FROM support WHERE name = a.name) AS n_a, (SELECT n FROM support WHERE name = b.name) AS n_b
    FROM members a JOIN members b ON a.post_id = b.post_id AND a.name < b.name
    GROUP BY a.name, b.name HAVING count(*) >= 2)"""

# Defines the `hits` CTE: valid posts joined to the gazetteer entries they mention, as of capture time.
HITS_AS_OF_CAPTURE = f"""
changes AS (
    SELECT *, lead(since) OVER (PARTITION BY entry_id ORDER BY since NULLS FIRST, edit_id) AS until
    FROM (SELECT entry_id, type_label, raw_name, edit_kind, edited_at AS since, edit_id
          FROM gazetteer_edits WHERE edit_kind IN ('put', 'delete')
          UNION SELECT entry_id, type_label, raw_name, 'put', NULL, NULL FROM gazetteer)),
versions AS ({typed_entries_sql("changes")} AND edit_kind = 'put'),
{matching_ctes("posts", "versions")},
hits AS (SELECT * FROM detections WHERE coalesce(since <= fetched_at, true) AND coalesce(fetched_at < until, true))"""
