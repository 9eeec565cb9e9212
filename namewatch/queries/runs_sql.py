"""SQL equivalents of the queries in `namewatch.queries.runs`."""

from namewatch.queries.data_sql import (
    FOLDERS,
    LISTINGS,
    RANKING_ORDER,
    STATISTICS,
    SUBSCRIPTIONS,
    TYPES,
    matching_ctes,
)

_RUN = f"""{SUBSCRIPTIONS}, {LISTINGS},
last_yields AS (
    SELECT * FROM yields QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1),
readings AS (
    SELECT file_path, pos, name, url, fetch_id, coalesce(downloaded, false) AS downloaded, fault, chars, rejected,
           coalesce(posts_parsed, 0) AS posts_parsed, coalesce(posts_kept, 0) AS posts_kept
    FROM subscriptions LEFT JOIN last_yields USING (url) WHERE is_valid),
run_posts AS (SELECT file_path, title, selftext FROM readings JOIN parsed USING (fetch_id)),
figures AS (
    SELECT {STATISTICS}, coalesce(sum(rejected) FILTER (fault IS NULL), 0)::BIGINT AS children_rejected
    FROM readings)"""

_RANKED_RUN = f"""{_RUN}, {FOLDERS}, {matching_ctes("run_posts", "current_folder")},
ranking AS (
    SELECT row_number() OVER (ORDER BY {RANKING_ORDER}) AS rank, *
    FROM (SELECT entity_type, entity_name, count(*) AS n FROM detections GROUP BY ALL))"""

FEED_ENTITY_RANKING = f"""
WITH {_RANKED_RUN}
SELECT *, '[' || entity_type || '] ' || entity_name || ': ' || n || ' apariciones' AS line FROM ranking"""

FEED_PROCESSING_STATS = f"""
WITH {_RUN}
SELECT feeds_success, feeds_failed, posts_success, feeds_failed AS posts_failed, posts_filtered, avg_chars,
       children_rejected
FROM figures"""

TOP_ENTITIES_REPORT = f"""
WITH {_RANKED_RUN},
report AS (
    SELECT if(
        feeds_success + feeds_failed = 0,
        ['Error: No valid subscriptions found'],
        ['Feeds descargados exitosamente: ' || feeds_success, 'Feeds fallidos: ' || feeds_failed,
         'Posts descargados exitosamente: ' || posts_success, 'Posts fallidos: ' || feeds_failed,
         'Posts filtrados (vacíos/nulos): ' || posts_filtered, 'Largo promedio en posts: ' || avg_chars]
        || if(posts_success = posts_filtered, ['Error: No valid posts downloaded after filtering'], [])) AS lines
    FROM figures)
SELECT generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM report
UNION ALL
SELECT (6 + rank)::INT, '[Type=' || entity_type || '] ' || entity_name || ': ' || n || ' apariciones'
FROM ranking WHERE rank <= 10"""

ENTITY_TYPE_REPORT = f"""
WITH {_RANKED_RUN},
lines AS (
    SELECT generate_subscripts(labels, 1)::INT AS line_no, unnest(labels) AS label
    FROM (SELECT ['total'] || {TYPES} AS labels))
SELECT line_no, label AS entity_type,
       (SELECT count(*) FROM detections d WHERE label IN ('total', d.entity_type)) AS n
FROM lines"""

RANKING_PER_DICTIONARY = f"""
WITH {_RUN}, {FOLDERS}, {matching_ctes("run_posts", "folders")}
SELECT entities_dir, row_number() OVER (PARTITION BY entities_dir ORDER BY {RANKING_ORDER}) AS rank,
       entity_type, entity_name, n
FROM (SELECT entities_dir, entity_type, entity_name, count(*) AS n FROM detections GROUP BY ALL)"""

FEED_STATUS = f"""
WITH {_RUN}
SELECT file_path, pos, name, url, fetch_id, if(downloaded, 'ok', 'failed') AS status, posts_parsed, posts_kept
FROM readings"""

RUN_OUTCOMES_PER_FILE = f"""
WITH {_RUN},
per_file AS (
    SELECT file_path, file_text, is_array, {STATISTICS}
    FROM lists LEFT JOIN readings USING (file_path) GROUP BY ALL)
SELECT file_path,
       CASE WHEN file_text IS NULL THEN 'file_not_found' WHEN NOT is_array THEN 'invalid_json'
            WHEN feeds_success + feeds_failed = 0 THEN 'no_subscriptions'
            WHEN posts_success = posts_filtered THEN 'no_posts' ELSE 'ok' END AS outcome,
       (SELECT count(*) FROM subscriptions s WHERE s.file_path = f.file_path AND NOT is_valid) AS malformed,
       feeds_success, feeds_failed, posts_success, posts_filtered, avg_chars
FROM per_file f"""

RUN_DIAGNOSTICS = f"""
WITH {_RUN},
messages(file_path, message) AS (
    SELECT file_path, 'Error: Could not load ' || file_path || ' - '
                      || if(file_text IS NULL, 'file not found', 'invalid JSON format')
    FROM lists WHERE NOT is_array
    UNION ALL SELECT file_path, 'Warning: Skipping malformed subscription (missing ''name'' or ''url'' field)'
    FROM subscriptions WHERE NOT is_valid
    UNION ALL SELECT file_path, 'Warning: Failed to download from ''' || name || ''' (' || url || ')'
    FROM readings WHERE NOT downloaded
    UNION ALL SELECT file_path, 'Warning: Failed to parse posts from ''' || name || ''' (' || url || ')'
    FROM readings JOIN rejects USING (fetch_id, url)
    UNION ALL SELECT file_path, 'Error: No valid subscriptions found'
    FROM lists ANTI JOIN readings USING (file_path)
    UNION ALL SELECT file_path, 'Error: No valid posts downloaded after filtering'
    FROM readings GROUP BY file_path HAVING sum(posts_kept) = 0)
SELECT file_path, message, lower(split_part(message, ':', 1)) AS severity, count(*) AS n
FROM messages GROUP BY ALL"""

TOP_ENTITIES_PER_FILE = f"""
WITH {_RANKED_RUN}
SELECT file_path, (row_number() OVER (PARTITION BY file_path ORDER BY {RANKING_ORDER}))::INT AS rank,
       entity_type, entity_name, n
FROM (SELECT file_path, entity_type, entity_name, count(*) AS n FROM detections GROUP BY ALL)
QUALIFY rank <= 10"""
