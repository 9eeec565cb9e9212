"""SQL equivalents of the queries in `namewatch.queries.stored`."""

from namewatch.queries.data_sql import (
    CURRENT_POSTS,
    FOLDERS,
    IS_VALID_POST,
    LISTINGS,
    TYPES,
    matching_ctes,
    distinct_tokens_sql,
    trim_sql,
    utc_timestamp_sql,
)

LAND_FEED_POSTS = f"""
WITH {LISTINGS}
SELECT {utc_timestamp_sql("fetched_at")}::DATE AS fetch_day, count(*) AS fetches, count(*) FILTER (NOT downloaded) AS fetches_failed,
       sum(posts_kept)::BIGINT AS posts_written, sum(posts_parsed - posts_kept)::BIGINT AS posts_filtered,
       sum(rejected)::BIGINT AS quarantined
FROM yields GROUP BY ALL"""

UPSERT_POSTS = f"""
WITH {CURRENT_POSTS}, {LISTINGS},
versions AS (
    SELECT post_id, feed_url, fetched_at, title, selftext, true AS stored, 0 AS fetch_id, 0 AS pos FROM current_posts
    UNION ALL SELECT post_id, url, fetched_at, title, selftext, false, fetch_id, pos
    FROM parsed WHERE post_id IS NOT NULL)
SELECT post_id, feed_url, fetched_at, title, selftext,
       CASE WHEN stored THEN 'unchanged' WHEN bool_or(stored) OVER (PARTITION BY post_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM versions
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, stored DESC, fetch_id DESC, pos DESC) = 1"""

REFRESH_FEED_SNAPSHOTS = """
SELECT url, last(fetch_id ORDER BY fetched_at, fetch_id) AS last_fetch_id, max(fetched_at) AS last_fetched_at,
       last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (body IS NOT NULL) AS good_fetch_id,
       last(body ORDER BY fetched_at, fetch_id) FILTER (body IS NOT NULL) AS good_body,
       last(body IS NULL ORDER BY fetched_at, fetch_id) AS is_stale
FROM feed_fetches GROUP BY url"""

INCREMENTAL_ENTITY_COUNTS = f"""
WITH {matching_ctes()}
SELECT entity_type, entity_name, count(*) AS n, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at, count(DISTINCT date_trunc('week', {utc_timestamp_sql("fetched_at")})) AS batches
FROM detections GROUP BY ALL"""

RECOUNT_AFTER_DICTIONARY_CHANGE = f"""
WITH {FOLDERS}, {matching_ctes("posts", "folders")}
SELECT entity_type, entity_name, count(*) FILTER (entities_dir = 'dict/current') AS n_before,
       count(*) FILTER (entities_dir = 'dict/next') AS n_after,
       CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed'
            WHEN n_before = n_after THEN 'same' ELSE 'changed' END AS effect
FROM detections WHERE entities_dir IN ('dict/current', 'dict/next') GROUP BY entity_type, entity_name"""

MERGE_GAZETTEER_EDITS = """
WITH deciding AS (
    SELECT * FROM gazetteer_edits WHERE edit_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT entry_id, d.type_label, d.raw_name, alias_of, edit_id AS last_edit_id
FROM deciding d LEFT JOIN gazetteer USING (entry_id) WHERE edit_kind = 'put'
UNION ALL SELECT entry_id, type_label, raw_name, alias_of, NULL FROM gazetteer ANTI JOIN deciding USING (entry_id)"""

PUBLISH_DICTIONARY_FOLDER = f"""
WITH files(entity_type, file) AS (
    VALUES ('Person', 'people.txt'), ('University', 'universities.txt'), ('ProgrammingLanguage', 'languages.txt'),
           ('Organization', 'organizations.txt'), ('Place', 'places.txt')),
typed AS (
    SELECT entry_id, if(type_label IN {TYPES}, type_label, 'Person') AS entity_type,
           {trim_sql("raw_name")} AS entity_name
    FROM ({MERGE_GAZETTEER_EDITS})),
judged AS (
    SELECT *, CASE WHEN coalesce(entity_name, '') = '' OR starts_with(entity_name, '#') THEN 'no_name'
                   WHEN contains(entity_name, chr(10)) OR contains(entity_name, chr(13)) THEN 'line_break'
                   WHEN file IS NULL THEN 'no_file' ELSE 'written' END AS status
    FROM typed LEFT JOIN files USING (entity_type))
SELECT entry_id, entity_type, entity_name, status, if(status = 'written', file, NULL) AS file_name,
       if(status = 'written', row_number() OVER (PARTITION BY status, file ORDER BY entry_id), NULL) AS line_no
FROM judged"""

EXPORT_TAGGED_POSTS = f"""
WITH {CURRENT_POSTS}, {matching_ctes("current_posts")},
tagged AS (SELECT DISTINCT post_id, '[' || entity_type || '] ' || entity_name AS tag FROM detections)
SELECT post_id, feed_url, {utc_timestamp_sql("created_at")}::DATE AS created_day, count(tag)::INT AS n_tags,
       coalesce(string_agg(tag, '; ' ORDER BY tag), '') AS tags
FROM current_posts LEFT JOIN tagged USING (post_id) WHERE {IS_VALID_POST} GROUP BY ALL"""

BUILD_ENTITY_INDEX = f"""
WITH {CURRENT_POSTS}, {matching_ctes("current_posts")}
SELECT name, row_number() OVER (PARTITION BY name ORDER BY created_at DESC NULLS LAST, post_id) AS post_no,
       post_id, feed_url, list_contains({distinct_tokens_sql("title")}, name) AS in_title
FROM mentions"""
