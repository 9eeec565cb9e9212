"""Reference SQL for `namewatch.queries.archive`."""

from namewatch.queries.data_sql import (
    CURRENT_POSTS,
    ENTRIES,
    HITS_AS_OF_CAPTURE,
    IS_VALID_POST,
    POST_LENGTH,
    RANKING_ORDER,
    SEPARATORS,
    matching_ctes,
    pieces,
    distinct_tokens_sql,
)

_RANKING = f"""
SELECT row_number() OVER (ORDER BY {RANKING_ORDER}) AS rank, *
FROM (SELECT entity_type, entity_name, count(*) AS n FROM detections GROUP BY ALL)"""

FILTER_EMPTY_POSTS = f"SELECT post_id, fetched_at, title, selftext, {POST_LENGTH} AS n_chars FROM posts WHERE {IS_VALID_POST}"

POST_STATS_PER_FEED = f"""
SELECT feed_url, count(*) AS n_posts, count(*) FILTER (coalesce(title, '') = '') AS no_title,
       count(*) FILTER (title <> '' AND NOT {IS_VALID_POST}) AS no_body, count(*) FILTER ({IS_VALID_POST}) AS posts_kept,
       coalesce(sum({POST_LENGTH}) FILTER ({IS_VALID_POST}), 0)::BIGINT AS total_chars,
       total_chars // greatest(posts_kept, 1) AS avg_chars
FROM posts GROUP BY feed_url"""

POST_TOKENS = f"WITH {matching_ctes()} SELECT DISTINCT post_id, fetched_at, name AS token FROM tokens"

DETECT_ENTITIES = f"WITH {matching_ctes()} SELECT post_id, fetched_at, entity_type, entity_name FROM detections"

ENTITY_RANKING = f"WITH {matching_ctes()} {_RANKING}"

TOP_K_ENTITIES = f"""
WITH {matching_ctes()}
SELECT rank::INT AS rank, entity_type, entity_name, n,
       '[Type=' || entity_type || '] ' || entity_name || ': ' || n || ' apariciones' AS line
FROM ({_RANKING}) WHERE rank <= 10"""

COUNT_BY_TYPE = f"""
WITH {matching_ctes()}
SELECT entity_type, count(*) AS n FROM detections WHERE entity_type <> 'total' GROUP BY ALL
UNION ALL SELECT 'total', count(*) FROM detections"""

_ROLLUP_AGGREGATES = """
count(*) AS n, count(DISTINCT (entity_type, entity_name)) AS n_entities, count(DISTINCT post_id) AS n_posts
FROM detections"""

TYPE_HIERARCHY_ROLLUP = f"""
WITH {matching_ctes()}
SELECT 'type' AS tier, entity_type AS node, {_ROLLUP_AGGREGATES} GROUP BY node
UNION ALL
SELECT 'family', CASE entity_type WHEN 'University' THEN 'Organization' WHEN 'ProgrammingLanguage' THEN 'Technology'
                                  ELSE entity_type END AS node, {_ROLLUP_AGGREGATES} GROUP BY node
UNION ALL SELECT 'all', 'total', {_ROLLUP_AGGREGATES}"""

COUNT_GAZETTEER_ENTITIES = (
    f"WITH {ENTRIES}, {matching_ctes('posts', 'entries')} {_RANKING}"
)

AS_OF_ENTITY_COUNTS = f"""
WITH {HITS_AS_OF_CAPTURE} SELECT entity_type, entity_name, count(*) AS n FROM hits GROUP BY ALL"""

DOCUMENT_ENTITY_COUNTS = f"""
SELECT source, entity_type, entity_name, count(*) AS n
FROM (SELECT source, unnest({distinct_tokens_sql("text")}) AS name FROM documents) JOIN entities ON name = lower(entity_name)
GROUP BY ALL"""

LATEST_VERSION_RANKING = f"""
WITH {CURRENT_POSTS}, {matching_ctes()}
SELECT row_number() OVER (ORDER BY {RANKING_ORDER}) AS rank, *
FROM (SELECT entity_type, entity_name, count(DISTINCT c.post_id) AS n, count(*) AS n_raw
      FROM detections d LEFT JOIN current_posts c ON c.post_id = d.post_id AND c.fetched_at = d.fetched_at
      GROUP BY ALL)"""

ENTITY_OCCURRENCES = f"""
WITH {matching_ctes()}
SELECT name, count(*) AS n_rows, sum(in_title)::BIGINT AS title_hits, sum(in_body)::BIGINT AS body_hits,
       max(in_title + in_body) AS max_hits
FROM (SELECT name, len([t FOR t IN {pieces("lower(title)")} IF t = name]) AS in_title,
             len([t FOR t IN {pieces("lower(selftext)")} IF t = name]) AS in_body
      FROM mentions)
GROUP BY name"""


def _mark_word_boundaries(text: str) -> str:
    """Build SQL that collapses whitespace and marks possible name starts with a line feed and ends with a tab."""
    normalized = f"regexp_replace(lower({text}), {SEPARATORS}, ' ', 'g')"
    return rf"chr(10) || regexp_replace({normalized}, '([^\pL\p{{Nd}}_])', chr(9) || '\1' || chr(10), 'g') || chr(9)"


WHOLE_WORD_ENTITY_COUNTS = f"""
WITH {matching_ctes()},
texts AS MATERIALIZED (
    SELECT {_mark_word_boundaries("title")} AS head, {_mark_word_boundaries("selftext")} AS body FROM posts WHERE {IS_VALID_POST}),
phrases AS MATERIALIZED (SELECT *, {_mark_word_boundaries("entity_name")} AS phrase FROM entities WHERE entity_name <> '')
SELECT entity_type, entity_name, count(*) AS n,
       (SELECT count(*) FROM detections d
        WHERE d.entity_type = p.entity_type AND d.entity_name = p.entity_name) AS n_token
FROM texts JOIN phrases p ON contains(head, phrase) OR contains(body, phrase)
GROUP BY entity_type, entity_name"""

LONGEST_MATCH_SPANS = f"""
WITH RECURSIVE {ENTRIES},
names AS (SELECT DISTINCT {pieces("lower(entity_name)")} AS phrase FROM entries),
fields AS (
    SELECT post_id, fetched_at, unnest(['title', 'selftext']) AS field,
           {pieces("lower(unnest([title, selftext]))")} AS words
    FROM (SELECT DISTINCT * FROM posts WHERE {IS_VALID_POST})),
longest AS MATERIALIZED (
    SELECT post_id, fetched_at, field, place, arg_max(phrase, len(phrase)) AS phrase
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM fields)
    JOIN names ON words[place] = phrase[1] AND words[place:place + len(phrase) - 1] = phrase
    GROUP BY ALL),
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY post_id, fetched_at, field ORDER BY place) AS step FROM longest),
walk AS (
    SELECT *, true AS taken, place + len(phrase) AS free FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.*, n.place >= w.free, if(n.place >= w.free, n.place + len(n.phrase), w.free)
    FROM walk w JOIN numbered n
      ON n.post_id = w.post_id AND n.fetched_at = w.fetched_at AND n.field = w.field AND n.step = w.step + 1)
SELECT post_id, fetched_at, field, (place - 1)::INT AS start_token, len(phrase)::INT AS n_tokens,
       array_to_string(phrase, ' ') AS name
FROM walk WHERE taken"""
