"""Batch SQL queries that reproduce the final results of `namewatch.queries.streams`."""

from namewatch.queries.data_sql import (
    CURRENT_POSTS,
    FOLDERS,
    HITS_AS_OF_CAPTURE,
    LISTINGS,
    RANKING_ORDER,
    STATISTICS,
    SUBSCRIPTIONS,
    matching_ctes,
)

_MICROS_PER_HOUR = 3_600_000_000


def _window_start_sql(timestamp_expr: str, hours: int, periods_back: str = "0") -> str:
    period_micros = hours * _MICROS_PER_HOUR
    return f"make_timestamptz((epoch_us({timestamp_expr}) // {period_micros} - {periods_back}) * {period_micros})"


STREAM_FEED_ENTITY_COUNTS = f"""
WITH {SUBSCRIPTIONS}, {LISTINGS}, {FOLDERS},
subscribed AS (SELECT * FROM parsed WHERE url IN (SELECT url FROM subscriptions WHERE is_valid)),
{matching_ctes("subscribed", "current_folder")}
SELECT entity_type, entity_name, count(*) AS n FROM detections GROUP BY ALL"""

STREAM_PROCESSING_STATS = f"""
WITH {LISTINGS} SELECT {_window_start_sql("fetched_at", 1)} AS hour_start, {STATISTICS} FROM yields GROUP BY ALL"""

STREAM_NEW_MENTIONS = f"""
WITH {LISTINGS}, {matching_ctes("parsed")} SELECT DISTINCT url, post_id, name FROM mentions WHERE post_id IS NOT NULL"""

STREAM_FEED_ALERTS = """
WITH attempts AS (
    SELECT *, string_agg(mark, '') OVER (PARTITION BY url ORDER BY fetched_at, fetch_id ROWS 3 PRECEDING) AS recent
    FROM (SELECT DISTINCT fetch_id, url, fetched_at, if(body IS NULL, '-', '+') AS mark FROM feed_fetches))
SELECT fetch_id, url, fetched_at, if(mark = '-', 'down', 'recovered') AS alert
FROM attempts WHERE recent IN ('---', '+---', '---+')"""

STREAM_HOURLY_ENTITY_COUNTS = f"""
WITH {matching_ctes()}
SELECT {_window_start_sql("created_at", 1)} AS hour_start, entity_type, entity_name,
       count(*) FILTER (NOT late) AS n, count(*) FILTER (late) AS n_late
FROM (SELECT *, epoch_us(fetched_at) - epoch_us(created_at) > {24 * _MICROS_PER_HOUR} AS late FROM detections)
WHERE created_at IS NOT NULL GROUP BY ALL"""

STREAM_SLIDING_TOP_ENTITIES = f"""
WITH {matching_ctes()},
windowed AS (SELECT *, {_window_start_sql("fetched_at", 6, "unnest(range(4))")} AS window_start FROM detections)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY {RANKING_ORDER}))::INT AS rank,
       entity_type, entity_name, n
FROM (SELECT window_start, entity_type, entity_name, count(*) AS n FROM windowed GROUP BY ALL)
QUALIFY rank <= 10"""

STREAM_ENTITY_SESSIONS = f"""
WITH {matching_ctes()},
gaps AS (
    SELECT feed_url, name, post_id, created_at,
           epoch_us(created_at)
               - lag(epoch_us(created_at)) OVER (PARTITION BY feed_url, name ORDER BY created_at) AS gap
    FROM mentions WHERE created_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > {6 * _MICROS_PER_HOUR}) OVER (PARTITION BY feed_url, name ORDER BY created_at) AS breaks
    FROM gaps)
SELECT feed_url, name, min(created_at) AS first_at, max(created_at) AS last_at, count(DISTINCT post_id) AS n_posts
FROM numbered GROUP BY feed_url, name, breaks"""

STREAM_CURRENT_ENTITY_COUNTS = f"""
WITH {CURRENT_POSTS}, {matching_ctes("current_posts")}
SELECT feed_url, name, count(*) AS n_posts FROM mentions GROUP BY ALL"""

STREAM_LIVE_GAZETTEER_COUNTS = f"""
WITH {HITS_AS_OF_CAPTURE} SELECT entry_id, count(*) AS n, max(fetched_at) AS last_hit_at FROM hits GROUP BY ALL"""
