"""SQL equivalents of the queries in `namewatch.queries.monitoring`."""

from namewatch.queries.data_sql import LISTINGS, SUBSCRIPTIONS, utc_timestamp_sql

FEED_HEALTH_DAILY = f"""
WITH {LISTINGS}
SELECT url, {utc_timestamp_sql("fetched_at")}::DATE AS fetch_day, count(*) AS fetches, count(*) FILTER (NOT downloaded) AS failed,
       count(fault) AS unparsable, sum(posts_parsed)::BIGINT AS posts_parsed,
       sum(posts_kept)::BIGINT AS posts_kept, avg((NOT downloaded)::INT) AS failure_rate
FROM yields GROUP BY ALL"""

FEED_OUTAGES = """
WITH attempts AS (
    SELECT *, lead(fetched_at) OVER feed AS next_at, row_number() OVER feed AS place,
           row_number() OVER (PARTITION BY url, failed ORDER BY fetched_at, fetch_id) AS place_among_like
    FROM (SELECT DISTINCT fetch_id, url, fetched_at, body IS NULL AS failed FROM feed_fetches)
    WINDOW feed AS (PARTITION BY url ORDER BY fetched_at, fetch_id))
SELECT url, arg_min(fetch_id, place) AS first_fetch_id, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, count(*) AS failures, last(next_at ORDER BY place) AS recovered_at
FROM attempts WHERE failed GROUP BY url, place - place_among_like"""

LISTING_TURNOVER = f"""
WITH {LISTINGS},
compared AS (
    SELECT *, lag(fetch_id) OVER feed AS previous_fetch_id, coalesce(lag(ids) OVER feed, []) AS previous
    FROM (SELECT fetch_id, url, fetched_at, list(DISTINCT post_id) AS ids
          FROM parsed WHERE post_id IS NOT NULL GROUP BY ALL)
    WINDOW feed AS (PARTITION BY url ORDER BY fetched_at, fetch_id))
SELECT fetch_id, url, previous_fetch_id, len(ids) AS n_posts,
       len(ids) - len(list_intersect(ids, previous)) AS n_new,
       len(previous) - len(list_intersect(ids, previous)) AS n_dropped,
       previous_fetch_id IS NOT NULL AND n_new = n_posts AS possible_gap
FROM compared"""

POLLING_ADVICE = f"""
SELECT url, listings, new_posts, gaps, span / (listings - 1) AS polled_hours,
       span / nullif(new_posts, 0) * longest / 2 AS advised_hours
FROM (SELECT url, count(*) AS listings, sum(n_new) FILTER (previous_fetch_id IS NOT NULL)::BIGINT AS new_posts,
             count(*) FILTER (possible_gap) AS gaps, max(n_posts) AS longest,
             (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 3600e6 AS span
      FROM ({LISTING_TURNOVER}) JOIN (SELECT DISTINCT fetch_id, fetched_at FROM feed_fetches) USING (fetch_id)
      GROUP BY url)
WHERE listings > 1"""

SUBSCRIPTION_AUDIT = f"""
WITH {SUBSCRIPTIONS},
listed AS (
    SELECT url, count(*) AS entries, count(DISTINCT file_path) AS files,
           count(DISTINCT file_path) FILTER (times > 1) AS repeats
    FROM (SELECT *, count(*) OVER (PARTITION BY url, file_path) AS times FROM subscriptions WHERE is_valid)
    GROUP BY url),
fetched AS (SELECT url, count(DISTINCT fetch_id) AS attempts, count(body) AS bodies FROM feed_fetches GROUP BY url)
SELECT url, coalesce(entries, 0) AS subscriptions, coalesce(files, 0) AS n_files,
       coalesce(repeats, 0) AS files_with_repeats, coalesce(attempts, 0) AS fetches,
       CASE WHEN entries IS NULL THEN 'unsubscribed' WHEN attempts IS NULL THEN 'never_fetched'
            WHEN bodies = 0 THEN 'never_downloaded' ELSE 'active' END AS status
FROM listed FULL JOIN fetched USING (url)"""

LISTING_SCHEMA_PROFILE = """
WITH RECURSIVE bodies AS (SELECT DISTINCT fetch_id, url, fetched_at, body FROM feed_fetches WHERE body IS NOT NULL),
nodes(fetch_id, path, node) AS (
    SELECT fetch_id, '$', try_cast(body AS JSON) FROM bodies
    UNION ALL
    SELECT fetch_id, nodes.path || if(json_type(node) = 'ARRAY', '[]', '.' || member.key), member.value
    FROM nodes, json_each(node) AS member WHERE json_type(node) IN ('ARRAY', 'OBJECT'))
SELECT path,
       CASE WHEN node IS NULL THEN 'invalid'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
       count(*) AS n_values, count(DISTINCT fetch_id) AS n_fetches, count(DISTINCT url) AS n_feeds,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes JOIN bodies USING (fetch_id) GROUP BY ALL"""
