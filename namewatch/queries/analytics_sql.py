"""Reference SQL for `namewatch.queries.analytics`."""

from namewatch.queries.data_sql import (
    CURRENT_POSTS,
    IS_VALID_POST,
    PAIRS,
    RANKING_ORDER,
    matching_ctes,
    utc_timestamp_sql,
)

_TOTAL_POST_COUNT = f"(SELECT count(DISTINCT post_id) FROM posts WHERE {IS_VALID_POST})"

TOP_ENTITIES_PER_FEED = f"""
WITH {matching_ctes()}
SELECT feed_url, (row_number() OVER (PARTITION BY feed_url ORDER BY {RANKING_ORDER}))::INT AS rank,
       entity_type, entity_name, n, n / sum(n) OVER (PARTITION BY feed_url) AS share
FROM (SELECT feed_url, entity_type, entity_name, count(*) AS n FROM detections GROUP BY ALL)
QUALIFY rank <= 10"""


def _type_count_sql(entity_type: str) -> str:
    return f"(SELECT count(*) FROM detections d WHERE d.feed_url = p.feed_url AND entity_type = '{entity_type}')"


FEED_TYPE_PROFILE = f"""
WITH {matching_ctes()}
SELECT feed_url, count(*) FILTER ({IS_VALID_POST}) AS posts_kept, count(tagged) AS posts_tagged,
       posts_tagged / nullif(posts_kept, 0) AS coverage,
       {_type_count_sql("Person")} AS people, {_type_count_sql("Organization")} AS organizations,
       {_type_count_sql("University")} AS universities, {_type_count_sql("Place")} AS places,
       {_type_count_sql("Technology")} AS technologies, {_type_count_sql("ProgrammingLanguage")} AS languages
FROM posts p LEFT JOIN (SELECT DISTINCT post_id, fetched_at, true AS tagged FROM mentions) USING (post_id, fetched_at)
GROUP BY feed_url"""

DISTINCTIVE_ENTITIES_PER_FEED = f"""
WITH {matching_ctes()},
scored AS (
    SELECT *, n_posts * ln((SELECT count(DISTINCT feed_url) FROM mentions) / n_feeds) AS score
    FROM (SELECT feed_url, name, count(DISTINCT post_id) AS n_posts, count(*) OVER (PARTITION BY name) AS n_feeds
          FROM mentions GROUP BY feed_url, name))
SELECT feed_url, (row_number() OVER (PARTITION BY feed_url ORDER BY round(score, 9) DESC, name))::INT AS rank,
       name, n_posts, n_feeds, score
FROM scored WHERE score > 0 QUALIFY rank <= 5"""

DAILY_ENTITY_TREND = f"""
WITH {matching_ctes()},
days AS (
    SELECT name, {utc_timestamp_sql("created_at")}::DATE AS created_day, count(DISTINCT post_id) AS n_posts
    FROM mentions WHERE created_at IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(e.n_posts), 0)::BIGINT FROM days e
               WHERE e.name = d.name AND d.created_day - e.created_day BETWEEN 1 AND 7) AS prior_week
    FROM days d)
SELECT *, n_posts >= 3 AND 7 * n_posts >= 4 * prior_week
          AND created_day - (SELECT min(created_day) FROM days) >= 7 AS is_burst
FROM compared"""

WEEKLY_RANK_MOVEMENT = f"""
WITH {matching_ctes()},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY {RANKING_ORDER}) AS rank
    FROM (SELECT date_trunc('week', {utc_timestamp_sql("created_at")})::DATE AS week_start, entity_type, entity_name, count(*) AS n
          FROM detections WHERE created_at IS NOT NULL GROUP BY ALL))
SELECT r.*, p.rank AS previous_rank, p.rank - r.rank AS places_gained
FROM ranked r LEFT JOIN ranked p
  ON p.week_start = r.week_start - 7 AND p.entity_type = r.entity_type AND p.entity_name = r.entity_name"""

ENTITY_SPREAD = f"""
WITH {matching_ctes()}
SELECT *, row_number() OVER (PARTITION BY name ORDER BY first_at, feed_url) AS arrival_no,
       (epoch_us(first_at) - min(epoch_us(first_at)) OVER (PARTITION BY name)) // 1000000 AS lag_seconds
FROM (SELECT name, feed_url, min(created_at) AS first_at FROM mentions WHERE created_at IS NOT NULL GROUP BY ALL)"""

ENTITY_ENGAGEMENT = f"""
WITH {CURRENT_POSTS}, {matching_ctes("current_posts")}
SELECT name, count(*) AS n_posts, sum(score)::BIGINT AS total_score, median(score::DOUBLE) AS median_score,
       first(post_id ORDER BY score DESC, post_id) FILTER (score IS NOT NULL) AS top_post_id
FROM mentions GROUP BY name"""

AUTHOR_CONCENTRATION = f"""
WITH {matching_ctes()}
SELECT name, sum(n)::BIGINT AS n_posts, count(*) AS n_authors,
       first(author ORDER BY n DESC, author) AS top_author, max(n) / sum(n) AS top_share
FROM (SELECT name, author, count(DISTINCT post_id) AS n FROM mentions WHERE author IS NOT NULL GROUP BY ALL)
GROUP BY name"""

ENTITY_COOCCURRENCE = f"""
WITH {matching_ctes()}, {PAIRS} SELECT *, n_both * {_TOTAL_POST_COUNT} / (n_a * n_b) AS lift FROM pairs"""

ENTITY_ASSOCIATION_RULES = f"""
WITH {matching_ctes()}, {PAIRS},
premises AS (
    SELECT *, count(*) OVER (PARTITION BY names) AS n_premise
    FROM (SELECT post_id, [name] AS names FROM members
          UNION ALL SELECT post_id, [a.name, b.name] FROM members a JOIN members b USING (post_id)
          WHERE a.name < b.name)),
rules AS (
    SELECT array_to_string(names, ' ') AS premise, name AS conclusion, n_premise, count(*) AS n_all
    FROM premises JOIN members USING (post_id) WHERE NOT list_contains(names, name) GROUP BY ALL)
SELECT rules.*, n_all / n_premise AS confidence, n_all / n_premise * {_TOTAL_POST_COUNT} / n AS lift
FROM rules JOIN support ON name = conclusion
WHERE n_all >= 3 AND 5000 * n_all >= {_TOTAL_POST_COUNT} AND 5 * n_all >= n_premise"""
