"""Reference SQL for `namewatch.queries.graphs`."""

from namewatch.queries.data_sql import CURRENT_POSTS, ENTRIES, PAIRS, matching_ctes

_GRAPH = f"{ENTRIES}, {matching_ctes('posts', 'entries')}, {PAIRS}"


def _chains(edges_sql: str) -> str:
    """Build the `chains` CTE, which traverses the (id, parent) rows of `edges_sql` one hop at a time."""
    return f"""
links(id, parent) AS ({edges_sql}),
walks AS (
    SELECT id, [id] AS path, parent FROM links
    UNION ALL SELECT w.id, w.path || [l.id], l.parent
    FROM walks w JOIN links l ON l.id = w.parent WHERE NOT list_contains(w.path, l.id)),
chains AS (
    SELECT id, CASE WHEN parent IS NULL THEN 'ok' WHEN list_contains(path, parent) THEN 'loop'
                    ELSE 'dangling' END AS status,
           if(status = 'loop', list_min(path[list_position(path, parent):]), path[-1]) AS root,
           if(status = 'loop', NULL, len(path) - 1)::INT AS hops
    FROM walks QUALIFY row_number() OVER (PARTITION BY id ORDER BY len(path) DESC) = 1)"""


def _pagerank_iteration_sql(step: int) -> str:
    return f"""
scores_{step} AS MATERIALIZED (
    SELECT target AS name, 0.15 / (SELECT count(*) FROM degrees) + 0.85 * sum(score * share) AS score
    FROM shares JOIN scores_{step - 1} USING (name) GROUP BY target)"""


_ALIASES = _chains("SELECT entry_id, alias_of FROM gazetteer")

ENTITY_PAGERANK = f"""
WITH {_GRAPH},
shares AS MATERIALIZED (
    SELECT name, target, n_both / sum(n_both) OVER (PARTITION BY name) AS share
    FROM (SELECT unnest([name_a, name_b]) AS name, unnest([name_b, name_a]) AS target, n_both FROM pairs)),
degrees AS MATERIALIZED (SELECT name, count(*) AS degree FROM shares GROUP BY name),
scores_0 AS (SELECT name, 1 / count(*) OVER () AS score FROM degrees),
{", ".join(map(_pagerank_iteration_sql, range(1, 21)))}
SELECT name, degree, score FROM scores_20 JOIN degrees USING (name)"""

ENTITY_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH},
ties AS MATERIALIZED (
    SELECT unnest([name_a, name_b]) AS name, unnest([name_b, name_a]) AS target
    FROM pairs WHERE 10 * n_both >= n_a + n_b - n_both),
reached AS (SELECT name, name AS origin FROM support UNION SELECT target, origin FROM reached JOIN ties USING (name))
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT name, min(origin) AS component FROM reached GROUP BY name)"""

RESOLVE_ALIASES = f"WITH RECURSIVE {_ALIASES} SELECT id AS entry_id, root AS canonical_id, hops, status FROM chains"

CANONICAL_ENTITY_COUNTS = f"""
WITH RECURSIVE {_ALIASES}, {ENTRIES}, {matching_ctes("posts", "entries")}
SELECT root AS canonical_id, count(DISTINCT post_id) AS n_posts, count(DISTINCT name) AS n_names
FROM detections JOIN chains ON id = entry_id GROUP BY root"""

CROSSPOST_CASCADES = f"""
WITH RECURSIVE {CURRENT_POSTS}, {matching_ctes("current_posts")},
{_chains("SELECT post_id, crosspost_of FROM current_posts")}
SELECT name, count(*) AS n_posts, count(DISTINCT if(status = 'loop', id, root)) AS n_stories,
       max(coalesce(hops, 0)) AS max_depth
FROM mentions JOIN chains ON id = post_id GROUP BY name"""
