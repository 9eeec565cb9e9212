"""Community detection on the name co-occurrence graph, using a parallel variant of the Louvain method.

Blondel et al., "Fast unfolding of communities in large networks", 2008.
"""

import logging
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.functions.numbers import total
from namewatch.graph.names import NameGraph, join_per_name
from namewatch.operators.cooccurrence import Baskets
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize
from namewatch.plans.ordering import top_n_per_group

log = logging.getLogger(__name__)

# Weights are scaled by this factor and rounded so that their sums do not depend on row order.
_WEIGHT_STEPS = 1000
# Convergence threshold: the minimum modularity gain per level, or per round of moves, needed to continue.
_MOVE_DIRECTIONS = 0.002
# Each round has two sweeps: one moves nodes to lower community ids, the other to higher ids.
_MOVES = (F.least, F.greatest)
_NEGLIGIBLE_GAIN = 1e-5


class _Level(NamedTuple):
    groups: DataFrame
    modularity: float
    gain: float


def find_name_communities(baskets: Baskets) -> DataFrame:
    """Return (name, n_posts, community, community_size) for every mentioned name.

    Edge weights measure the evidence that two names co-occur more often than expected by chance. A ubiquitous name
    therefore keeps all its edges but with low weights, while a name popular in one topic joins that topic's community.
    A name too rare to have edges is assigned by a weighted vote of its posts' dominant communities. Any remaining
    name forms a singleton community.
    """
    names = Lookup(baskets.support().table, "name")
    observed = F.col("n_both")
    pairs = materialize(baskets.pairs())
    for name_col, count_col in ("name_a", "n_a"), ("name_b", "n_b"):
        pairs = materialize(
            join_per_name(pairs, names.table.toDF(name_col, count_col), name_col, names)
        )
    expected = F.col("n_a") / max(baskets.count_posts(), 1) * F.col("n_b")
    log_likelihood_ratio = F.when(
        observed > expected, observed * F.ln(observed / expected) - observed + expected
    )
    graph = NameGraph(
        pairs, F.greatest(F.ceil(log_likelihood_ratio * _WEIGHT_STEPS), F.lit(1))
    )
    labels = materialize(
        names.table.join(find_communities(graph).hint("merge"), "name", "left")
    )

    mentions = materialize(join_per_name(baskets.members(), labels, "name", names))
    has_community = F.isnotnull("community")
    post_communities = _select_top_community(
        mentions.filter(has_community), "post_id", _WEIGHT_STEPS / F.sqrt("n_posts")
    )
    unassigned = mentions.filter(~has_community).select("post_id", "name")
    inferred = _select_top_community(
        unassigned.join(post_communities.hint("merge"), "post_id"),
        "name",
        F.col("weight"),
    )
    combined = labels.join(
        inferred.select("name", F.col("community").alias("adopted")).hint("merge"),
        "name",
        "left",
    )
    members = materialize(
        combined.withColumn(
            "community", F.coalesce("community", "adopted", "name")
        ).drop("adopted")
    )
    sizes = members.groupBy("community").agg(F.count("*").alias("community_size"))
    return join_per_name(members, sizes, "community", names).select(
        *members.columns, "community_size"
    )


def _select_top_community(df: DataFrame, key: str, weight: Column) -> DataFrame:
    totals = df.groupBy(key, "community").agg(F.sum(F.ceil(weight)).alias("weight"))
    return top_n_per_group(totals, [key], [F.desc("weight"), "community"], 1).drop(
        "rank"
    )


def find_communities(graph: NameGraph) -> DataFrame:
    """Run Louvain levels until modularity converges and return (name, community) for every name in the graph.

    Each community is labelled with its member of highest weighted degree. Logs the modularity after each level.
    """
    edges = graph.links
    members = graph.nodes.table.withColumn("community", F.col("node"))
    nodes = graph.nodes.table.select("node", "strength")
    volume = nodes.agg(total("strength")).first()[0]
    for level_number in count(1) if volume else ():
        level = _move_nodes(graph, nodes, edges, volume)
        log.info("Modularity after level %d: %.3f", level_number, level.modularity)
        members = materialize(
            graph.relabel(
                members, "community", level.groups.select("node", "community")
            )
        )
        if level.gain < _MOVE_DIRECTIONS:
            break
        nodes, edges = _contract(graph, edges, level.groups)

    community_names = members.groupBy("community").agg(
        F.max(F.struct("strength", "name"))["name"]
    )
    return graph.relabel(members, "community", community_names).select(
        "name", "community"
    )


def _contract(
    graph: NameGraph, edges: DataFrame, assignments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract each community into a single node and return the nodes and edges of the next level."""
    labels = assignments.select("node", "community")
    nodes = materialize(
        assignments.groupBy("community").agg(F.sum("strength")).toDF("node", "strength")
    )
    merged_edges = (
        graph.relabel(graph.relabel(edges, "node", labels), "neighbour", labels)
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )
    return nodes, materialize(graph.nodes.derive(nodes).join(merged_edges))


def _move_nodes(
    graph: NameGraph, nodes: DataFrame, edges: DataFrame, volume: int
) -> _Level:
    """Run the local moving phase from singleton communities and return the highest-modularity assignment found.

    All moves in a sweep go in one direction to prevent neighbours from repeatedly swapping communities.
    """
    community = F.col("community")
    preferred = F.col("preferred")
    assignments = nodes.withColumn("community", F.col("node"))
    scores, best_assignments = [], assignments
    for sweep in count():
        moves = materialize(_find_best_moves(graph, edges, assignments, volume))
        score, num_pending_moves = moves.agg(
            F.sum("modularity"), F.count_if(preferred != community)
        ).first()
        if not scores or score > max(scores):
            best_assignments = moves
        scores.append(score)
        prev_scores = scores[: -len(_MOVES)]
        if not num_pending_moves or (
            len(prev_scores) > 1 and max(scores) - max(prev_scores) < _MOVE_DIRECTIONS
        ):
            break
        move_fn = _MOVES[sweep % len(_MOVES)]
        assignments = moves.withColumn("community", move_fn(community, preferred))
    return _Level(best_assignments, max(scores), max(scores) - scores[0])


def _find_best_moves(
    graph: NameGraph, edges: DataFrame, assignments: DataFrame, volume: int
) -> DataFrame:
    """Return `assignments` with each node's `modularity` contribution and highest-gain community, `preferred`."""
    weight = F.col("weight")
    is_self_loop = F.col("is_loop")
    is_current = F.col("is_own")
    flagged_edges = edges.withColumn("is_loop", F.col("node") == F.col("neighbour"))
    community_volumes = assignments.groupBy("community").agg(
        F.sum("strength").alias("size")
    )
    nodes_with_volume = join_per_name(
        assignments.select("node", "strength", "community"),
        community_volumes,
        "community",
        graph.nodes,
    )
    current_communities = nodes_with_volume.withColumnRenamed("community", "option")
    neighbour_communities = current_communities.select(
        F.col("node").alias("neighbour"), "option", "size"
    )
    candidates = (
        join_per_name(flagged_edges, neighbour_communities, "neighbour", graph.nodes)
        .unionByName(current_communities, allowMissingColumns=True)
        .groupBy("node", "strength", "option", "size")
        .agg(
            total(F.when(~is_self_loop, weight)).alias("tie"),
            total(F.when(is_self_loop, weight)).alias("loop"),
            F.some(weight.isNull()).alias("is_own"),
        )
    )

    def compute_excess_weight(community_volume: Column) -> Column:
        return F.col("tie") - F.col("strength") / volume * community_volume

    gain = compute_excess_weight(
        F.col("size") - F.when(is_current, F.col("strength")).otherwise(0)
    )
    # Break ties in favour of the node's current community, then the highest community id.
    tie_break = _NEGLIGIBLE_GAIN * F.when(is_current, 2).otherwise(
        F.col("option") / graph.nodes.size.rows
    )
    return candidates.groupBy("node", "strength").agg(
        F.max(F.when(is_current, F.col("option"))).alias("community"),
        F.max_by("option", gain + tie_break).alias("preferred"),
        (
            F.sum(
                F.when(is_current, compute_excess_weight(F.col("size")) + F.col("loop"))
            )
            / volume
        ).alias("modularity"),
    )
