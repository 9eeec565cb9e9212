"""Connected components of the name co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch.operators.cooccurrence import Baskets
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize


def connected_components(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Return (name, component) for edges (low, high) with low < high, labelling components by their smallest name.

    The smallest name itself has no output row. `nodes` contains all names and is used only as a size estimate.
    Edges are rewired until they form stars, so the number of iterations scales with the logarithm of the graph's
    size rather than its diameter (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges, nodes)), nodes))
    return edges.select(F.col("high").alias("name"), F.col("low").alias("component"))


def _with_min_neighbour(
    edges: DataFrame, nodes: Lookup, endpoint_col: str
) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    return nodes.derive(min_neighbours, endpoint_col).join(edges, "left", stored=True)


def _large_star(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = _with_min_neighbour(edges, nodes, "low")
    return edges_with_min.select(
        F.coalesce("least", "low").alias("low"), "high"
    ).distinct()


def _small_star(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = _with_min_neighbour(edges, nodes, "high")
    return edges_with_min.select(
        F.col("least").alias("low"), new_high.alias("high")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the high endpoint of every edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    violation_flags = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("busy")
    )
    return not violation_flags.agg(F.some("busy")).first()[0]


def find_name_components(baskets: Baskets, max_union_ratio: int = 10) -> DataFrame:
    """Return (name, component, component_size) for every mentioned name.

    Two names are connected if they share at least two posts and their Jaccard similarity is >= 1 / `max_union_ratio`.
    """
    n_both = F.col("n_both")
    pairs = baskets.with_supports(baskets.pairs())
    edges = pairs.filter(
        n_both * max_union_ratio >= F.col("n_a") + F.col("n_b") - n_both
    )
    names = baskets.support()
    non_root_nodes = connected_components(
        edges.select("name_a", "name_b").toDF("low", "high"), names
    )

    sizes = non_root_nodes.groupBy("component").agg(
        (F.count("*") + 1).alias("component_size")
    )
    members = names.table.join(non_root_nodes, "name", "left").withColumn(
        "component", F.coalesce("component", "name")
    )
    return (
        names.derive(sizes, "component")
        .join(members, "left")
        .select(
            "name",
            "component",
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )
    )
