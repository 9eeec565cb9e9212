"""Weighted name co-occurrence graph, in a representation optimized for iterative algorithms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.plans.joins import Lookup, salted_join
from namewatch.plans.lineage import materialize
from namewatch.plans.ordering import with_row_number

# Row limit for broadcasting per-name tables. Broadcasts go through the driver and every iteration needs new ones,
# so this is much lower than the limit for a table that is broadcast only once.
BROADCAST_NAMES = 10_000


def join_per_name(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    names: Lookup,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup_df`, which has at most one narrow row per name in `names`. `df` may be evaluated twice."""
    if names.size.fits_broadcast and names.size.rows <= BROADCAST_NAMES:
        return df.join(F.broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, how, always_shuffle=True)


class NameGraph:
    """An undirected graph of (name_a, name_b) pairs weighted by `weight`, materialized with integer node ids.

    nodes: a lookup of (node, name, degree, strength), with ids assigned in name order; strength is the
    weighted degree. links: (node, neighbour, weight, strength), with one row per edge direction.
    """

    def __init__(self, pairs: DataFrame, weight: Column | str = "n_both"):
        endpoints = F.explode(
            F.create_map("name_a", "name_b", "name_b", "name_a")
        ).alias("name", "other")
        weighted_pairs = materialize(
            pairs.select("name_a", "name_b", weight).toDF("name_a", "name_b", "weight")
        )
        edges = weighted_pairs.select(endpoints, "weight")
        degrees = edges.groupBy("name").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        )
        names = Lookup(degrees, "name")
        nodes = materialize(
            with_row_number(degrees, [], ["name"], "node", at_most=names.size.rows)
        )
        neighbour_ids = nodes.select("name", "node").toDF("other", "neighbour")
        indexed_edges = join_per_name(
            join_per_name(edges, nodes, "name", names), neighbour_ids, "other", names
        )

        self.nodes = names.derive(nodes, "node")
        self.links = materialize(
            indexed_edges.select("node", "neighbour", "weight", "strength")
        )

    def relabel(self, df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        """Replace the node ids in `column` of the materialized `df` using the (node, label) mapping in `labels`."""
        labelled = join_per_name(df, labels.toDF(column, "_label"), column, self.nodes)
        return labelled.drop(column).withColumnRenamed("_label", column)
