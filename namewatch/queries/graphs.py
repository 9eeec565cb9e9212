"""Graph queries over alias chains, crosspost chains and the name co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from namewatch.graph import chains
from namewatch.graph.communities import find_name_communities
from namewatch.graph.components import find_name_components
from namewatch.graph.names import NameGraph
from namewatch.graph.pagerank import pagerank
from namewatch.operators.cooccurrence import Baskets
from namewatch.queries import data
from namewatch.sources.tables import read_table


def _load_gazetteer_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets(data.posts(spark, data_dir), data.gazetteer(spark, data_dir))


def entity_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score gazetteer names by PageRank centrality in the co-occurrence graph."""
    return pagerank(NameGraph(_load_gazetteer_baskets(spark, data_dir).pairs()))


def entity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of gazetteer names that frequently co-occur."""
    return find_name_components(_load_gazetteer_baskets(spark, data_dir))


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the mentioned gazetteer names into densely connected topic communities."""
    return find_name_communities(_load_gazetteer_baskets(spark, data_dir))


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each gazetteer entry to its canonical entry, flagging cycles and dangling references."""
    return chains.resolve_aliases(read_table(spark, data_dir, "gazetteer"))


def canonical_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts per canonical entity across all its aliases."""
    return chains.count_canonical_entities(
        data.posts(spark, data_dir), read_table(spark, data_dir, "gazetteer")
    )


def crosspost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct stories per name by resolving crossposts to their root post."""
    return chains.count_stories(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )
