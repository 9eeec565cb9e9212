"""Entity analytics: feed profiles, trends, engagement and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from namewatch.operators import cooccurrence, profiles, trends
from namewatch.operators.cooccurrence import Baskets
from namewatch.queries import data


def top_entities_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent entities per feed, with their share of its detections."""
    return profiles.get_top_entities_per_feed(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def feed_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's dictionary coverage and detection counts by entity type."""
    return profiles.compute_type_profiles(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def distinctive_entities_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five names per feed by TF-IDF score."""
    return profiles.get_top_names_by_tfidf(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def daily_entity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each name's daily post count with the previous seven days and flag bursts."""
    return trends.compute_daily_trend(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def weekly_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities per week, showing week-over-week rank changes and new entries."""
    return trends.compute_weekly_ranks(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def entity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each name's first mention per feed and its lag behind the earliest mention in any feed."""
    return trends.find_first_mentions_per_feed(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def entity_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scores of the posts that mention each name and find its highest-scoring post."""
    return trends.compute_engagement(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top author's share of each name's posts, which can reveal bots."""
    return trends.compute_author_concentration(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of names that co-occur in posts and compute their lift."""
    return cooccurrence.compute_pair_lift(
        Baskets(data.posts(spark, data_dir), data.entities(spark, data_dir))
    )


def entity_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between names mentioned in the same post."""
    return cooccurrence.mine_association_rules(
        Baskets(data.posts(spark, data_dir), data.entities(spark, data_dir))
    )
