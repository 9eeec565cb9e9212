"""Export current posts and their entity tags as partitioned JSON Lines for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.functions import wording
from namewatch.functions.times import utc_date
from namewatch.operators.dictionary import Dictionary
from namewatch.operators.matching import POST_MARKER, find_mentions_with_markers
from namewatch.operators.posts import filter_valid_posts, get_latest_captures
from namewatch.storage.store import Store

EXPORT_SCHEMA = "post_id string, feed_url string, created_day date, title string, selftext string, tags array<string>"
_TABLE = "tagged_posts"


def tag_current_posts(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return each post's latest capture, if valid, with '[TYPE] NAME' tags. The output matches `EXPORT_SCHEMA`.

    Posts are scanned once: the marker row carries the text, which is aggregated with the tags in the same partition.
    """
    content = F.struct(
        "feed_url", utc_date("created_at").alias("created_day"), "title", "selftext"
    ).alias("content")
    is_marker = F.col("name") == POST_MARKER
    mentions = find_mentions_with_markers(
        filter_valid_posts(get_latest_captures(posts)), dictionary, "post_id", content
    )
    return (
        dictionary.entities()
        .join(
            mentions.withColumn("content", F.when(is_marker, F.col("content"))), "left"
        )
        .groupBy("post_id")
        .agg(
            F.first("content", ignorenulls=True).alias("content"),
            F.sort_array(
                F.collect_set(F.when(~is_marker, wording.description()))
            ).alias("tags"),
        )
        .select("post_id", "content.*", "tags")
    )


def export_posts(posts: DataFrame, dictionary: Dictionary, path: str) -> list[str]:
    """Replace the previous export with a full snapshot and return its partition directories, one per created_day."""
    tagged_posts = tag_current_posts(posts, dictionary).hint("rebalance", "created_day")
    store = Store(posts.sparkSession, path)
    store.replace(_TABLE, tagged_posts, partition_by="created_day", format="json")
    store.commit()
    return store.folders(_TABLE)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the published export as plain JSON Lines, as a downstream consumer would."""
    return spark.read.json(
        Store(spark, path).folders(_TABLE), EXPORT_SCHEMA, mode="FAILFAST"
    )
