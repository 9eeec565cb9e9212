"""Inverted index from each name to the current posts that mention it, newest first."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.functions.text import tokens
from namewatch.operators.dictionary import Dictionary
from namewatch.operators.matching import current_posts
from namewatch.plans.ordering import with_row_number
from namewatch.storage.store import Store

_TABLE = "postings"


def build_index(
    posts: DataFrame, dictionary: Dictionary, path: str, num_buckets: int = 16
) -> None:
    """Write (name, post_no, post_id, feed_url, in_title), partitioned by the hash bucket of the name.

    Files are sorted by name and post_no, so a lookup reads one partition and skips most of its row groups.
    """
    latest_posts = current_posts(posts, dictionary, "feed_url", "created_at", "title")
    postings = (
        latest_posts.withColumn("title_tokens", tokens("title"))
        .withColumn("name", F.explode("names"))
        .withColumn("in_title", F.array_contains("title_tokens", F.col("name")))
        .select("name", "created_at", "post_id", "feed_url", "in_title")
    )
    ranked_postings = with_row_number(
        postings, ["name"], [F.desc_nulls_last("created_at"), "post_id"], "post_no"
    )
    bucketed_postings = (
        ranked_postings.select("name", "post_no", "post_id", "feed_url", "in_title")
        .withColumn("bucket", F.crc32("name") % num_buckets)
        .hint("rebalance", "bucket")
    )
    store = Store(posts.sparkSession, path)
    store.replace(
        _TABLE, bucketed_postings, partition_by="bucket", sort_by=["name", "post_no"]
    )
    store.notes["buckets"] = num_buckets
    store.commit()


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the full index."""
    return Store(spark, path).read(_TABLE).drop("bucket")


def look_up(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Return the postings for `name`, matched case-insensitively."""
    store, name = Store(spark, path), name.lower()
    bucket = zlib.crc32(name.encode()) % store.notes["buckets"]
    return (
        store.read_partitions(_TABLE, [bucket])
        .filter(F.col("name") == name)
        .drop("bucket")
    )
