"""Maintain a table with the latest known version of each post."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.operators.listings import (
    FETCH_ORDER,
    extract_listing_posts,
    parse_listings,
)
from namewatch.operators.posts import get_latest_captures
from namewatch.plans.ordering import latest_per_group
from namewatch.storage.store import Store

_TABLE = "posts"
_COLUMNS = ("post_id", "feed_url", "fetched_at", "title", "selftext")


def create_post_table(captures: DataFrame, path: str) -> None:
    """Initialize the table with the latest archived capture of each post, unless it already exists."""
    store = Store(captures.sparkSession, path)
    if _TABLE in store:
        return
    store.replace(
        _TABLE,
        get_latest_captures(captures).select(
            *_COLUMNS, F.lit("unchanged").alias("outcome")
        ),
    )
    store.commit()


def upsert_fetched_posts(fetches: DataFrame, path: str) -> None:
    """Insert new posts and update those fetched later than their stored version.

    Only IDs and timestamps are read from the stored table, and only changed posts are written. The upsert
    is idempotent: merging the same fetches again changes no rows.
    """
    posts = extract_listing_posts(
        parse_listings(fetches), *FETCH_ORDER, F.col("url").alias("feed_url")
    )
    incoming = latest_per_group(
        posts.filter(F.col("post_id").isNotNull()), ["post_id"], [*FETCH_ORDER, "pos"]
    )

    store = Store(fetches.sparkSession, path)
    stored_fetched_at = F.col("stored.fetched_at")
    outcome = F.when(stored_fetched_at.isNull(), "inserted").when(
        F.col("fetched_at") > stored_fetched_at, "updated"
    )
    classified_posts = store.with_stored(_TABLE, incoming, ["post_id"]).select(
        *_COLUMNS, outcome.alias("outcome")
    )
    store.upsert(
        _TABLE, classified_posts.filter(F.col("outcome").isNotNull()), ["post_id"]
    )
    store.commit()


def read_post_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored posts. `outcome` records how a merge last changed the row, or is "unchanged" if none has."""
    return Store(spark, path).read(_TABLE)
