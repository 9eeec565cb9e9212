"""Streaming jobs over the tables in a data directory.

With a `store`, a job incrementally processes the files added since its last run against that store, so it
is safe to rerun. Without one, it backfills a new store from the full tables.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from namewatch.operators.subscriptions import get_valid_subscriptions
from namewatch.plans.lineage import temporary_results, new_work_dir
from namewatch.queries import data
from namewatch.sources.tables import read_table
from namewatch.streaming import fetches, live_gazetteer, posts
from namewatch.streaming.replay import catch_up, replay


def _run_streaming_job(
    spark: SparkSession, data_dir: str, store: str | None, job: Callable, *tables: str
) -> str:
    path, run_stream = (
        (store, catch_up) if store else (new_work_dir(spark, "stream"), replay)
    )
    with temporary_results(spark):
        run_stream(spark, data_dir, tables, partial(job, path=path))
    return path


def stream_feed_entity_counts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    entities_dir: str = data.CURRENT_FOLDER,
) -> DataFrame:
    """Run the main job as a stream, counting entities across all fetches of the subscribed feeds."""
    job = partial(
        fetches.keep_entity_counts,
        subscriptions=get_valid_subscriptions(data.subscription_files(spark, data_dir)),
        dictionary=data.folder(spark, data_dir, entities_dir),
    )
    return fetches.read_entity_counts(
        spark, _run_streaming_job(spark, data_dir, store, job, "feed_fetches")
    )


def stream_processing_stats(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute hourly download and filter statistics."""
    path = _run_streaming_job(
        spark, data_dir, store, fetches.keep_hourly_statistics, "feed_fetches"
    )
    return fetches.read_hourly_statistics(spark, path)


def stream_new_mentions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Emit one notification per post and name, deduplicated across listings."""
    job = partial(
        fetches.announce_new_mentions, dictionary=data.entities(spark, data_dir)
    )
    return fetches.read_new_mentions(
        spark, _run_streaming_job(spark, data_dir, store, job, "feed_fetches")
    )


def stream_feed_alerts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Emit an alert when a feed fails three times in a row, and another when it recovers."""
    return fetches.read_alerts(
        spark,
        _run_streaming_job(spark, data_dir, store, fetches.keep_alerts, "feed_fetches"),
    )


def stream_hourly_entity_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count detections by post creation hour, with a separate count for captures more than 24 hours late."""
    job = partial(posts.keep_hourly_counts, dictionary=data.entities(spark, data_dir))
    return posts.read_hourly_counts(
        spark, _run_streaming_job(spark, data_dir, store, job, "posts")
    )


def stream_sliding_top_entities(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the top ten entities per 24-hour window, sliding every six hours."""
    job = partial(posts.keep_sliding_top, dictionary=data.entities(spark, data_dir))
    return posts.read_sliding_top(
        spark, _run_streaming_job(spark, data_dir, store, job, "posts")
    )


def stream_entity_sessions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sessionize mentions by feed and name, with a six-hour inactivity gap."""
    job = partial(posts.keep_discussions, dictionary=data.entities(spark, data_dir))
    return posts.read_discussions(
        spark, _run_streaming_job(spark, data_dir, store, job, "posts")
    )


def stream_current_entity_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain per-feed entity counts based on the latest version of each post."""
    job = partial(posts.keep_current_counts, dictionary=data.entities(spark, data_dir))
    return posts.read_current_counts(
        spark, _run_streaming_job(spark, data_dir, store, job, "posts")
    )


def stream_live_gazetteer_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count matches per gazetteer entry while streaming both posts and gazetteer edits."""
    job = partial(
        live_gazetteer.keep_entry_counts,
        gazetteer=read_table(spark, data_dir, "gazetteer"),
    )
    return live_gazetteer.read_entry_counts(
        spark,
        _run_streaming_job(spark, data_dir, store, job, "posts", "gazetteer_edits"),
    )
