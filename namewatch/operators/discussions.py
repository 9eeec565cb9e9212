"""Sessionise the mentions of each name in a feed into discussions, split by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namewatch.functions.numbers import total
from namewatch.functions.times import to_microseconds, period_number

TOPIC_KEY = ("feed_url", "name")
SESSION_GAP = timedelta(hours=6)

_SESSION_COLUMNS = ("topic", "first", "last", "mentions")


def merge_sessions(
    sessions: DataFrame,
    mentions: DataFrame,
    redated_posts: DataFrame,
    session_gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Merge new (topic, at) `mentions` into `sessions`, returning (topic, first, last, mentions, n_posts).

    Timestamps are in microseconds, and a mention is one post at one creation time. No gap within a time bucket of
    length `session_gap` can end a session, so mentions are pre-aggregated by bucket and each topic's window processes
    one row per bucket regardless of mention volume. `redated_posts` holds (topic, times) for the rare posts with
    multiple creation times, which are still counted once per session.
    """
    buckets = mentions.groupBy(
        "topic", period_number(F.timestamp_micros("at"), session_gap)
    ).agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.count("*").alias("mentions"),
    )
    topic_window = Window.partitionBy("topic").orderBy("first")
    gap = F.col("first") - F.max("last").over(
        topic_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        buckets.select(*_SESSION_COLUMNS)
        .union(sessions.select(*_SESSION_COLUMNS))
        .withColumn(
            "opens",
            F.when(gap.isNull() | (gap > to_microseconds(session_gap)), F.col("first")),
        )
        .withColumn("first", F.max("opens").over(topic_window))
        .groupBy("topic", "first")
        .agg(F.max("last").alias("last"), F.sum("mentions").alias("mentions"))
    )
    times_in_session = F.filter(
        "times", lambda ts: ts.between(F.col("first"), F.col("last"))
    )
    n_duplicates = total(F.greatest(F.array_size(times_in_session) - 1, F.lit(0)))
    return (
        merged.join(redated_posts, "topic", "left")
        .groupBy(*_SESSION_COLUMNS)
        .agg((F.col("mentions") - n_duplicates).alias("n_posts"))
    )
