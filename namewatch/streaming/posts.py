"""Streaming jobs over post captures. Captures may arrive arbitrarily late, so no job uses a watermark."""

import json
import zlib
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from namewatch.functions.times import to_microseconds, utc_hour
from namewatch.operators.counting import to_entities
from namewatch.operators.dictionary import ENTITY_COLUMNS, Dictionary
from namewatch.operators.discussions import SESSION_GAP, TOPIC_KEY, merge_sessions
from namewatch.operators.matching import (
    POST_MARKER,
    find_candidate_mentions,
    find_mentions_with_markers,
    mentions,
)
from namewatch.operators.ranking import DEFAULT_TOP_K, validate_top_k, get_top_entities
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize
from namewatch.sources.tables import SCHEMAS
from namewatch.storage.store import Store
from namewatch.streaming.sinks import file_sink, store_sink

_HOURLY_COUNTS_SCHEMA = "hour_start timestamp, entity_type string, entity_name string, n bigint, n_late bigint"
_SLIDING_TOP_SCHEMA = (
    "window_start timestamp, rank int, entity_type string, entity_name string, n bigint"
)
_SESSIONS_SCHEMA = "topic struct<feed_url string, name string>, first bigint, last bigint, mentions bigint, n_posts bigint"
_CURRENT_COUNTS_SCHEMA = "feed_url string, name string, n_posts bigint"
# Compressed JSON that maps each post_id of a group to [captured, feed_url, {name: 1, ...}].
_CAPTURE_STATE_SCHEMA = "captures binary"
_DELTAS_SCHEMA = "feed_url string, name string, change bigint"

# Transferring state to Python costs far more than processing one post, so posts are hashed into this many groups.
NUM_STATE_GROUPS = 8192


def keep_hourly_counts(
    posts: DataFrame,
    dictionary: Dictionary,
    path: str,
    late_after: timedelta = timedelta(hours=24),
) -> list[DataStreamWriter]:
    """Maintain entity counts per UTC hour of `created_at`, counting late captures in a separate column.

    A capture is late if it was fetched more than `late_after` after the post was created, regardless of arrival
    time. Late captures and those with a null `created_at` are written to a quarantine side output.
    """
    is_late = F.unix_micros("fetched_at") - F.unix_micros(
        "created_at"
    ) > to_microseconds(late_after)
    is_undated = F.col("created_at").isNull()
    hour_start = utc_hour("created_at").alias("hour_start")
    hourly_df = (
        find_candidate_mentions(
            posts.where(~is_undated), dictionary, hour_start, is_late.alias("late")
        )
        .groupBy("hour_start", "name")
        .agg(F.count_if(~F.col("late")).alias("n"), F.count_if("late").alias("n_late"))
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        counts_df = to_entities(materialize(batch_df), dictionary, ["n", "n_late"])
        store.upsert("hours", counts_df, ["hour_start", *ENTITY_COLUMNS])

    quarantined_df = posts.where(is_undated | is_late).withColumn(
        "reason", F.when(is_undated, "undated").otherwise("late")
    )
    return [
        store_sink(hourly_df, path, process_batch),
        file_sink(quarantined_df, path, "set_aside"),
    ]


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output table of `keep_hourly_counts`."""
    return Store(spark, path).read("hours", or_empty=_HOURLY_COUNTS_SCHEMA)


def read_quarantined_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the posts quarantined by `keep_hourly_counts`; `reason` is 'late' or 'undated'."""
    return spark.read.schema(f"{SCHEMAS['posts']}, reason string").parquet(
        f"{path}/set_aside"
    )


def keep_sliding_top(
    posts: DataFrame,
    dictionary: Dictionary,
    path: str,
    k: int = DEFAULT_TOP_K,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> list[DataStreamWriter]:
    """Maintain the top `k` entities for each sliding window over capture time.

    Counts never decrease, so only a window's previous top `k` and its updated counts need to be ranked.
    """
    validate_top_k(k)
    mentions_df = find_candidate_mentions(posts, dictionary, "fetched_at")
    counts_df = mentions_df.groupBy(F.window("fetched_at", length, slide), "name").agg(
        F.count("*").alias("n")
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        updates_df = materialize(
            batch_df.select(F.col("window.start").alias("window_start"), "name", "n")
        )
        windows_df = updates_df.select("window_start").distinct()
        previous_top_df = (
            store.read("top", or_empty=_SLIDING_TOP_SCHEMA)
            .join(windows_df, "window_start", "left_semi")
            .drop("rank")
        )
        candidates_df = (
            previous_top_df.unionByName(to_entities(updates_df, dictionary))
            .groupBy("window_start", *ENTITY_COLUMNS)
            .agg(F.max("n").alias("n"))
        )
        store.upsert(
            "top",
            get_top_entities(candidates_df, k, ["window_start"]),
            ["window_start", "rank"],
        )

    return [store_sink(counts_df, path, process_batch)]


def read_sliding_top(spark: SparkSession, path: str) -> DataFrame:
    """Read the output table of `keep_sliding_top`."""
    return Store(spark, path).read("top", or_empty=_SLIDING_TOP_SCHEMA)


def keep_discussions(
    posts: DataFrame, dictionary: Dictionary, path: str, quiet: timedelta = SESSION_GAP
) -> list[DataStreamWriter]:
    """Incrementally maintain the discussion sessions defined by `namewatch.operators.discussions`.

    Spark's session windows require a watermark, which would drop a late mention that merges two sessions. Instead,
    streaming state only identifies new mentions, and each batch merges them with stored sessions within the
    session gap `quiet`. Files containing only sessions that ended earlier are skipped.
    """
    mentions_df = mentions(
        posts.dropna(subset="created_at"),
        dictionary,
        "feed_url",
        "created_at",
        "post_id",
    )
    # In a stream, current_timestamp() is the micro-batch timestamp and stays the same when the batch is retried.
    batch_time = F.current_timestamp()
    occurrences = F.collect_set(
        F.struct(F.unix_micros("created_at").alias("at"), "batch")
    )
    event_times = F.array_sort(F.array_distinct("sightings.at"))
    seen_times = F.filter(
        "sightings", lambda occurrence: occurrence.batch != batch_time
    )["at"]
    updates_df = (
        mentions_df.withColumn("batch", batch_time)
        .groupBy(F.struct(*TOPIC_KEY).alias("topic"), "post_id")
        .agg(occurrences.alias("sightings"))
        .select(
            "topic",
            "post_id",
            event_times.alias("times"),
            F.array_except(event_times, seen_times).alias("new"),
        )
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        new_mentions_df = materialize(batch_df.where(F.array_size("new") > 0))
        new_events_df = new_mentions_df.select("topic", F.explode("new").alias("at"))
        lower_bound = F.min("at") - to_microseconds(quiet)
        affected_topics = Lookup(
            new_events_df.groupBy("topic").agg(lower_bound.alias("reach")), "topic"
        )
        # Parquet keeps row group min/max statistics for numeric columns, but not for Spark's default timestamps.
        is_recent = F.col("last") >= F.lit(new_events_df.agg(lower_bound).first()[0])
        recent_df = store.read(
            "discussions",
            or_empty=_SESSIONS_SCHEMA,
            thin_out=lambda df: df.where(is_recent),
        )
        reopened_df = materialize(
            affected_topics.join(recent_df).where(F.col("last") >= F.col("reach"))
        )
        store.upsert(
            "redated",
            new_mentions_df.drop("new").where(F.array_size("times") > 1),
            ["topic", "post_id"],
        )
        merged_df = merge_sessions(
            reopened_df, new_events_df, store.read("redated"), quiet
        )
        store.upsert("discussions", merged_df, ["last", "topic"], delete=reopened_df)

    return [store_sink(updates_df, path, process_batch)]


def read_discussions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output table of `keep_discussions`."""
    bounds = (
        F.timestamp_micros(bound).alias(f"{bound}_at") for bound in ("first", "last")
    )
    return (
        Store(spark, path)
        .read("discussions", or_empty=_SESSIONS_SCHEMA)
        .select("topic.*", *bounds, "n_posts")
    )


def keep_current_counts(
    posts: DataFrame,
    dictionary: Dictionary,
    path: str,
    state_groups: int = NUM_STATE_GROUPS,
) -> list[DataStreamWriter]:
    """Maintain post counts per feed and mentioned name, using only the latest capture of each post.

    Streaming state holds each post's current names and all counts, so a batch reads neither from the store. Posts
    are hashed into `state_groups` groups, and a batch rewrites the state of each group it changes. Use more groups
    for small batches over a long history. `state_groups` must not change for a given `path`.
    """
    mentions_df = find_mentions_with_markers(
        posts,
        dictionary,
        "post_id",
        F.unix_micros("fetched_at").alias("captured"),
        "feed_url",
    )
    counts_df = (
        _compute_name_deltas(mentions_df, state_groups)
        .groupBy(*TOPIC_KEY)
        .agg(F.sum("change").alias("n_posts"))
    )
    is_zero_count = F.col("n_posts") == 0

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df)
        store.upsert(
            "counts",
            updates_df.where(~is_zero_count),
            TOPIC_KEY,
            delete=updates_df.where(is_zero_count),
        )

    return [store_sink(counts_df, path, process_batch)]


def _compute_name_deltas(mentions_df: DataFrame, state_groups: int) -> DataFrame:
    """Return (feed_url, name, change) deltas: a newer capture retracts the post's previous names and adds its own."""

    def filter_latest_captures(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        """Keep only the latest capture per post within each Arrow batch, to reduce shuffle volume."""
        for pdf in batches:
            yield pdf[
                pdf.captured == pdf.groupby("post_id").captured.transform("max")
            ].drop_duplicates()

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        captures = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
        deltas, state_changed = [], False
        for pdf in batches:
            columns = (
                pdf[column].tolist() for column in ("post_id", "captured", *TOPIC_KEY)
            )
            for post_id, captured_at, incoming_feed_url, name in zip(*columns):
                latest_captured_at, feed_url, names = captures.get(post_id) or (
                    None,
                    None,
                    (),
                )
                if latest_captured_at is None or captured_at > latest_captured_at:
                    deltas += [(feed_url, old_name, -1) for old_name in names]
                    latest_captured_at, feed_url, names = captures[post_id] = (
                        captured_at,
                        incoming_feed_url,
                        {},
                    )
                    state_changed = True
                if (
                    captured_at == latest_captured_at
                    and name != POST_MARKER
                    and name not in names
                ):
                    names[name], state_changed = 1, True
                    deltas.append((feed_url, name, 1))
        if state_changed:
            state.update(
                (
                    zlib.compress(
                        json.dumps(captures, separators=(",", ":")).encode(),
                        zlib.Z_BEST_SPEED,
                    ),
                )
            )
        if deltas:
            yield pd.DataFrame(deltas, columns=[*TOPIC_KEY, "change"])

    return (
        mentions_df.mapInPandas(filter_latest_captures, mentions_df.schema)
        .withColumn("group", F.pmod(F.xxhash64("post_id"), state_groups))
        .groupBy("group")
        .applyInPandasWithState(
            update_state,
            _DELTAS_SCHEMA,
            _CAPTURE_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def read_current_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output table of `keep_current_counts`."""
    return Store(spark, path).read("counts", or_empty=_CURRENT_COUNTS_SCHEMA)
