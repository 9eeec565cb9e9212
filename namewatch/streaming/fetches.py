"""Streaming jobs over fetches. A fetch may be redelivered at any time, so no job uses a watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from namewatch.functions.times import utc_hour
from namewatch.operators.counting import to_entities
from namewatch.operators.dictionary import ENTITY_COLUMNS, Dictionary
from namewatch.operators.listings import (
    extract_listing_posts,
    parse_listings,
    with_post_counts,
)
from namewatch.operators.matching import find_candidate_mentions, mentions
from namewatch.operators.monitoring import (
    find_alerts_since,
    get_download_attempts,
    last_attempts,
)
from namewatch.operators.runs import statistics_aggregates
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize
from namewatch.storage.store import Store
from namewatch.streaming.sinks import file_sink, store_sink

_ENTITY_COUNTS_SCHEMA = "entity_type string, entity_name string, n bigint"
_STATISTICS_COLUMNS = (
    "feeds_success",
    "feeds_failed",
    "posts_success",
    "posts_filtered",
    "avg_chars",
)
_MENTIONS_SCHEMA = "url string, post_id string, name string"
_STORED_ATTEMPTS_SCHEMA = (
    "fetch_id bigint, url string, fetched_at timestamp, failed boolean, until bigint"
)
_ALERTS_SCHEMA = "fetch_id bigint, url string, fetched_at timestamp, alert string"


def keep_entity_counts(
    fetches: DataFrame, subscriptions: DataFrame, dictionary: Dictionary, path: str
) -> list[DataStreamWriter]:
    """Maintain entity counts over the deduplicated fetches of the URLs in `subscriptions`.

    Listings are matched without being shuffled. Only fetch IDs enter the state store, for deduplication.
    """
    subscribed_df = Lookup(
        materialize(subscriptions.select("url").distinct()), "url"
    ).restrict(fetches)
    mentions_df = find_candidate_mentions(
        extract_listing_posts(parse_listings(subscribed_df), "fetch_id"),
        dictionary,
        "fetch_id",
        "pos",
    )
    new_fetches_df = subscribed_df.select("fetch_id").distinct()
    is_mention = F.col("name").isNotNull()

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        deduped_df = materialize(batch_df.distinct())
        new_mentions_df = deduped_df.filter(is_mention).join(
            deduped_df.filter(~is_mention), "fetch_id", "left_semi"
        )
        batch_counts_df = to_entities(
            new_mentions_df.groupBy("name").agg(F.count("*").alias("n")), dictionary
        )
        combined_df = store.read("counts", or_empty=_ENTITY_COUNTS_SCHEMA).unionByName(
            batch_counts_df
        )
        store.replace(
            "counts", combined_df.groupBy(*ENTITY_COLUMNS).agg(F.sum("n").alias("n"))
        )

    return [
        store_sink(
            mentions_df.unionByName(new_fetches_df, allowMissingColumns=True),
            path,
            process_batch,
        )
    ]


def read_entity_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output table of `keep_entity_counts`."""
    return Store(spark, path).read("counts", or_empty=_ENTITY_COUNTS_SCHEMA)


def keep_hourly_statistics(fetches: DataFrame, path: str) -> list[DataStreamWriter]:
    """Maintain statistics per UTC hour of `fetched_at`. A late-arriving fetch updates the row for its hour."""
    summaries_df = with_post_counts(
        parse_listings(
            fetches.select(
                "fetch_id", utc_hour("fetched_at").alias("hour_start"), "body"
            )
        )
    )
    aggregates = statistics_aggregates(F.lit(1))
    hourly_df = (
        summaries_df.dropDuplicates(["fetch_id"])
        .groupBy("hour_start")
        .agg(*(aggregates[name] for name in _STATISTICS_COLUMNS))
    )
    return [
        store_sink(
            hourly_df,
            path,
            lambda store, batch_df: store.upsert("hours", batch_df, ["hour_start"]),
        )
    ]


def read_hourly_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Read the output table of `keep_hourly_statistics`."""
    schema = ", ".join(
        ["hour_start timestamp", *(f"{name} bigint" for name in _STATISTICS_COLUMNS)]
    )
    return Store(spark, path).read("hours", or_empty=schema)


def announce_new_mentions(
    fetches: DataFrame, dictionary: Dictionary, path: str
) -> list[DataStreamWriter]:
    """Append each distinct (url, post_id, name) mention the first time it appears in a listing."""
    posts_df = extract_listing_posts(parse_listings(fetches), "url").filter(
        F.col("post_id").isNotNull()
    )
    mentions_df = mentions(posts_df, dictionary, "url", "post_id").select(
        "url", "post_id", "name"
    )
    return [file_sink(mentions_df.distinct(), path, "mentions")]


def read_new_mentions(spark: SparkSession, path: str) -> DataFrame:
    """Read all mentions appended by `announce_new_mentions`."""
    return spark.read.schema(_MENTIONS_SCHEMA).parquet(f"{path}/mentions")


def keep_alerts(fetches: DataFrame, path: str) -> list[DataStreamWriter]:
    """Incrementally maintain the alerts defined by `namewatch.operators.monitoring.alerts`.

    A late-arriving fetch can create, move or retract an alert, so each batch recomputes a feed's alerts from its
    earliest fetch in the batch. This also needs the few preceding attempts. The store therefore keeps each feed's
    latest attempts in their own table, and archives older ones with an `until` time after which no fetch needs them.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        incoming_df = materialize(get_download_attempts(batch_df))
        affected_feeds = Lookup(
            incoming_df.groupBy("url").agg(F.min("fetched_at").alias("since")), "url"
        )
        min_fetched_at = incoming_df.agg(F.min(F.unix_micros("fetched_at"))).first()[0]
        recent_df = incoming_df.unionByName(
            store.read("last_attempts", or_empty=incoming_df.schema)
        )
        # Parquet keeps row group min/max statistics for numeric columns, but not for Spark's default timestamps.
        archived_df = (
            store.read("attempts", or_empty=_STORED_ATTEMPTS_SCHEMA)
            .filter(F.col("until") >= F.lit(min_fetched_at))
            .drop("until")
        )
        history_df = materialize(
            affected_feeds.join(recent_df.unionByName(archived_df), stored=True)
        )
        stale_df = history_df.filter(F.col("fetched_at") >= F.col("since"))
        store.upsert(
            "alerts", find_alerts_since(history_df), ["fetch_id"], delete=stale_df
        )

        latest_df = store.replace("last_attempts", last_attempts(recent_df).distinct())
        cutoffs = Lookup(
            latest_df.groupBy("url").agg(
                F.max(F.unix_micros("fetched_at")).alias("until")
            ),
            "url",
        )
        store.append(
            "attempts", cutoffs.join(recent_df.subtract(latest_df)), order=["until"]
        )

    return [store_sink(fetches, path, process_batch)]


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output table of `keep_alerts`."""
    return Store(spark, path).read("alerts", or_empty=_ALERTS_SCHEMA)
