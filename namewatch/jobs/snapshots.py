"""Maintain one snapshot row per feed, with its latest fetch attempt and last successfully fetched body."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.functions.numbers import null_to_zero
from namewatch.operators.listings import FETCH_ORDER
from namewatch.storage.store import Store

_TABLE = "snapshots"


def merge_snapshots(fetches: DataFrame, path: str) -> None:
    """Merge a batch of fetches, upserting only the feeds whose snapshot changes.

    Both `last` and `good` are maxima in fetch order, so batches can arrive late, be replayed or be split arbitrarily.
    """
    failed = F.col("body").isNull()
    batch = fetches.groupBy("url").agg(
        F.max(F.struct(*FETCH_ORDER, failed.alias("failed"))).alias("last"),
        F.max(F.when(~failed, F.struct(*FETCH_ORDER, "body"))).alias("good"),
    )
    store = Store(fetches.sparkSession, path)
    merged = store.with_stored(
        _TABLE, batch, ["url"], or_empty=batch.schema
    ).withColumns(
        {column: F.greatest(column, f"stored.{column}") for column in ("last", "good")}
    )
    updates = merged.filter(~F.struct(*batch.columns).eqNullSafe(F.col("stored")))
    store.upsert(_TABLE, updates.drop("stored"), ["url"])
    store.commit()


def backfill_snapshots(fetches: DataFrame, path: str, num_batches: int) -> None:
    """Backfill from a full fetch log, split into `num_batches` time ranges of equal length.

    Ranges are merged newest first, so the table is usable immediately and older ranges need few writes.
    """
    fetched_at_micros = F.unix_micros("fetched_at")
    min_micros, max_micros = fetches.agg(
        null_to_zero(F.min(fetched_at_micros)), null_to_zero(F.max(fetched_at_micros))
    ).first()
    interval = (max_micros - min_micros) // num_batches + 1
    for start in reversed(
        range(min_micros, min_micros + num_batches * interval, interval)
    ):
        bounds = (
            F.timestamp_micros(F.lit(bound)) for bound in (start, start + interval - 1)
        )
        merge_snapshots(fetches.filter(F.col("fetched_at").between(*bounds)), path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed snapshots. A feed is stale if its latest fetch failed, so any body is from an earlier fetch."""
    stored = Store(spark, path).read(_TABLE)
    return stored.select(
        "url",
        F.col("last.fetch_id").alias("last_fetch_id"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("good.fetch_id").alias("good_fetch_id"),
        F.col("good.body").alias("good_body"),
        F.col("last.failed").alias("is_stale"),
    )
