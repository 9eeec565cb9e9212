"""Running entity counts, updated incrementally from weekly batches of captures."""

from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.functions.numbers import checksum
from namewatch.functions.times import utc_date, week_start
from namewatch.operators.counting import to_entities
from namewatch.operators.dictionary import ENTITY_COLUMNS, Dictionary
from namewatch.operators.matching import find_candidate_mentions
from namewatch.operators.posts import CAPTURE_KEY
from namewatch.storage.store import Store

_TABLE = "counts"
_SCHEMA = (
    "entity_type string, entity_name string, n bigint, "
    "first_fetched_at timestamp, last_fetched_at timestamp, batches bigint"
)
# Aggregate function used to merge partial results, by column.
_MERGE_AGGREGATES = {
    "n": F.sum,
    "first_fetched_at": F.min,
    "last_fetched_at": F.max,
    "batches": F.sum,
}


class Week(NamedTuple):
    """A week's start date and the checksum of its captures."""

    monday: date
    captures: str


def list_capture_weeks(posts: DataFrame) -> list[Week]:
    """List the UTC weeks in which the posts were captured, in chronological order, without reading post text."""
    return sorted(
        map(
            Week._make,
            posts.groupBy(week_start(utc_date("fetched_at")))
            .agg(checksum(*CAPTURE_KEY))
            .collect(),
        )
    )


def add_weeks(
    posts: DataFrame, weeks: list[Week], dictionary: Dictionary, path: str
) -> list[Week]:
    """Process each week as a batch and return the weeks that were not skipped.

    A week is skipped if it was already processed with the same captures and dictionary. Otherwise its partition is
    overwritten, so partial weeks are safe to load and late-arriving captures are not lost. A week's input checksums
    are committed together with its counts, so an interrupted run cannot double-count or lose it.
    """
    dictionary_checksum = dictionary.table.agg(checksum(*ENTITY_COLUMNS)).first()[0]
    processed_weeks = []
    store = Store(posts.sparkSession, path)
    checksums_by_week = store.notes.setdefault("weeks", {})
    for week in weeks:
        if checksums_by_week.get(week.monday.isoformat()) != [
            week.captures,
            dictionary_checksum,
        ]:
            counts = _aggregate_entity_counts(
                _filter_to_week(posts, week.monday), dictionary
            ).withColumn("monday", F.lit(week.monday))
            store.replace_partitions("weekly", counts, "monday", [week.monday])
            agg_exprs = (
                agg_func(column).alias(column)
                for column, agg_func in _MERGE_AGGREGATES.items()
            )
            store.replace(
                _TABLE, store.read("weekly").groupBy(*ENTITY_COLUMNS).agg(*agg_exprs)
            )
            checksums_by_week[week.monday.isoformat()] = [
                week.captures,
                dictionary_checksum,
            ]
            store.commit()
            processed_weeks.append(week)
    return processed_weeks


def _aggregate_entity_counts(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    name_counts = (
        find_candidate_mentions(posts, dictionary, "fetched_at")
        .groupBy("name")
        .agg(
            F.count("*").alias("n"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.lit(1).alias("batches"),
        )
    )
    return to_entities(name_counts, dictionary)


def _filter_to_week(posts: DataFrame, monday: date) -> DataFrame:
    start = datetime.combine(monday, time(), UTC)
    fetched_at = F.col("fetched_at")
    return posts.filter(
        (fetched_at >= start) & (fetched_at < start + timedelta(weeks=1))
    )


def read_running_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return each entity's detection count, first and last capture times, and number of batches it appears in."""
    return Store(spark, path).read(_TABLE, or_empty=_SCHEMA)
