"""Helpers for building test inputs and collecting results."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from namewatch.operators import cooccurrence
from namewatch.operators.dictionary import Dictionary
from namewatch.plans import joins, ordering
from namewatch.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours: float, microseconds: int = 0) -> datetime:
    """Return a timestamp at the given offset from Monday, 2025-01-06 00:00 UTC."""
    return datetime(2025, 1, 6, tzinfo=UTC) + timedelta(
        hours=hours, microseconds=microseconds
    )


def post(post_id: str, selftext: str | None, **overrides) -> dict:
    defaults = {
        "feed_url": "f",
        "fetched_at": at(1),
        "created_at": at(0),
        "title": "title",
    }
    return {"post_id": post_id, "selftext": selftext, **defaults, **overrides}


def child(selftext, title="title", **fields) -> dict:
    return {"data": {"title": title, "selftext": selftext, **fields}}


def listing_json(*children) -> str:
    return json.dumps({"data": {"children": children}})


def fetch(
    fetch_id: int, body: str | None, url: str = "u", hours: float | None = None
) -> dict:
    return {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": at(fetch_id if hours is None else hours),
        "body": body,
    }


def subscriptions_json(*urls: str) -> str:
    return json.dumps([{"name": url.upper(), "url": url} for url in urls])


def _arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(_arrow_table(SCHEMAS.get(schema, schema), rows))


def make_dictionary(spark: SparkSession, *entries: str | tuple[str, str]) -> Dictionary:
    """Build a Dictionary from (type, name) pairs. Names without a type default to Place."""
    typed_entries = [
        ("Place", entry) if isinstance(entry, str) else entry for entry in entries
    ]
    return Dictionary(make_df(spark, "entities", typed_entries))


def write_parquet_file(
    path: Path | str, table_name: str, rows: Iterable[tuple | dict]
) -> None:
    """Write rows of an input table as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet_file(table_path(folder, name), name, tables.get(name, []))
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows, optionally selecting `columns`. Nulls sort first, and timestamps are timezone-aware."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths by disabling broadcast joins and lowering the filter and task size thresholds."""
    conf_overrides = {
        joins.BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, conf_overrides):
        patch.setattr(joins, "ROWS_PER_LANE", 5)
        patch.setattr(joins, "MIN_FILTER_WORDS", 8)
        patch.setattr(ordering, "SMALL_GROUP_ROWS", 2)
        patch.setattr(cooccurrence, "NARROW_POST_NAMES", 4)
        yield
