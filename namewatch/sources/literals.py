"""Create small DataFrames from driver-side values, such as a list of paths or a few report lines."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: str
) -> DataFrame:
    """Embed `rows` in the query plan so that no Python workers are needed. `columns` maps names to Arrow types."""
    schema = pa.schema(list(columns.items()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )
