"""Schemas and helpers for document tables. Corpus operators require only an integer `doc_id` and a `text` column.

Both are nullable, ids need not be unique, and additional columns may have any name.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize
from namewatch.sources import tables

SCHEMAS = {
    "documents": tables.SCHEMAS["documents"],
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

_MAX_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(tables.table_path(data_dir, name))


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def valid_utf8_text(column: Column | str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty(column))


def lower_ascii(column: Column) -> Column:
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Build a composite key from the document id and text hash. Keys sort by id, with null ids last."""
    return F.struct(
        F.coalesce("doc_id", F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(text_or_empty()).alias("content"),
    )


def wrap_rows(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest each row in a `row` struct and add helper columns, avoiding name collisions with the input columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in helper_cols.items())
    )


def row_tiebreak() -> Column:
    """Return a deterministic tiebreaker for rows from `wrap_rows`, regardless of their column types."""
    return F.xxhash64(F.col("row").cast("string"))


def materialize_lookup(df: DataFrame, join_key: str) -> Lookup:
    """Materialize a lookup table that uses a broadcast join if its measured size is small, or else a salted join."""
    return Lookup(materialize(df), join_key)
