"""Subscription documents: JSON arrays of {"name": ..., "url": ...}, validated element by element."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.functions.json_values import JsonValue
from namewatch.functions.text import trim_blanks

FILE_NOT_FOUND = "file_not_found"
INVALID_JSON = "invalid_json"

# Casting to this schema yields null for a non-array root and for each non-object element.
_ELEMENTS_SCHEMA_TEMPLATE = "array<struct<name: {0}, url: {0}>>"
_FIELDS = ("name", "url")


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse (file_path, file_text) into one row per element, or one row with a null `pos` if there are none.

    Columns: file_path, file_fault (the load error, or null), pos, name, url, is_valid.
    """
    values, texts = (
        F.try_variant_get("document", "$", _ELEMENTS_SCHEMA_TEMPLATE.format(dtype))
        for dtype in ("variant", "string")
    )
    file_error = F.when(F.col("file_text").isNull(), FILE_NOT_FOUND).when(
        F.col("values").isNull(), INVALID_JSON
    )
    elements = F.posexplode_outer(F.zip_with("values", "texts", _parse_element)).alias(
        "pos", "element"
    )
    return (
        files.withColumn("document", F.try_parse_json("file_text"))
        .withColumns({"values": values, "texts": texts})
        .select("file_path", file_error.alias("file_fault"), "values", "texts")
        .select("file_path", "file_fault", elements)
        .withColumns(
            {field: F.nullif(F.col("element")[field], F.lit("")) for field in _FIELDS}
        )
        .withColumn("is_valid", F.col("name").isNotNull() & F.col("url").isNotNull())
        .drop("element")
    )


def _parse_element(values: Column, texts: Column) -> Column:
    return F.struct(
        *(
            trim_blanks(JsonValue(values[name], texts[name]).as_text()).alias(name)
            for name in _FIELDS
        )
    )


def is_malformed() -> Column:
    """Check whether a `parse_documents` row is an element that lacks a usable name or URL."""
    return F.col("pos").isNotNull() & ~F.col("is_valid")


def parse_subscription_entries(files: DataFrame) -> DataFrame:
    """Return all entries from readable documents, including malformed entries."""
    return parse_documents(files).filter(F.col("pos").isNotNull()).drop("file_fault")


def get_valid_subscriptions(files: DataFrame) -> DataFrame:
    """Return (file_path, pos, name, url) for entries with both a name and a URL. Duplicates are preserved."""
    return (
        parse_documents(files)
        .filter("is_valid")
        .select("file_path", "pos", "name", "url")
    )
