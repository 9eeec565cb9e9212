"""Loaders for the input tables shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from namewatch.operators.dictionary import (
    ENTITY_COLUMNS,
    Dictionary,
    load_folder_dictionary,
    parse_typed_entries,
)
from namewatch.sources.tables import read_table, read_text_table

# Default entities_dir values for queries: the current dictionary, its next revision,
# and a folder that is expected but may be missing.
CURRENT_FOLDER = "dict/current"
NEXT_FOLDER = "dict/next"
EXPECTED_FOLDERS = ("dict/absent",)


def subscription_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subscription files for parsing."""
    return read_text_table(spark, data_dir, "subscription_files")


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of captured posts for tokenization."""
    return read_text_table(spark, data_dir, "posts")


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetch log for queries that parse every response body."""
    return read_text_table(spark, data_dir, "feed_fetches")


def entities(spark: SparkSession, data_dir: str) -> Dictionary:
    """Load the typed entity dictionary."""
    return Dictionary(read_table(spark, data_dir, "entities"))


def gazetteer(spark: SparkSession, data_dir: str) -> Dictionary:
    """Load the large imported dictionary, cleaned and typed, without applying edits or resolving aliases."""
    return Dictionary(
        parse_typed_entries(read_table(spark, data_dir, "gazetteer")).select(
            *ENTITY_COLUMNS
        )
    )


def folder(spark: SparkSession, data_dir: str, entities_dir: str) -> Dictionary:
    """Load the dictionary for one folder from the dictionary_files table."""
    return load_folder_dictionary(
        read_table(spark, data_dir, "dictionary_files"), entities_dir
    )
