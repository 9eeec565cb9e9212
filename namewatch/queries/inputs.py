"""Queries that parse and validate the raw inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from namewatch.functions.wording import description
from namewatch.jobs.feed_run import log_diagnostics
from namewatch.operators import dictionary, listings, subscriptions
from namewatch.plans.lineage import new_work_dir
from namewatch.queries import data
from namewatch.sources.files import read_dictionary_folders, write_dictionary_folders
from namewatch.sources.tables import read_table


def parse_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the subscription files into one row per entry, flagged as valid or malformed."""
    return subscriptions.parse_subscription_entries(
        data.subscription_files(spark, data_dir)
    )


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the posts from every fetched listing, including empty posts."""
    return listings.parse_fetched_posts(data.fetches(spark, data_dir))


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings and child records that failed to parse, with the rejection reason."""
    return listings.extract_fetch_rejects(data.fetches(spark, data_dir))


def load_dictionary(
    spark: SparkSession,
    data_dir: str,
    expected_folders: Sequence[str] = data.EXPECTED_FOLDERS,
) -> DataFrame:
    """Write each dictionary folder out as text files, then load them as numbered, typed entries."""
    dictionary_files = read_table(spark, data_dir, "dictionary_files")
    folders = write_dictionary_folders(
        dictionary_files, new_work_dir(spark, "dictionaries")
    )
    files = read_dictionary_folders(spark, folders)
    log_diagnostics(dictionary.iter_folder_diagnostics(files, expected_folders))
    return dictionary.load_folder_entries(files).withColumn(
        "description", description()
    )


def dictionary_file_status(
    spark: SparkSession,
    data_dir: str,
    expected_folders: Sequence[str] = data.EXPECTED_FOLDERS,
) -> DataFrame:
    """Return the load status and entry count of the five files in each dictionary folder."""
    return dictionary.get_file_status(
        read_table(spark, data_dir, "dictionary_files"), expected_folders
    )


def load_typed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the gazetteer's raw lines and free-form labels into typed entities."""
    entries = dictionary.parse_typed_entries(
        read_table(spark, data_dir, "gazetteer").drop("alias_of")
    )
    return entries.withColumn("description", description())
