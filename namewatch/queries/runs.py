"""Queries for the main job, which matches the latest fetch of each subscribed feed against a dictionary folder."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from namewatch.jobs.feed_run import FeedRun, rank_per_folder, store_file_diagnostics
from namewatch.operators import runs
from namewatch.operators.ranking import DEFAULT_TOP_K, validate_top_k, get_top_entities
from namewatch.operators.subscriptions import parse_documents
from namewatch.plans.lineage import materialize, temporary_results, new_work_dir
from namewatch.queries import data
from namewatch.sources.tables import read_table


def _read_files_and_fetches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return data.subscription_files(spark, data_dir), read_table(
        spark, data_dir, "feed_fetches"
    )


def _load_subscriptions_and_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    files, fetches = _read_files_and_fetches(spark, data_dir)
    subscriptions = materialize(parse_documents(files))
    return subscriptions, runs.get_subscribed_feeds(subscriptions, fetches)


def _run_and_publish(
    spark: SparkSession,
    data_dir: str,
    store: str | None,
    entities_dir: str,
    write: Callable[[FeedRun], DataFrame],
) -> DataFrame:
    dictionary_files = read_table(spark, data_dir, "dictionary_files")
    output_dir = store or new_work_dir(spark, "run")
    with temporary_results(spark):
        run = FeedRun(
            *_read_files_and_fetches(spark, data_dir),
            dictionary_files,
            entities_dir,
            output_dir
        )
        return run.publish(lambda: write(run))


def feed_entity_ranking(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    entities_dir: str = data.CURRENT_FOLDER,
) -> DataFrame:
    """Run the main job and return the full entity ranking for the subscribed feeds."""
    return _run_and_publish(spark, data_dir, store, entities_dir, FeedRun.write_ranking)


def feed_processing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of successful and failed feeds, parsed and filtered posts, and mean post length."""
    files, fetches = _read_files_and_fetches(spark, data_dir)
    return runs.compute_processing_statistics(
        runs.get_subscribed_feeds(parse_documents(files), fetches)
    )


def top_entities_report(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    entities_dir: str = data.CURRENT_FOLDER,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the lines of the text report: run statistics followed by the `k` most frequent entities."""
    validate_top_k(k)
    return _run_and_publish(
        spark,
        data_dir,
        store,
        entities_dir,
        lambda run: run.write_report(run.entity_counts(), k),
    )


def entity_type_report(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    entities_dir: str = data.CURRENT_FOLDER,
) -> DataFrame:
    """Return the total detection count and the count for each of the six entity types, in report order."""
    return _run_and_publish(
        spark,
        data_dir,
        store,
        entities_dir,
        lambda run: run.write_type_report(run.entity_counts()),
    )


def ranking_per_dictionary(
    spark: SparkSession,
    data_dir: str,
    expected_folders: Sequence[str] = data.EXPECTED_FOLDERS,
) -> DataFrame:
    """Rank entities separately for each dictionary folder, tolerating missing or unreadable files."""
    dictionary_files = read_table(spark, data_dir, "dictionary_files")
    return rank_per_folder(
        *_read_files_and_fetches(spark, data_dir), dictionary_files, expected_folders
    )


def feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download status and post counts for each valid subscription."""
    return runs.get_feed_statuses(
        runs.join_feed_results(*_load_subscriptions_and_feeds(spark, data_dir))
    )


def run_outcomes_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run outcomes and statistics, treating each subscription file as a separate run."""
    return runs.compute_file_outcomes(
        runs.join_feed_results(*_load_subscriptions_and_feeds(spark, data_dir))
    )


def run_diagnostics(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return all warnings and errors, treating each subscription file as a separate run."""
    return store_file_diagnostics(
        *_read_files_and_fetches(spark, data_dir), store or new_work_dir(spark, "run")
    )


def top_entities_per_file(
    spark: SparkSession,
    data_dir: str,
    entities_dir: str = data.CURRENT_FOLDER,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the `k` most frequent entities, treating each subscription file as a separate run."""
    subscriptions, feeds = _load_subscriptions_and_feeds(spark, data_dir)
    counts = runs.count_entities_per_file(
        subscriptions, feeds, data.folder(spark, data_dir, entities_dir)
    )
    return get_top_entities(counts, k, within=["file_path"])
