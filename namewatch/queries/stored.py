"""Jobs that maintain persisted tables under `store`, or in a new work directory if it is omitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.jobs import (
    export,
    gazetteer_table,
    landing,
    name_index,
    post_table,
    publishing,
    recount,
    running_counts,
    snapshots,
)
from namewatch.plans.lineage import new_temporary_dir, temporary_results, new_work_dir
from namewatch.queries import data
from namewatch.sources.fetch_logs import read_fetch_log, write_fetch_log
from namewatch.sources.tables import read_table


def land_feed_posts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest JSON Lines fetch logs into the posts and quarantine tables, and reconcile the daily counts."""
    path = store or new_work_dir(spark, "landed")
    with temporary_results(spark):
        fetch_log_dir = new_temporary_dir(spark, "fetch-log")
        write_fetch_log(data.fetches(spark, data_dir), fetch_log_dir)
        landing.land_fetches(read_fetch_log(spark, fetch_log_dir), path)
    return landing.reconcile(spark, path)


def upsert_posts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert fetched posts into the archived posts and return the latest version of each."""
    path = store or new_work_dir(spark, "posts")
    with temporary_results(spark):
        post_table.create_post_table(read_table(spark, data_dir, "posts"), path)
        post_table.upsert_fetched_posts(data.fetches(spark, data_dir), path)
    return post_table.read_post_table(spark, path)


def refresh_feed_snapshots(
    spark: SparkSession, data_dir: str, store: str | None = None, batches: int = 3
) -> DataFrame:
    """Backfill snapshots in batches, newest first, and return each feed's latest attempt and last non-null body."""
    path = store or new_work_dir(spark, "snapshots")
    with temporary_results(spark):
        snapshots.backfill_snapshots(
            read_table(spark, data_dir, "feed_fetches"), path, batches
        )
    return snapshots.read_snapshots(spark, path)


def incremental_entity_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update running entity counts by capture week, recomputing a week only if it has changed."""
    path = store or new_work_dir(spark, "running-counts")
    posts = data.posts(spark, data_dir)
    weeks = running_counts.list_capture_weeks(posts)
    dictionary = data.entities(spark, data_dir)
    # The second pass resumes from persisted state alone, as it would after a restart.
    with temporary_results(spark):
        for batch_weeks in (weeks[: len(weeks) // 2], weeks):
            running_counts.add_weeks(posts, batch_weeks, dictionary, path)
    return running_counts.read_running_counts(spark, path)


def recount_after_dictionary_change(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    before: str = data.CURRENT_FOLDER,
    after: str = data.NEXT_FOLDER,
) -> DataFrame:
    """Migrate the stored counts from dictionary folder `before` to `after` and return the change per entity."""
    path = store or new_work_dir(spark, "counts")
    posts = data.posts(spark, data_dir)
    with temporary_results(spark):
        recount.apply_dictionary(posts, data.folder(spark, data_dir, before), path)
        return recount.apply_dictionary(
            posts, data.folder(spark, data_dir, after), path
        )


def merge_gazetteer_edits(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge the full change log into the gazetteer table and return the result."""
    path = store or new_work_dir(spark, "gazetteer")
    with temporary_results(spark):
        gazetteer_table.create_gazetteer_table(
            read_table(spark, data_dir, "gazetteer"), path
        )
        gazetteer_table.merge_edits(
            read_table(spark, data_dir, "gazetteer_edits"), path
        )
    return gazetteer_table.read_gazetteer_table(spark, path)


def publish_dictionary_folder(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish the edited gazetteer as a folder of dictionary files and return each entry's publish status."""
    with temporary_results(spark):
        entries = merge_gazetteer_edits(
            spark, data_dir, new_temporary_dir(spark, "gazetteer")
        )
        return publishing.publish_dictionary(
            entries, store or new_work_dir(spark, "dictionary")
        )


def export_tagged_posts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export the current posts with their tags and read back a summary of each exported post."""
    path = store or new_work_dir(spark, "export")
    with temporary_results(spark):
        export.export_posts(
            data.posts(spark, data_dir), data.entities(spark, data_dir), path
        )
    return export.read_export(spark, path).select(
        "post_id",
        "feed_url",
        "created_day",
        F.array_size("tags").alias("n_tags"),
        F.array_join("tags", "; ").alias("tags"),
    )


def build_entity_index(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the inverted index from entity names to posts and return all of its rows."""
    path = store or new_work_dir(spark, "index")
    with temporary_results(spark):
        name_index.build_index(
            data.posts(spark, data_dir), data.entities(spark, data_dir), path
        )
    return name_index.read_index(spark, path)
