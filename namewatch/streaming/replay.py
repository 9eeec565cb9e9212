"""Helpers to run streaming jobs on file sources and backfill them from stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from namewatch.plans.lineage import new_temporary_dir
from namewatch.sources.tables import (
    SCHEMAS,
    read_table,
    repartition_small_input,
    table_path,
)
from namewatch.storage.filesystem import Location

# A streaming job takes one stream per input table, and returns the writers of its outputs.
StreamingJob = Callable[..., Sequence[DataStreamWriter]]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# A backfill uses one state partition per core, or more if the input per partition would exceed this size.
_INPUT_BYTES_PER_PARTITION = 2**30
_FILES_PER_BATCH = 10_000
# By default Spark ignores a file that arrives more than a week after it was written.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files under `path` as a stream, including those in subdirectories."""
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def process_available_data(writers: Sequence[DataStreamWriter]) -> None:
    """Start the queries from their checkpoints, process all available data, and stop them."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def catch_up(
    spark: SparkSession, data_dir: str, tables: Sequence[str], job: StreamingJob
) -> None:
    """Run `job` on the unprocessed files in the directories of the given input tables."""
    process_available_data(
        job(
            *(
                read_parquet_stream(spark, table_path(data_dir, name), SCHEMAS[name])
                for name in tables
            )
        )
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job: StreamingJob,
    deliveries: int = 3,
) -> None:
    """Split copies of the input tables into `deliveries` chunks, and restart `job` from its checkpoints for each.

    This works for any table layout, including single files. Use `catch_up` to read a directory in place.
    """
    staging_dirs = [_stage(spark, data_dir, name, deliveries) for name in tables]
    writers = job(
        *(
            read_parquet_stream(spark, (staging_dir / "inbox").path, SCHEMAS[name])
            for name, staging_dir in zip(tables, staging_dirs)
        )
    )
    num_partitions = (
        sum(staging_dir.size() for staging_dir in staging_dirs)
        // _INPUT_BYTES_PER_PARTITION
    )
    with _override_shuffle_partitions(
        spark, max(num_partitions, spark.sparkContext.defaultParallelism)
    ):
        for delivery_id in range(deliveries):
            for staging_dir in staging_dirs:
                pending_dir = staging_dir / "waiting" / f"delivery={delivery_id}"
                if pending_dir.is_folder():
                    pending_dir.move_to(staging_dir / "inbox" / str(delivery_id))
            process_available_data(writers)


def _stage(spark: SparkSession, data_dir: str, name: str, deliveries: int) -> Location:
    """Create a staging directory with the table partitioned by delivery under `waiting`, and an empty `inbox`."""
    df = read_table(spark, data_dir, name).withColumn(
        "row", F.col("_metadata.row_index")
    )
    delivery_id = F.floor(
        F.col("row") * deliveries / (df.agg(F.max("row")).scalar() + 1)
    )
    staged_df = repartition_small_input(
        df.withColumn("delivery", delivery_id).drop("row"), table_path(data_dir, name)
    )
    staging_dir = Location(spark, new_temporary_dir(spark, "replay"))
    staged_df.write.partitionBy("delivery").parquet((staging_dir / "waiting").path)
    (staging_dir / "inbox").make_folder()
    return staging_dir


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set shuffle partitions. Stateful operators keep their first run's count; AQE cannot change it."""
    previous_count = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous_count)
