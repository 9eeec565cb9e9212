"""Input tables and their declared schemas. Each is stored in the data directory as `<name>.parquet`."""

from itertools import islice
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from namewatch.storage.filesystem import Location

SCHEMAS = {
    "subscription_files": "file_path string, file_text string",
    "feed_fetches": "fetch_id bigint, url string, fetched_at timestamp, http_status int, body string",
    "posts": (
        "post_id string, feed_url string, fetched_at timestamp, created_at timestamp, author string, "
        "title string, selftext string, score int, crosspost_of string"
    ),
    "dictionary_files": "entities_dir string, file_name string, file_text string",
    "entities": "entity_type string, entity_name string",
    "gazetteer": "entry_id bigint, type_label string, raw_name string, alias_of bigint",
    "gazetteer_edits": (
        "edit_id bigint, entry_id bigint, edited_at timestamp, edit_kind string, "
        "type_label string, raw_name string"
    ),
    "mention_labels": "label_id bigint, left_text string, mention string, right_text string, true_type string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# Target Parquet row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20
# Minimum amount of compressed text that justifies a separate task.
_BYTES_PER_TASK = 768 * 2**10


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table and repartition it if small, since parsing or tokenising costs far more than the scan."""
    return repartition_small_input(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` if scanning its files at `path` would leave at least half of the cores idle.

    Large tables already have enough parallelism and are never shuffled here.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = list(islice(Location(df.sparkSession, path).file_sizes(), num_cores))
    num_row_groups = sum(ceil(size / ROW_GROUP_BYTES) for size in file_sizes)
    num_partitions = min(num_cores, ceil(sum(file_sizes) / _BYTES_PER_TASK))
    return (
        df.repartition(num_partitions)
        if 0 < 2 * num_row_groups <= num_partitions
        else df
    )
