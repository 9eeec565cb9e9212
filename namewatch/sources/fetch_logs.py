"""Read and write fetch logs as JSON Lines, the crawler's output format."""

from pyspark.sql import DataFrame, SparkSession

from namewatch.sources.tables import SCHEMAS

# Spark's default format would truncate timestamps to milliseconds.
_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX", "timeZone": "UTC"}


def write_fetch_log(fetches: DataFrame, path: str) -> None:
    """Write fetches to a new folder. A failed download has "body": null; an empty response has "body": ""."""
    fetches.write.options(**_OPTIONS).json(path, ignoreNullFields=False)


def read_fetch_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a fetch log, failing fast on malformed records, which would otherwise look like failed downloads."""
    return spark.read.options(**_OPTIONS).json(
        path, SCHEMAS["feed_fetches"], mode="FAILFAST"
    )
