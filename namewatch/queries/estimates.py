"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from namewatch.jobs import reach
from namewatch.operators import estimates
from namewatch.plans.lineage import temporary_results, new_work_dir
from namewatch.queries import data
from namewatch.sources.tables import read_table


def approx_entity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors and feeds that mention each gazetteer name."""
    return estimates.estimate_name_reach(
        data.posts(spark, data_dir), data.gazetteer(spark, data_dir)
    )


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate the number of distinct authors per name and week from stored daily sketches."""
    sketch_path = store or new_work_dir(spark, "sketches")
    with temporary_results(spark):
        reach.add_daily_sketches(
            data.posts(spark, data_dir), data.entities(spark, data_dir), sketch_path
        )
    return reach.estimate_weekly_reach(spark, sketch_path)


def approx_frequent_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tokens that are not in the dictionary."""
    return estimates.estimate_frequent_unknown_tokens(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def approx_post_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of post length per feed."""
    return estimates.estimate_length_quantiles(read_table(spark, data_dir, "posts"))


def sampled_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post counts per name from a deterministic 10% sample, as a cheap preview."""
    return estimates.estimate_name_counts(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )
