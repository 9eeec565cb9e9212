"""Concurrency helpers that improve cluster utilization for small stages."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently in the caller's job group and return their results once all have finished."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]


def repartition_for_parallelism(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise coalesce into too few tasks."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)
