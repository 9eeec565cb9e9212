"""Run a test class's queries concurrently, since a single query on small tables leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

_MAX_CONCURRENT_QUERIES = 6


def prefetch_query_results(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[Callable[[Callable], pa.Table]]:
    """Submit the `query` of every selected test in the requesting class, and yield a blocking result getter."""
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
        futures = {
            query: pool.submit(lambda fn: fn(spark, data_dir).toArrow(), query)
            for query in selected_queries
        }
        yield lambda query: futures[query].result()
        pool.shutdown(cancel_futures=True)
