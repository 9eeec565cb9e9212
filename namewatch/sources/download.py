"""Download subscribed feeds on the executors and return the responses as fetch log rows."""

from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch import __version__
from namewatch.plans.lineage import materialize

WEB_SCHEMES = ("http", "https")

_COLUMNS = {
    "url": "string",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
_CONNECTIONS_PER_TASK = 8
# Each task yields its response bodies to Spark after this many downloads to bound memory usage.
_DOWNLOADS_PER_BATCH = 128


def download_feeds(
    subscriptions: DataFrame,
    *,
    timeout_seconds: float = 30,
    schemes: Collection[str] = WEB_SCHEMES,
) -> DataFrame:
    """Download each distinct `url` once. A failed download produces a row with a null body.

    `schemes` is an allowlist, so a subscription cannot read an executor's local files unless it includes
    "file". The result is materialized eagerly because downloads are non-deterministic.
    """
    download = partial(_download, timeout_seconds=timeout_seconds, schemes=schemes)

    def download_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(_CONNECTIONS_PER_TASK) as pool:
            for batch in batches:
                for start in range(0, len(batch), _DOWNLOADS_PER_BATCH):
                    urls = batch["url"].iloc[start : start + _DOWNLOADS_PER_BATCH]
                    yield pd.DataFrame(pool.map(download, urls), columns=list(_COLUMNS))

    num_partitions = subscriptions.sparkSession.sparkContext.defaultParallelism
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    fetches = (
        subscriptions.select("url")
        .distinct()
        .repartition(num_partitions)
        .mapInPandas(download_batches, schema)
    )
    return materialize(
        fetches.select(F.xxhash64("url", "fetched_at").alias("fetch_id"), *_COLUMNS)
    )


def _download(url: str, timeout_seconds: float, schemes: Collection[str]) -> tuple:
    started_at = datetime.now(UTC)
    status = None
    body = None
    try:
        if urlsplit(url).scheme in schemes:
            request = Request(url, headers={"User-Agent": f"namewatch/{__version__}"})
            with urlopen(request, timeout=timeout_seconds) as response:
                status = response.status
                body = response.read().decode()
    except HTTPError as error:
        status = error.code
    except (OSError, HTTPException, ValueError):
        body = None
    return url, started_at, status, body
