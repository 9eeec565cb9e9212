"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from namewatch.storage.filesystem import Location

# Temporary directories created in the innermost `temporary_results` block.
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session in a single process may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_checkpoint_dir()


@cache
def _get_local_checkpoint_dir() -> str:
    checkpoint_dir = tempfile.mkdtemp(prefix="namewatch-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    return Path(checkpoint_dir).as_uri()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    app_dir = f"namewatch-{spark.sparkContext.applicationId}"
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid4().hex}"


def new_temporary_dir(spark: SparkSession, prefix: str) -> str:
    """Return a `new_work_dir` path that is deleted when the enclosing `temporary_results` block, if any, exits."""
    path = new_work_dir(spark, prefix)
    _temporary_paths.get([]).append(path)
    return path


def materialize(df: DataFrame, *, read_as: StructType | None = None) -> DataFrame:
    """Compute `df` once, write it as Parquet and return a DataFrame that reads those files.

    This truncates the lineage like `checkpoint()`, and also gives downstream steps column pruning and accurate
    size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_temporary_dir(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(read_as or df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate results it created."""
    path = new_temporary_dir(spark, "rows")
    with temporary_results(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete the block's temporary directories on exit. DataFrames backed by them must not be used afterwards."""
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            Location(spark, path).remove()
