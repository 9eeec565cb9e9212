"""Helpers for passing rows to Python workers in Arrow batches of bounded size."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, islice, pairwise
from operator import itemgetter
from threading import Event

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Splitting texts into words takes about twenty times their size in memory.
_BATCH_BYTES = 4 * 2**20
_STALL_SECONDS = 1.0

Transform = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size unless it is already configured, and return `df` unchanged."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply `func` to each batch of `values` as an Arrow UDF."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, _prefetch_when_stalled(batches))

    # Mark as nondeterministic so the optimizer does not copy the call into every filter and projection that uses it.
    return F.arrow_udf(apply, return_type).asNondeterministic()(values)


def map_batches(df: DataFrame, func: Transform, schema: str) -> DataFrame:
    """Stream the batches of each partition through `func`."""
    return limit_arrow_batch_size(df).mapInArrow(
        lambda batches: func(_prefetch_when_stalled(batches)), schema
    )


def map_groups(
    df: DataFrame, group_col: str, order: Sequence[str], func: Transform, schema: str
) -> DataFrame:
    """Stream the sorted rows of each group through `func` without loading the whole group into memory.

    `group_col` must be a non-null integer column. Consecutive values go to different partitions. These workloads
    are expensive per byte, so small shuffle partitions are not coalesced.
    """

    def split_by_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[group_col].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            ):
                yield keys[start], batch[start:end]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group_slices in groupby(split_by_group(batches), itemgetter(0)):
            yield from func(map(itemgetter(1), group_slices))

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = df.repartitionById(
        num_partitions, F.pmod(group_col, num_partitions).cast("int")
    )
    return map_batches(
        repartitioned.sortWithinPartitions(group_col, *order), apply, schema
    )


def _prefetch_when_stalled[T](batches: Iterator[T]) -> Iterator[T]:
    """Yield batches unchanged, prefetching one at a time with exponential backoff while the consumer is stalled.

    Spark sends input as fast as the socket accepts it. If the socket buffer overflows while the worker is writing a
    large result, TCP can stall in both directions until the worker reads again. Without prefetching, this deadlocks.
    """

    def prefetch(resumed: Event) -> None:
        timeout_seconds = _STALL_SECONDS * 2 ** len(prefetched)
        while not resumed.wait(timeout_seconds):
            prefetched.extend(islice(batches, 1))
            timeout_seconds *= 2

    prefetched: deque[T] = deque()
    with ThreadPoolExecutor(1) as pool:
        while (
            batch := prefetched.popleft() if prefetched else next(batches, None)
        ) is not None:
            future = pool.submit(prefetch, resumed := Event())
            try:
                yield batch
            finally:
                resumed.set()
            future.result()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` into a binary array without copying it. `offsets` are in elements, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def concat_bytes(values: pa.Array) -> memoryview:
    """Return a zero-copy view of the concatenated values of a binary array, which must not contain nulls."""
    if values.total_values_length == 0:
        return memoryview(b"")
    _, offsets, data = values.buffers()
    start = np.frombuffer(offsets, np.int32)[values.offset]
    return memoryview(data)[start : start + values.total_values_length]
