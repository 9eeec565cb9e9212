"""Fault injection helpers for job crashes, file corruption and executor data loss."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from namewatch.storage.store import Store


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stop_at_commit(*, after: bool = False) -> Iterator[None]:
    """Crash a job once all its files are written: just before the commit, or just after it if `after` is set."""
    original_commit = Store.commit

    def crash_on_commit(store: Store) -> None:
        if after:
            original_commit(store)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", crash_on_commit)
        yield


@contextmanager
def unreadable_rows(folders: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the Parquet row groups in `folders`. Only scans that prune them by footer metadata succeed."""
    originals = {
        file: file.read_bytes()
        for folder in folders
        for file in Path(folder).glob("part-*")
    }
    for file, content in originals.items():
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4].ljust(footer_offset, b"\xff") + content[footer_offset:]
        )
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    try:
        yield
    finally:
        for file, content in originals.items():
            file.write_bytes(content)


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, first_after: float = 0.5
) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    The interval backs off exponentially so that queries eventually complete, even on slow machines.
    """
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def drop_shuffle_output(interval_seconds: float) -> None:
        while not stop_event.wait(interval_seconds):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
            interval_seconds *= 1.2

    thread = Thread(target=drop_shuffle_output, args=[first_after])
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
