from threading import Event

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from namewatch.llm import batches
from tests.support.builders import rows, settings


def test_prefetches_while_consumer_is_stalled_and_propagates_source_errors(monkeypatch):
    monkeypatch.setattr(batches, "_STALL_SECONDS", 0.01)
    reached = {2: Event(), 4: Event()}

    def source():
        yield from (0, 1)
        reached[2].set()
        yield from (2, 3)
        reached[4].set()
        raise OSError

    stream = batches._prefetch_when_stalled(source())
    assert next(stream) == 0 and reached[2].wait(30)
    assert [next(stream) for _ in range(3)] == [1, 2, 3] and reached[4].wait(30)
    with pytest.raises(OSError):
        next(stream)


def test_group_spanning_batches_is_complete_and_ordered(spark):
    def collect_ids(group_batches):
        yield pa.record_batch(
            {
                "ids": [
                    [
                        row_id
                        for batch in group_batches
                        for row_id in batch["id"].to_pylist()
                    ]
                ]
            }
        )

    df = spark.range(100).withColumn("group", F.col("id") % 20 - 10)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = rows(
            batches.map_groups(df, "group", ["id"], collect_ids, "ids array<bigint>")
        )
    assert actual == [(list(range(first_id, 100, 20)),) for first_id in range(20)]
