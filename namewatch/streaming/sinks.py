"""Exactly-once sinks. A streaming job returns their writers, and its caller chooses a trigger and starts them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from namewatch.plans.lineage import temporary_results
from namewatch.session import STATE_STORE_SETTINGS
from namewatch.storage.store import Store


def store_sink(
    stream_df: DataFrame, path: str, process_batch: Callable[[Store, DataFrame], object]
) -> DataStreamWriter:
    """Apply `process_batch` to the store at `path` for each micro-batch of new or updated rows.

    The batch ID is committed with the tables, so writes are idempotent when Spark replays a batch after a
    restart. The checkpoint is kept under `path`, because neither it nor the store is usable without the other.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(stream_df.sparkSession, path)
        if batch_id <= store.notes.get("batch_id", -1):
            # Evaluate the batch anyway: Spark saves upstream operator state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_results(store.spark):
            process_batch(store, batch_df)
        store.notes["batch_id"] = batch_id
        store.commit()

    writer = (
        _create_stream_writer(stream_df).outputMode("update").foreachBatch(write_batch)
    )
    return writer.option("checkpointLocation", f"{path}/_checkpoints/store")


def file_sink(stream_df: DataFrame, path: str, name: str) -> DataStreamWriter:
    """Append the stream to the Parquet directory `name` under `path`."""
    options = {
        "path": f"{path}/{name}",
        "checkpointLocation": f"{path}/_checkpoints/{name}",
    }
    return (
        _create_stream_writer(stream_df)
        .outputMode("append")
        .format("parquet")
        .options(**options)
    )


def _create_stream_writer(stream_df: DataFrame) -> DataStreamWriter:
    """Return the stream's writer, defaulting the session to the RocksDB state store unless already configured."""
    conf = stream_df.sparkSession.conf
    for key, default in STATE_STORE_SETTINGS.items():
        conf.set(key, conf.get(key, default))
    return stream_df.writeStream
