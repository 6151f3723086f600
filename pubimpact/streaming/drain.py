"""Helpers that run a streaming query over all data available at its start (`availableNow`)."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pubimpact.session import get_unset_settings, using_settings

# Use RocksDB so state that grows with the papers or records stays on disk, off the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def drain_to_table(
    stream: DataFrame, table_path: str, checkpoint_path: str
) -> DataFrame:
    """Append the stream to a Parquet table exactly once and return the full table."""
    _run_streaming_query(
        stream,
        stream.writeStream.format("parquet").option("path", table_path),
        checkpoint_path,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(table_path)


def drain_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call `write_batch` with each micro-batch and its epoch ID.

    Offsets are committed only after `write_batch` returns, and a failed batch is retried with the
    same epoch. It must therefore be idempotent and overwrite any earlier output for that epoch.
    `settings` apply only to this query, which copies the session configuration when it starts.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    _run_streaming_query(stream, writer, checkpoint_path, **settings or {})


def write_epoch(batch_df: DataFrame, epoch: int, table_path: str) -> None:
    """Write a micro-batch to its epoch partition of a Parquet table, overwriting earlier attempts."""
    batch_df.write.parquet(f"{table_path}/epoch={epoch}", "overwrite")


def _run_streaming_query(
    stream: DataFrame, writer: DataStreamWriter, checkpoint_path: str, **settings: str
) -> None:
    spark = stream.sparkSession
    with using_settings(
        spark, get_unset_settings(spark, _STATE_STORE_SETTINGS) | settings
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
