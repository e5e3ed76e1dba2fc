"""Streaming sinks with exactly-once semantics across restarts.

Each query's checkpoint is stored inside its output table's directory, so the two stay in sync.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelflens.sources.stored_table import StoredTable


def append_to_folder(df: DataFrame, path: str, interval: str | None) -> StreamingQuery:
    """Append to a Parquet directory using Spark's file sink, whose metadata log ``spark.read.parquet`` respects."""
    return _start(df.writeStream.format("parquet").option("path", path), path, interval)


def write_each_batch(
    df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch_df, batch_id)`` for each micro-batch not yet committed to ``table``.

    The callback's last action must be to commit step ``batch_id`` of ``table``.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.reached(batch_id):
            # The batch is being replayed after a crash. It must still execute so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return _start(
        df.writeStream.outputMode(output_mode).foreachBatch(write_if_uncommitted),
        table.path,
        interval,
    )


def _start(writer: DataStreamWriter, path: str, interval: str | None) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``"1 minute"``), or with ``availableNow`` if it is None."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
