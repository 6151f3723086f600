"""Sessionization of each topic's traffic into producer runs, split at gaps over the idle timeout.

A session window would send an entire topic to one task, and with a watermark it would drop late
messages. Instead, messages are aggregated into time slots as long as the idle timeout. A run cannot
break within a slot, so runs can be derived exactly from the slots, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag, lit, pmod, when

from pubimpact.functions.periods import ntz_to_epoch_seconds
from pubimpact.operators.messages import with_paper_count
from pubimpact.sources.tables import read_table_or_empty
from pubimpact.streaming.drain import drain_foreach_batch, write_epoch
from pubimpact.workspace import Workspace

IDLE_TIMEOUT_SECONDS = 20

# Slots are first merged within blocks of this size, which are processed in parallel.
SLOTS_PER_BLOCK = 4096

_SPAN_COLUMNS = ("topic", "started_at", "ended_at", "message_count", "paper_count")


def _time_slot(timestamp_col: str, idle_seconds: int) -> Column:
    return floor(ntz_to_epoch_seconds(col(timestamp_col)) / idle_seconds)


def _aggregate_spans(spans: DataFrame, *keys: str | Column) -> DataFrame:
    aggregated = spans.groupBy("topic", *keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("message_count").alias("message_count"),
        F.sum("paper_count").alias("paper_count"),
    )
    return aggregated.select(*_SPAN_COLUMNS)


def _merge_adjacent_spans(
    spans: DataFrame, idle_seconds: int, *partition_cols: str
) -> DataFrame:
    window = Window.partitionBy("topic", *partition_cols).orderBy("started_at")
    gap_seconds = ntz_to_epoch_seconds(col("started_at")) - ntz_to_epoch_seconds(
        lag("ended_at").over(window)
    )
    flagged = spans.withColumn("breaks", gap_seconds > idle_seconds)
    return _aggregate_spans(
        flagged.withColumn("run", count_if("breaks").over(window)),
        *partition_cols,
        "run",
    )


def count_traffic(
    messages: DataFrame, workspace: Workspace, idle_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Append message and paper counts per topic and time slot to the traffic table and return it."""
    spans = with_paper_count(messages).select(
        "topic",
        col("sent_at").alias("started_at"),
        col("sent_at").alias("ended_at"),
        lit(1).cast("bigint").alias("message_count"),
        col("paper_count").cast("bigint"),
    )

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        write_epoch(
            _aggregate_spans(batch_df, _time_slot("started_at", idle_seconds)),
            epoch,
            workspace.traffic,
        )

    drain_foreach_batch(spans, write_batch, workspace.checkpoint("traffic"))
    return read_table_or_empty(spans, workspace.traffic)


def sessionize_producer_runs(
    traffic: DataFrame,
    idle_seconds: int = IDLE_TIMEOUT_SECONDS,
    slots_per_block: int = SLOTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per topic and run from `count_traffic` output with the same `idle_seconds`."""
    first_slot = _time_slot("started_at", idle_seconds)
    last_slot = _time_slot("ended_at", idle_seconds)
    slots = _aggregate_spans(traffic, first_slot).withColumn(
        "block", floor(first_slot / slots_per_block)
    )
    runs = _merge_adjacent_spans(slots, idle_seconds, "block")

    # Only runs in a block's first or last slot can cross a block boundary: at most two per block.
    # Those are merged per topic, while every other run gets its own window partition.
    block_size = lit(slots_per_block)
    at_boundary = (pmod(first_slot, block_size) == 0) | (
        pmod(last_slot + 1, block_size) == 0
    )
    inner_slot = when(~at_boundary, first_slot)
    return _merge_adjacent_spans(
        runs.withColumn("inner_slot", inner_slot), idle_seconds, "inner_slot"
    )
