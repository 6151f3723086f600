"""Stateful consumers that deduplicate paper versions and track running maxima per batch.

Neither uses a watermark, because a replay can arrive at any time. Both keep their state in
streaming aggregations, which are partially aggregated before the shuffle, so a hot key does not
overload a single task as it would with `dropDuplicates`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    greatest,
    struct,
    unix_micros,
    when,
)

from pubimpact.functions.scores import MAX_COLUMN_BY_COUNT
from pubimpact.operators.messages import parse_papers
from pubimpact.operators.papers import PAPER_KEY
from pubimpact.schemas import PAPER_VALUES
from pubimpact.sources.folders import Scratch, list_partition_dirs
from pubimpact.sources.tables import read_table_or_empty
from pubimpact.streaming.drain import drain_foreach_batch, write_epoch
from pubimpact.workspace import Workspace

# The maxima have only one row per topic, so avoid the cost of a state store per shuffle partition.
_LOW_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


def pass_new_versions(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Append the first occurrence of each paper version to a table and return the table."""
    versions = parse_papers(messages).select(*PAPER_KEY, *PAPER_VALUES)
    # In a stream, `current_timestamp` is the micro-batch timestamp and is stable across retries.
    seen_at = col("seen")
    new_versions = (
        versions.withColumn("seen", unix_micros(current_timestamp()))
        .groupBy(*versions.columns)
        .agg(when(F.min(seen_at) == F.max(seen_at), F.min(seen_at)).alias("seen"))
        .dropna(subset=["seen"])
    )

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        with Scratch(batch_df.sparkSession, "versions") as scratch:
            new_rows = _exclude_already_emitted(
                scratch.table(batch_df), epoch, workspace
            )
            write_epoch(new_rows, epoch, workspace.paper_versions)

    drain_foreach_batch(
        new_versions, write_batch, workspace.checkpoint("paper_versions"), "update"
    )
    return read_table_or_empty(versions, workspace.paper_versions)


def _exclude_already_emitted(
    batch_df: DataFrame, epoch: int, workspace: Workspace
) -> DataFrame:
    """Drop rows an earlier epoch emitted with the same timestamp, so results are clock-independent.

    All rows in an epoch share one timestamp, so predicate pushdown skips the Parquet files with
    any other timestamp.
    """
    spark = batch_df.sparkSession
    epoch_dirs = list_partition_dirs(spark, workspace.paper_versions, "epoch")
    earlier_dirs = [
        path for epoch_id, path in epoch_dirs.items() if int(epoch_id) < epoch
    ]
    if not earlier_dirs or not (first_row := batch_df.head()):
        return batch_df
    emitted_df = spark.read.schema(batch_df.schema).parquet(*earlier_dirs)
    return batch_df.subtract(emitted_df.filter(col("seen") == first_row.seen))


def track_maxima(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Update and return each batch's three maxima and the last offset at which any increased.

    Scores computed before that offset are stale.
    """
    offset = col("msg_offset")

    def max_with_earliest_offset(count_col: str) -> Column:
        sort_key = struct(
            -col(count_col), offset.alias("offset"), col(count_col).alias("value")
        )
        return F.min(when(col(count_col).isNotNull(), sort_key)).alias(count_col)

    batch_stats = (
        parse_papers(messages)
        .groupBy("batch")
        .agg(
            count("*").alias("sent_papers"),
            *map(max_with_earliest_offset, MAX_COLUMN_BY_COUNT),
        )
    )
    maxima = batch_stats.select(
        "batch",
        "sent_papers",
        *[
            col(f"{count_col}.value").alias(max_col)
            for count_col, max_col in MAX_COLUMN_BY_COUNT.items()
        ],
        greatest(*[f"{count_col}.offset" for count_col in MAX_COLUMN_BY_COUNT]).alias(
            "last_raised_offset"
        ),
    )

    def write_batch(batch_df: DataFrame, _epoch: int) -> None:
        batch_df.write.parquet(workspace.maxima, "overwrite")

    drain_foreach_batch(
        maxima,
        write_batch,
        workspace.checkpoint("maxima"),
        "complete",
        _LOW_PARTITION_SETTINGS,
    )
    return read_table_or_empty(maxima, workspace.maxima)
