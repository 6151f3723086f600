"""Global running totals that avoid moving all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from pubimpact.session import get_shuffle_partitions
from pubimpact.sources.folders import Scratch


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], scratch: Scratch, **value_cols: Column
) -> DataFrame:
    """Add an inclusive running total of each of `value_cols`, named by its keyword.

    Rows are range-partitioned by `order_by` and materialized so that retried tasks see the same
    partitions. Each partition computes local running totals and adds the totals of all preceding
    partitions. These offsets take one row per partition, which bounds the broadcast size. The sort
    scans `df` twice.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = scratch.table(df.orderBy(*order_by).withColumns(position_cols))
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = sorted_df.groupBy("_range").agg(
        *[
            F.sum(F.sum(value)).over(preceding_window).alias(f"_{name}")
            for name, value in value_cols.items()
        ]
    )
    running_window = Window.partitionBy("_range").orderBy("_place")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_cols = [
        (coalesce(f"_{name}", lit(0)) + F.sum(value).over(running_window)).alias(name)
        for name, value in value_cols.items()
    ]
    return (
        sorted_df.repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
        .join(broadcast(offsets_df), "_range")
        .select(*df.columns, *total_cols)
    )
