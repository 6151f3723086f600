"""Gap filling, running totals, merging and yearly rollups for quarterly score series.

A series has `class_code`, `pub_year`, `pub_quarter`, `total_score` and `paper_count`. Rows are
always aggregated by period first, so a window partition has one row per period regardless of how
many input rows the class has.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    inline,
    last,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from pubimpact.functions.periods import (
    COVERED_QUARTERS,
    QuarterRange,
    period_key,
    period_label,
    parse_period_label,
)

PERIOD = ("pub_year", "pub_quarter")
SERIES_KEY = ("class_code", *PERIOD)
_MEASURES = ("total_score", "paper_count")


def _cumulative_window(*order_by: str) -> WindowSpec:
    class_window = Window.partitionBy("class_code").orderBy(*order_by)
    return class_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sum_aggregates(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def sum_by_quarter(series: DataFrame) -> DataFrame:
    """Sum the measures by class and quarter, dropping rows with a null key."""
    return (
        series.dropna(subset=SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(*_sum_aggregates(*_MEASURES))
    )


def densify(series: DataFrame, quarters: QuarterRange = COVERED_QUARTERS) -> DataFrame:
    """Return one row per class and quarter in the range, with null measures where data is missing."""
    in_range = quarters.contains(col("pub_year"), col("pub_quarter"))
    entry = struct(period_key(*map(col, PERIOD)), struct(*_MEASURES))
    # The collected list is bounded: each class has at most one entry per quarter in the range.
    measures_by_period = map_from_entries(collect_list(when(in_range, entry)))
    grid = (
        sum_by_quarter(series)
        .groupBy("class_code")
        .agg(measures_by_period.alias("delivered"))
        .select("class_code", "delivered", inline(quarters.periods()))
    )
    period_measures = try_element_at("delivered", period_key(*map(col, PERIOD)))
    return grid.withColumn("own", period_measures).select(*SERIES_KEY, "own.*")


def with_running_total(series: DataFrame) -> DataFrame:
    """Add a running total per class. Quarters without a score are skipped and get a null total."""
    running_total = F.sum("total_score").over(_cumulative_window(*PERIOD))
    return series.withColumn(
        "cumulative_score", when(col("total_score").isNotNull(), running_total)
    )


def build_cumulative_series(series: DataFrame) -> DataFrame:
    """Aggregate the series by quarter and add its running total, without filling gaps."""
    return with_running_total(sum_by_quarter(series))


def fill_gaps(
    series: DataFrame,
    quarters: QuarterRange = COVERED_QUARTERS,
    gaps: Literal["carry", "zero"] = "carry",
) -> DataFrame:
    """Densify the series, fill its gaps and add the running total.

    'carry' forward-fills the last score, and the running total includes every filled value.
    'zero' fills gaps with 0, so each score is counted once.
    """
    dense = densify(series, quarters)
    if gaps == "zero":
        return with_running_total(dense.fillna(0, subset=_MEASURES))
    if gaps == "carry":
        forward_filled = last("total_score", ignorenulls=True).over(
            _cumulative_window(*PERIOD)
        )
        return with_running_total(dense.withColumn("total_score", forward_filled))
    raise ValueError(f"gaps must be 'carry' or 'zero', not {gaps!r}")


def merge(
    existing: DataFrame, new: DataFrame, recompute_total: bool = False
) -> DataFrame:
    """Sum two cumulative series by class and quarter, treating missing values as 0.

    The running totals are summed too, so the result dips in a quarter missing from either input.
    Set `recompute_total` to recompute the running total from the merged scores instead.
    """
    measures = (*_MEASURES, "cumulative_score")
    combined = existing.select(*SERIES_KEY, *measures).unionByName(
        new.select(*SERIES_KEY, *measures)
    )
    merged = (
        combined.groupBy(*SERIES_KEY)
        .agg(*_sum_aggregates(*measures))
        .fillna(0, subset=measures)
    )
    return with_running_total(merged) if recompute_total else merged


def sum_by_year(series: DataFrame) -> DataFrame:
    """Sum the scores by class and year, returning 0 for years whose scores are all null."""
    grouped = series.dropna(subset=SERIES_KEY).groupBy("class_code", "pub_year")
    return grouped.agg(coalesce(F.sum("total_score"), lit(0.0)).alias("total_score"))


def with_yearly_running_total(yearly_scores: DataFrame) -> DataFrame:
    """Add a running total per class, ordered by year."""
    return yearly_scores.withColumn(
        "cumulative_score", F.sum("total_score").over(_cumulative_window("pub_year"))
    )


def build_yearly_trend(
    existing: DataFrame, new: DataFrame, quarters: QuarterRange = COVERED_QUARTERS
) -> DataFrame:
    """Union the forward-filled `existing` series with `new` and sum the scores by year."""
    columns = (*SERIES_KEY, "total_score")
    return sum_by_year(
        fill_gaps(existing, quarters).select(*columns).unionByName(new.select(*columns))
    )


def filter_to_quarters(
    series: DataFrame, quarters: QuarterRange = COVERED_QUARTERS
) -> DataFrame:
    """Return the rows within the quarter range."""
    return series.filter(quarters.contains(col("pub_year"), col("pub_quarter")))


def preview(series: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first `num_rows` rows by class and period, numbered in `row_no`."""
    row = struct(
        *SERIES_KEY, *[name for name in series.columns if name not in SERIES_KEY]
    )
    head = (
        series.orderBy(*SERIES_KEY).limit(num_rows).agg(collect_list(row).alias("head"))
    )
    numbered = head.select(posexplode(array_sort("head")).alias("index", "row"))
    return numbered.select((col("index") + 1).alias("row_no"), "row.*")


def with_period_labels(series: DataFrame) -> DataFrame:
    """Add `period_label` and `period_key`, which identify a quarter in series files."""
    period = [col(column) for column in PERIOD]
    return series.withColumns(
        {"period_label": period_label(*period), "period_key": period_key(*period)}
    )


def with_period_from_label(series: DataFrame) -> DataFrame:
    """Add `pub_year` and `pub_quarter` by parsing `period_label`."""
    period = parse_period_label(col("period_label"))
    return series.withColumns({column: period[column] for column in PERIOD})
