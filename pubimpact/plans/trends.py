"""Jobs that turn quarterly reports into gap-filled, cumulative, merged and yearly trend files.

Each `write_` function overwrites a CSV with a header row, sorted by class and then period. It
returns the rows read back from that CSV, so downstream steps do not recompute them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pubimpact.functions.periods import COVERED_QUARTERS, QuarterRange
from pubimpact.operators import series
from pubimpact.schemas import ARTICLE_BATCH
from pubimpact.session import run_concurrently
from pubimpact.sources import csv_files
from pubimpact.sources.csv_files import CsvLayout
from pubimpact.workspace import Workspace

_YEAR_KEY = ("class_code", "pub_year")


def _repartition_by_class(df: DataFrame) -> DataFrame:
    # A single shuffle serves both the per-class running totals and the output sort order.
    return df.repartitionByRange("class_code")


def _write_sorted(
    layout: CsvLayout, df: DataFrame, sort_cols: Sequence[str], path: str
) -> DataFrame:
    layout.write(df.orderBy(*sort_cols), path)
    return layout.read(df.sparkSession, path)


def _write_with_period_labels(layout: CsvLayout, df: DataFrame, path: str) -> DataFrame:
    written = _write_sorted(
        layout, series.with_period_labels(df), series.SERIES_KEY, path
    )
    return series.with_period_from_label(written)


def write_cumulative(quarterly_df: DataFrame, path: str) -> DataFrame:
    """Write a quarterly series with its running total."""
    cumulative = series.with_running_total(
        _repartition_by_class(series.sum_by_quarter(quarterly_df))
    )
    return _write_with_period_labels(csv_files.CUMULATIVE, cumulative, path)


def write_filled(
    quarterly_df: DataFrame, path: str, quarter_range: QuarterRange = COVERED_QUARTERS
) -> DataFrame:
    """Write a gap-filled quarterly series with its running total."""
    filled = series.fill_gaps(
        _repartition_by_class(series.sum_by_quarter(quarterly_df)), quarter_range
    )
    return _write_with_period_labels(csv_files.LABELLED, filled, path)


def write_merged(existing_df: DataFrame, new_df: DataFrame, path: str) -> DataFrame:
    """Write the sum of two cumulative series."""
    return _write_with_period_labels(
        csv_files.LABELLED, series.merge(existing_df, new_df), path
    )


def write_yearly(yearly_df: DataFrame, path: str) -> DataFrame:
    """Write yearly scores."""
    return _write_sorted(csv_files.YEARLY, yearly_df, _YEAR_KEY, path)


def write_cumulative_yearly(yearly_df: DataFrame, path: str) -> DataFrame:
    """Write yearly scores with their running total."""
    cumulative = series.with_yearly_running_total(_repartition_by_class(yearly_df))
    return _write_sorted(csv_files.CUMULATIVE_YEARLY, cumulative, _YEAR_KEY, path)


def run_trends(
    spark: SparkSession,
    existing_files: str,
    new_files: str,
    workspace: Workspace,
    quarter_range: QuarterRange = COVERED_QUARTERS,
    multiline: bool = False,
) -> DataFrame:
    """Gap-fill the existing series, merge it with the new one, and return the yearly scores.

    Both inputs are quarterly report CSVs. Each step's output is saved with the workspace's trends.
    """
    existing_df, new_df = (
        csv_files.QUARTERLY.read(spark, files, multiline=multiline)
        for files in (existing_files, new_files)
    )
    filled, cumulative = run_concurrently(
        spark,
        lambda: write_filled(existing_df, workspace.trend("filled"), quarter_range),
        lambda: write_cumulative(new_df, workspace.trend("cumulative")),
    )
    return _merge_and_roll_up(filled, cumulative, workspace)


def merge_series_files(
    spark: SparkSession,
    first_path: str,
    second_path: str,
    workspace: Workspace,
    multiline: bool = False,
) -> DataFrame:
    """Merge two stored, accumulated Year.Quarter series, and return the combined one.

    Nothing is filled or accumulated again. The yearly scores are written beside the result.
    """
    series_dfs = (
        csv_files.LABELLED.read_by_header(spark, path, multiline)
        for path in (first_path, second_path)
    )
    _merge_and_roll_up(*map(series.with_period_from_label, series_dfs), workspace)
    return series.with_period_from_label(
        csv_files.LABELLED.read(spark, workspace.trend("merged"))
    )


def _merge_and_roll_up(
    first_df: DataFrame, second_df: DataFrame, workspace: Workspace
) -> DataFrame:
    merged = write_merged(first_df, second_df, workspace.trend("merged"))
    return write_yearly(series.sum_by_year(merged), workspace.trend("yearly"))


def build_trends_from_reports(
    reports: DataFrame,
    workspace: Workspace,
    quarter_range: QuarterRange = COVERED_QUARTERS,
) -> DataFrame:
    """Concatenate per-batch reports and return each class's yearly and cumulative impact.

    The site report is sparse and is gap-filled; the index reports are used as is.
    """
    sort_cols = ("batch", *series.SERIES_KEY)
    quarterly_df = _write_sorted(
        csv_files.CONCATENATED, reports, sort_cols, workspace.trend("quarterly")
    )
    is_site = col("batch") == ARTICLE_BATCH
    yearly_df = series.build_yearly_trend(
        quarterly_df.filter(is_site), quarterly_df.filter(~is_site), quarter_range
    )
    return write_cumulative_yearly(yearly_df, workspace.trend("cumulative_yearly"))
