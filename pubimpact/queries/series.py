"""Trend queries over the two input score series: `existing` (sparse) and `new`.

Rows without a class or quarter are dropped, and rows for the same class and quarter are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pubimpact.analytics import classes, forecasts
from pubimpact.operators import series
from pubimpact.operators.series import SERIES_KEY
from pubimpact.plans import trends
from pubimpact.session import run_concurrently
from pubimpact.sources.csv_files import QUARTERLY
from pubimpact.sources.folders import Scratch
from pubimpact.sources.tables import read_table
from pubimpact.workspace import Workspace

_LABELLED_COLUMNS = (
    *SERIES_KEY,
    "period_label",
    "total_score",
    "paper_count",
    "cumulative_score",
)


def _read_feeds(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return read_table(spark, data_dir, "series_rows").filter(col("feed").isin(*names))


def _load_cumulative_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    existing_df = _read_feeds(spark, data_dir, "existing")
    new_df = _read_feeds(spark, data_dir, "new")
    return series.fill_gaps(existing_df), series.build_cumulative_series(new_df)


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly scores per class by forward-filling the existing series and merging in the new one.

    Both series are read from CSV. The filled, cumulative and merged quarterly series are written as
    intermediate outputs so that each yearly figure can be traced to its inputs.
    """
    with Scratch(spark, "feeds") as scratch:
        existing_path = scratch / "existing"
        new_path = scratch / "new"
        QUARTERLY.write(_read_feeds(spark, data_dir, "existing"), existing_path)
        QUARTERLY.write(_read_feeds(spark, data_dir, "new"), new_path)
        return trends.run_trends(
            spark, existing_path, new_path, Workspace.temporary(spark), multiline=True
        )


def cumulative_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new series per class and quarter, with its running total.

    Missing quarters are not filled. A quarter with a null score has a null running total, and the
    total resumes at the next scored quarter.
    """
    path = Workspace.temporary(spark).trend("cumulative")
    cumulative_df = trends.write_cumulative(_read_feeds(spark, data_dir, "new"), path)
    return cumulative_df.select(*_LABELLED_COLUMNS, "period_key")


def filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the existing series' scores across every quarter in the covered range.

    Paper counts are not filled, so a null count marks a quarter missing from the input. The running
    total includes every forward-filled score.
    """
    path = Workspace.temporary(spark).trend("filled")
    return trends.write_filled(_read_feeds(spark, data_dir, "existing"), path).select(
        *_LABELLED_COLUMNS
    )


def merge_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the forward-filled existing series and the new series by class and quarter.

    Running totals are summed too, so the combined total dips in quarters missing from the new series.
    """
    path = Workspace.temporary(spark).trend("merged")
    return trends.write_merged(*_load_cumulative_feeds(spark, data_dir), path).select(
        *_LABELLED_COLUMNS
    )


def merge_stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the filled and cumulative series using only their stored files.

    The merge reads the output of earlier runs and writes the combined quarterly and yearly series.
    """
    with Scratch(spark, "series") as scratch:
        filled_path = scratch / "filled"
        cumulative_path = scratch / "cumulative"
        run_concurrently(
            spark,
            lambda: trends.write_filled(
                _read_feeds(spark, data_dir, "existing"), filled_path
            ),
            lambda: trends.write_cumulative(
                _read_feeds(spark, data_dir, "new"), cumulative_path
            ),
        )
        workspace = Workspace.temporary(spark)
        merged_df = trends.merge_series_files(
            spark, filled_path, cumulative_path, workspace, multiline=True
        )
    return merged_df.select(*_LABELLED_COLUMNS)


def merge_series_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the two series and recompute the running total so it does not dip in missing quarters."""
    merged_df = series.merge(
        *_load_cumulative_feeds(spark, data_dir), recompute_total=True
    )
    return series.with_period_labels(merged_df).select(*_LABELLED_COLUMNS)


def cumulative_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the new series by class and year, with its running total."""
    path = Workspace.temporary(spark).trend("cumulative_yearly")
    return trends.write_cumulative_yearly(
        series.sum_by_year(_read_feeds(spark, data_dir, "new")), path
    )


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the cumulative new series, ordered by class and period."""
    preview_df = series.preview(
        series.build_cumulative_series(_read_feeds(spark, data_dir, "new"))
    )
    return (
        series.with_period_labels(preview_df)
        .select("row_no", *_LABELLED_COLUMNS)
        .drop(*series.PERIOD)
    )


def combined_series_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both series, zero-fill missing quarters in the covered range and add a running total.

    Scores are not forward-filled, so a class's final running total equals the sum of its input scores.
    """
    return series.fill_gaps(
        series.filter_to_quarters(_read_feeds(spark, data_dir, "existing", "new")),
        gaps="zero",
    )


def leading_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's top ten classes by cumulative impact, with their previous rank.

    The previous rank is computed over all classes, so it is also available for classes that have
    just entered the top ten.
    """
    return classes.get_top_classes(combined_series_zero_filled(spark, data_dir))


def class_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's share of yearly impact and its year-over-year growth.

    Growth is null if the class has no row for the immediately preceding year.
    """
    yearly_df = series.build_yearly_trend(
        _read_feeds(spark, data_dir, "existing"), _read_feeds(spark, data_dir, "new")
    )
    return classes.compute_yearly_growth(yearly_df)


def forecast_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each class's quarterly scores for the last covered year from earlier years.

    Only classes with at least eight earlier scores are forecast. Actual scores are returned for
    comparison and do not affect the forecast.
    """
    return forecasts.forecast_year(_read_feeds(spark, data_dir, "new"))
