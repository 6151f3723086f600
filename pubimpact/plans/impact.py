"""Jobs that turn landed paper CSV files into typed tables and impact reports.

Input files are splittable across tasks unless `multiline` is set to allow line breaks in fields.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pubimpact.functions.scores import DEFAULT_WEIGHTS, Weights
from pubimpact.operators.papers import cast_cells, with_period
from pubimpact.operators.scoring import (
    build_complete_impact_report,
    build_impact_report_from_cells,
)
from pubimpact.sources.csv_files import BATCH, PAPERS, write_batch_reports, write_report
from pubimpact.sources.folders import list_partition_dirs, removing_scratch
from pubimpact.sources.tables import replace_partitions

logger = logging.getLogger(__name__)


def land_rows(paper_rows: DataFrame, landed: str) -> None:
    """Write raw string rows unchanged as CSV files partitioned by batch."""
    PAPERS.write_partitions(paper_rows, landed, ["batch"])


def load_typed_papers(
    spark: SparkSession, landed: str, table_path: str, multiline: bool = False
) -> DataFrame:
    """Load all landed rows into a typed table partitioned by batch and return the table."""
    papers = with_period(
        cast_cells(PAPERS.read_partitions(spark, landed, BATCH, multiline))
    )
    replace_partitions(papers, table_path, "batch")
    return spark.read.schema(papers.schema).parquet(table_path)


@removing_scratch()
def report_batches(
    spark: SparkSession,
    landed: str,
    reports: str,
    batches: Sequence[str] | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
    multiline: bool = False,
) -> list[str]:
    """Score the batches under `<landed>/batch=<name>/` and overwrite each batch's report.

    Processes `batches` (default: all) in a single job. Requested batches that have not landed are
    logged and returned, and get no report.
    """
    available = list_partition_dirs(spark, landed, "batch")
    selected = [batch for batch in available if batches is None or batch in batches]
    missing = [batch for batch in batches or () if batch not in available]
    if missing or not available:
        logger.warning(
            "No papers are landed in %s for %s", landed, missing or "any batch"
        )
    if selected:
        raw_df = PAPERS.read_partitions(spark, landed, BATCH, multiline)
        totals = build_impact_report_from_cells(
            raw_df.filter(col("batch").isin(selected)), weights=weights
        )
        write_batch_reports(totals, reports, selected)
    return missing


def report_corpus(
    spark: SparkSession,
    paper_files: str | list[str],
    report: str,
    complete_only: bool = False,
    weights: Weights = DEFAULT_WEIGHTS,
    multiline: bool = False,
) -> None:
    """Score paper CSV files or directories as one dataset and overwrite `report` with one file."""
    raw_df = PAPERS.read(spark, paper_files, multiline=multiline)
    report_cells(raw_df, report, complete_only, weights)


@removing_scratch()
def report_cells(
    cells: DataFrame,
    report: str,
    complete_only: bool = False,
    weights: Weights = DEFAULT_WEIGHTS,
) -> None:
    """Score landed rows as one dataset and overwrite `report` with one file."""
    if complete_only:
        write_report(build_complete_impact_report(cells, weights), report)
    else:
        write_report(build_impact_report_from_cells(cells, (), weights), report)
