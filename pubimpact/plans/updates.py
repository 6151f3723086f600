"""Jobs that upsert incoming papers into the paper table and refresh the affected reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pubimpact.operators.messages import get_latest_papers
from pubimpact.operators.papers import (
    PAPER_KEY,
    get_changed_papers,
    get_merged_papers,
    join_paper_updates,
)
from pubimpact.operators.scoring import aggregate_quarterly_totals, score_papers
from pubimpact.sources.csv_files import write_batch_reports
from pubimpact.sources.folders import Scratch, materialize
from pubimpact.sources.stores import AppendOnlyTable, KeyedTable
from pubimpact.sources.tables import get_partition_values

_STORED_PAPER_SCHEMA = (
    "paper_id string, public_date date, source_weight double, author_count int, "
    "citation_count int, ref_count int, classes array<string>, batch string"
)


def open_paper_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that holds the current version of each paper, partitioned by batch."""
    return KeyedTable(
        AppendOnlyTable(spark, path, _STORED_PAPER_SCHEMA, ["batch"]), PAPER_KEY
    )


def find_changes(joined: DataFrame) -> DataFrame:
    """Materialize the new or changed incoming papers in `joined`, labelled by `outcome`."""
    return materialize(get_changed_papers(joined))


def write_reports(
    papers: DataFrame,
    reports_dir: str,
    batches: list[str] | None = None,
    maxima: DataFrame | None = None,
) -> None:
    """Score already deduplicated papers and overwrite the reports of `batches` (default: all)."""
    write_batch_reports(
        aggregate_quarterly_totals(score_papers(papers, maxima=maxima)),
        reports_dir,
        batches,
    )


def refresh_reports(
    joined: DataFrame,
    changes: DataFrame,
    reports_dir: str,
    maxima: DataFrame | None = None,
) -> list[str]:
    """Overwrite the reports of the batches affected by `changes` and return the batch names.

    Each affected batch in `joined` is fully rescored, since a new maximum changes all its scores.
    """
    batches = get_partition_values(changes, "batch")
    if batches:
        merged = get_merged_papers(joined.filter(col("batch").isin(batches)))
        write_reports(merged, reports_dir, batches, maxima)
    return batches


def merge_messages(
    table: KeyedTable, messages: DataFrame, reports_dir: str | None = None
) -> DataFrame:
    """Upsert incoming papers into `table`, refresh `reports_dir` if given, and return the changes.

    The table is updated last, so retrying an interrupted run detects the same changes.
    """
    stored = table.read()
    with Scratch(stored.sparkSession, "arrived") as scratch:
        incoming = scratch.table(get_latest_papers(messages))
        affected = stored.filter(
            col("batch").isin(get_partition_values(incoming, "batch"))
        )
        joined = join_paper_updates(
            affected, incoming, keep_in=scratch if reports_dir else None
        )
        changes = find_changes(joined)
        if reports_dir:
            refresh_reports(joined, changes, reports_dir)
    if not changes.isEmpty():
        table.merge(changes.drop("outcome"))
    return changes
