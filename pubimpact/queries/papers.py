"""Reports and analytics queries over the landed paper rows.

Papers are deduplicated by batch and id, keeping the most cited version. Corpus-wide queries ignore
the batch and deduplicate by id alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pubimpact.analytics import classes, forecasts
from pubimpact.functions.scores import MAX_COLUMN_BY_COUNT
from pubimpact.operators import papers, scoring
from pubimpact.operators.messages import get_latest_papers
from pubimpact.operators.papers import PAPER_KEY
from pubimpact.operators.relational import bloom_filter_join
from pubimpact.plans import impact, trends, updates
from pubimpact.schemas import PAPER_VALUES
from pubimpact.sources.csv_files import QUARTERLY, read_batch_reports
from pubimpact.sources.folders import Scratch, materialize
from pubimpact.sources.tables import read_table
from pubimpact.workspace import Workspace


def _read_paper_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "paper_rows")


def _load_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return papers.deduplicate_papers(_read_paper_rows(spark, data_dir))


def _load_scored_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_papers(materialize(_load_papers(spark, data_dir)))


@contextmanager
def _landed_csv_dir(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Write the paper rows as CSV files to a temporary directory and yield its path."""
    with Scratch(spark, "landed") as scratch:
        impact.land_rows(_read_paper_rows(spark, data_dir), scratch.folder)
        yield scratch.folder


def impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each batch's CSV report of total score and paper count per class and quarter.

    This is the library's main output. A paper's score is a weighted combination of its citation,
    reference and author counts, each normalized by the batch maximum. Each of the paper's classes
    receives the full score. Papers with a missing count are still included in the paper count, and
    papers without a date are grouped separately.
    """
    workspace = Workspace.temporary(spark)
    with _landed_csv_dir(spark, data_dir) as landed_dir:
        impact.report_batches(spark, landed_dir, workspace.reports, multiline=True)
    return read_batch_reports(spark, workspace.reports)


def impact_report_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single report across all batches, using only papers with no missing values.

    The paper count and total score cover the same papers, so their ratio is a valid mean.
    Incomplete papers still contribute to the maxima.
    """
    report_path = Workspace.temporary(spark).corpus_report
    with _landed_csv_dir(spark, data_dir) as landed_dir:
        impact.report_corpus(
            spark, landed_dir, report_path, complete_only=True, multiline=True
        )
    return QUARTERLY.read(spark, report_path)


def papers_to_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly and cumulative impact per class from the landed papers of both sources.

    The site report is sparse, so its scores are forward-filled before the index reports are added.
    Papers without a date are excluded.
    """
    reports_df = scoring.build_impact_report_from_cells(
        _read_paper_rows(spark, data_dir)
    )
    return trends.build_trends_from_reports(reports_df, Workspace.temporary(spark))


def typed_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed rows cast to their column types, with unparseable values set to null.

    Rows are neither filtered nor deduplicated, so the table is a queryable copy of the files.
    """
    path = Workspace.temporary(spark).typed_papers
    with _landed_csv_dir(spark, data_dir) as landed_dir:
        typed_df = impact.load_typed_papers(spark, landed_dir, path, multiline=True)
    return typed_df.select(*PAPER_KEY, *PAPER_VALUES, "pub_year", "pub_quarter")


def dedup_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per paper and batch, with counts of landed copies and distinct versions.

    Multiple copies indicate replays. Multiple versions indicate conflicting deliveries.
    """
    return papers.count_versions(_read_paper_rows(spark, data_dir))


def paper_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's impact score and the batch maxima used to normalize it.

    The score is null if the paper's weight or any count is missing, or if a maximum is 0.
    """
    return _load_scored_papers(spark, data_dir).select(
        *PAPER_KEY, *MAX_COLUMN_BY_COUNT.values(), "score"
    )


def class_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct papers per class across the corpus.

    The counts differ when a paper lists a class twice, which also doubles its score in that class.
    """
    return scoring.count_classes(
        scoring.build_corpus_papers(_read_paper_rows(spark, data_dir))
    )


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the corpus: size, classes, usable entries and maxima."""
    return scoring.summarize_corpus(_read_paper_rows(spark, data_dir))


def paper_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and unparseable values per batch and field.

    These values leave papers without a score or period. The most frequent unparseable value shows
    which formatting error to fix first.
    """
    return papers.audit_cells(_read_paper_rows(spark, data_dir))


def upsert_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the messages into the paper table and return every paper with its merge outcome.

    The latest version to arrive overwrites all stored values, even with nulls. `outcome` is
    'inserted', 'updated' or 'unchanged'; rows are never deleted.
    """
    table = updates.open_paper_table(spark, Workspace.temporary(spark).papers)
    table.load(_load_papers(spark, data_dir))
    changes_df = updates.merge_messages(
        table, read_table(spark, data_dir, "paper_messages")
    )
    merged_df = bloom_filter_join(
        table.read(), changes_df.select(*PAPER_KEY, "outcome"), PAPER_KEY, "left"
    )
    return merged_df.fillna("unchanged", subset=["outcome"])


def refresh_changed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the batches affected by the messages and return the report rows that changed.

    A new maximum changes every score in its batch, so affected batches are rescored in full. A row
    present in only the old or the new report has a null score and a count of 0 on the other side.
    """
    reports_dir = Workspace.temporary(spark).reports
    with Scratch(spark, "stored") as scratch:
        stored_df = scratch.table(_load_papers(spark, data_dir))
        incoming_df = scratch.table(
            get_latest_papers(read_table(spark, data_dir, "paper_messages"))
        )
        joined_df = papers.join_paper_updates(stored_df, incoming_df, keep_in=scratch)
        old_maxima, new_maxima = scoring.compute_merge_maxima(joined_df)
        updates.write_reports(stored_df, reports_dir, maxima=old_maxima)
        old_reports_df = materialize(read_batch_reports(spark, reports_dir))
        updates.refresh_reports(
            joined_df, updates.find_changes(joined_df), reports_dir, new_maxima
        )
    return scoring.compare_reports(
        old_reports_df, read_batch_reports(spark, reports_dir)
    )


def top_papers_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring papers per class and publication year.

    Papers are ranked across all batches, once in each of their classes. Ties go to the lowest id.
    """
    return classes.get_top_papers(_load_scored_papers(spark, data_dir))


def class_citation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's citation percentile within its class and year.

    Citation practices vary by field and counts grow with age, so only papers in the same class and
    year are comparable. Papers without a date or citation count are excluded.
    """
    return classes.compute_citation_percentiles(_load_papers(spark, data_dir))


def class_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared paper count and shared score for each pair of classes.

    The reports credit the shared score to both classes, so summing across classes double-counts it.
    """
    return classes.compute_class_overlaps(_load_scored_papers(spark, data_dir))


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th percentile citation counts per class and year."""
    return classes.compute_citation_quantiles(_load_papers(spark, data_dir))


def predict_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict citation counts for papers without one, and for a 10% holdout set.

    Papers with a missing count cannot be scored. The model is trained on all papers with a count
    except those whose id ends in 0, which are returned with both actual and predicted counts.
    """
    is_holdout = col("paper_id").endswith("0")
    return forecasts.estimate_citations(_load_papers(spark, data_dir), is_holdout)
