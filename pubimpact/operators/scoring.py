"""Score papers and aggregate their impact by subject class and quarter.

`scope` lists the grouping columns within which counts are scaled by their maxima. It defaults to
the batch; an empty scope scales across all papers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from pubimpact.functions.scores import (
    DEFAULT_WEIGHTS,
    MAX_COLUMN_BY_COUNT,
    Weights,
    impact_score,
    sum_scores,
)
from pubimpact.operators.papers import deduplicate_papers, merged_value, with_period
from pubimpact.operators.relational import broadcast_or_salted_join
from pubimpact.schemas import PAPER_VALUES
from pubimpact.sources.folders import materialize

REPORT_KEY = ("class_code", "pub_year", "pub_quarter")


def _max_aggregates(to_column: Callable[[str], Column] = col) -> list[Column]:
    return [
        F.max(to_column(count_col)).alias(max_col)
        for count_col, max_col in MAX_COLUMN_BY_COUNT.items()
    ]


def compute_merge_maxima(joined_papers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute per-batch maxima before and after a merge in one pass over `join_paper_updates`."""
    before = struct(*_max_aggregates())
    after = struct(*_max_aggregates(merged_value))
    maxima = materialize(
        joined_papers.groupBy("batch").agg(before.alias("before"), after.alias("after"))
    )
    return maxima.select("batch", "before.*"), maxima.select("batch", "after.*")


def with_maxima(
    papers: DataFrame,
    scope: Sequence[str] = ("batch",),
    maxima: DataFrame | None = None,
) -> DataFrame:
    """Add the maximum citation, reference and author counts within each paper's scope."""
    if maxima is None:
        maxima = papers.groupBy(*scope).agg(*_max_aggregates())
    if scope:
        return broadcast_or_salted_join(papers, maxima, scope)
    global_maxima = maxima.select(struct(*MAX_COLUMN_BY_COUNT.values())).scalar()
    return papers.withColumn("_maxima", global_maxima).select(
        *papers.columns, "_maxima.*"
    )


def score_papers(
    papers: DataFrame,
    scope: Sequence[str] = ("batch",),
    weights: Weights = DEFAULT_WEIGHTS,
    maxima: DataFrame | None = None,
) -> DataFrame:
    """Add the maxima and `score` columns to deduplicated papers.

    If `maxima` is omitted, computing it takes an extra pass, so materialize `papers` first if it
    is expensive to compute.
    """
    return with_maxima(papers, scope, maxima).withColumn("score", impact_score(weights))


def aggregate_quarterly_totals(
    scored_papers: DataFrame, scope: Sequence[str] = ("batch",)
) -> DataFrame:
    """Sum the scores by class and quarter.

    Every entry in a paper's classes gets the full score, and an empty list maps to the class "".
    Papers without a score are still counted, and those without a date form their own group.
    """
    class_codes = when(array_size("classes") == 0, array(lit(""))).otherwise(
        col("classes")
    )
    return (
        with_period(scored_papers)
        .withColumn("class_code", explode(class_codes))
        .groupBy(*scope, *REPORT_KEY)
        .agg(
            sum_scores("score").alias("total_score"), F.count("*").alias("paper_count")
        )
    )


def build_impact_report(
    papers: DataFrame,
    scope: Sequence[str] = ("batch",),
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Build the impact report from typed, deduplicated papers, evaluating the input only once."""
    paper_values = materialize(papers.select(*scope, *PAPER_VALUES))
    return aggregate_quarterly_totals(score_papers(paper_values, scope, weights), scope)


def build_impact_report_from_cells(
    raw_papers: DataFrame,
    scope: Sequence[str] = ("batch",),
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Build the impact report from landed rows, which may contain duplicate papers."""
    return build_impact_report(deduplicate_papers(raw_papers, scope), scope, weights)


def build_corpus_papers(raw_papers: DataFrame) -> DataFrame:
    """Return one typed row per ID across all batches, flagged `complete` if no value is missing.

    A date that is present but unparseable does not make a paper incomplete.
    """
    flagged = raw_papers.drop("batch").withColumn(
        "_has_date", col("public_date").isNotNull()
    )
    is_complete = col("_has_date")
    for column in ("source_weight", *MAX_COLUMN_BY_COUNT, "classes"):
        is_complete &= col(column).isNotNull()
    papers = deduplicate_papers(flagged, scope=())
    return papers.withColumn("complete", is_complete).drop("_has_date")


def build_complete_impact_report(
    raw_papers: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Build one report of the complete papers in all batches, using the maxima of all papers."""
    scored_papers = score_papers(
        materialize(build_corpus_papers(raw_papers).drop("paper_id")), (), weights
    )
    return aggregate_quarterly_totals(scored_papers.filter("complete"), scope=())


def count_classes(papers: DataFrame) -> DataFrame:
    """Count the occurrences of each class and the papers that list it."""
    entries = papers.select(
        "classes", posexplode("classes").alias("index", "class_code")
    )
    is_first_occurrence = (
        array_position("classes", col("class_code")) == col("index") + 1
    )
    return entries.groupBy("class_code").agg(
        F.count("*").alias("entry_count"),
        count_if(is_first_occurrence).alias("paper_count"),
    )


def summarize_corpus(raw_papers: DataFrame) -> DataFrame:
    """Return a one-row summary with row, paper, class and complete-entry counts, and the maxima."""
    entries = build_corpus_papers(raw_papers).select(
        "complete",
        *MAX_COLUMN_BY_COUNT,
        posexplode_outer("classes").alias("index", "class_code"),
    )
    # Count each paper once: under its first class, or under null if it has none.
    class_stats = entries.groupBy("class_code").agg(
        count_if(coalesce("index", lit(0)) == 0).alias("papers"),
        count_if("complete").alias("entries"),
        *[F.max(count_col).alias(count_col) for count_col in MAX_COLUMN_BY_COUNT],
    )
    totals = class_stats.agg(
        coalesce(F.sum("papers"), lit(0)).alias("paper_count"),
        F.count("class_code").alias("class_count"),
        coalesce(F.sum("entries"), lit(0)).alias("complete_entries"),
        *_max_aggregates(),
    )
    return totals.select(raw_papers.agg(F.count("*")).scalar().alias("row_count"), "*")


def compare_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return per-batch report rows that differ in score or count, or exist in only one report."""

    def prefix_measures(report: DataFrame, prefix: str) -> DataFrame:
        return report.withColumnsRenamed(
            {"total_score": f"{prefix}_score", "paper_count": f"{prefix}_count"}
        )

    combined = prefix_measures(old_report, "old").unionByName(
        prefix_measures(new_report, "new"), allowMissingColumns=True
    )
    compared = combined.groupBy("batch", *REPORT_KEY).agg(
        *[F.max(score).alias(score) for score in ("old_score", "new_score")],
        *[
            coalesce(F.max(count), lit(0)).alias(count)
            for count in ("old_count", "new_count")
        ],
    )
    same_score = col("old_score").eqNullSafe(col("new_score"))
    return compared.filter(~same_score | (col("old_count") != col("new_count")))
