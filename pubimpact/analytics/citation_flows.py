"""Citation flows between subject classes and journal impact factors within the corpus.

Both use the references that `linkage` resolves to a record. Duplicate references from one record
to the same work count as a single citation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    sequence,
    try_add,
)

from pubimpact.analytics.linkage import get_citing_records, resolve_references
from pubimpact.functions import record_fields as fields
from pubimpact.operators.relational import broadcast_or_salted_join

# A year's impact factor counts citations to papers published in this many preceding years.
IMPACT_WINDOW_YEARS = 2


def _resolve_distinct_citations(records: DataFrame, *extra_cols: str) -> DataFrame:
    return resolve_references(records, *extra_cols).select("citing", "cited").distinct()


def compute_class_citation_flows(files: DataFrame) -> DataFrame:
    """Count citations per class pair, with each pair's share of the citing class's total.

    Each record is assigned to its first subject code, or to "" if it has none, so that every
    citation is counted exactly once.
    """
    main_class = coalesce(get(fields.subject_codes(), 0), lit(""))
    flows = (
        _resolve_distinct_citations(
            get_citing_records(files, main_class=main_class), "main_class"
        )
        .groupBy(
            col("citing.main_class").alias("citing_class"),
            col("cited.main_class").alias("cited_class"),
        )
        .agg(count("*").alias("citations"))
    )
    total_outgoing = F.sum("citations").over(Window.partitionBy("citing_class"))
    return flows.withColumn("citing_share", col("citations") / total_outgoing)


def compute_impact_factors(
    files: DataFrame, window_years: int = IMPACT_WINDOW_YEARS
) -> DataFrame:
    """Compute the impact factor per journal and `citing_year`.

    The impact factor is the mean number of citations to papers from the preceding `window_years`.
    A journal gets a row for every corpus year with at least one of its papers in that window, even
    if none was cited. `outside_factor` excludes journal self-citations.
    """
    records = get_citing_records(files, journal=fields.journal())
    paper_counts = records.dropna(subset=["year"]).groupBy("journal", "year").count()
    # The year field can hold any count value, so use try_add to avoid an overflow error.
    citing_year = try_add("year", "age").alias("citing_year")
    citable = paper_counts.withColumn(
        "age", explode(sequence(lit(1), lit(window_years)))
    ).select("journal", citing_year, col("count").alias("papers"))
    incoming_citations = (
        _resolve_distinct_citations(records, "journal", "year")
        .filter((col("citing.year") - col("cited.year")).between(1, window_years))
        .select(
            "cited.journal",
            col("citing.year").alias("citing_year"),
            (col("citing.journal") != col("cited.journal")).alias("from_outside"),
        )
    )
    total_papers = F.sum("papers")
    total_citations = count("from_outside")
    factors = (
        citable.unionByName(incoming_citations, allowMissingColumns=True)
        .groupBy("journal", "citing_year")
        .agg(
            total_papers.alias("citable_papers"),
            total_citations.alias("citations"),
            (total_citations / total_papers).alias("impact_factor"),
            (count_if("from_outside") / total_papers).alias("outside_factor"),
        )
    )
    corpus_years = records.select(col("year").alias("citing_year")).distinct()
    return broadcast_or_salted_join(factors, corpus_years, ["citing_year"]).select(
        factors.columns
    )
