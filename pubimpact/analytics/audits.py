"""Completeness and consistency checks for the counts used to score indexed papers.

`citation_counts` has one row per DOI, as returned by `operators.citations.get_latest_counts`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from pubimpact.functions import record_fields as fields
from pubimpact.functions.cells import read_count, read_date
from pubimpact.operators.citations import (
    CITED_BY,
    with_citation_counts,
    with_page_citations,
)
from pubimpact.operators.records import check_files, current_records


def compute_file_outcomes(files: DataFrame, citation_counts: DataFrame) -> DataFrame:
    """Count files per batch year and `outcome`, with each outcome's share of the year.

    The outcome is the first issue that stops a file from contributing to a class's quarterly score:
    its rejection reason, otherwise its paper's first missing field, otherwise 'complete'.
    """
    completeness_status = (
        when(col("doi").isNull(), "no_doi")
        .when(col("citation_count").isNull(), "no_citation_count")
        .when(read_count(col("ref_count_text")).isNull(), "no_ref_count")
        .when(read_date(col("date_text")).isNull(), "no_date")
        .when(size("classes") == 0, "no_class")
        .otherwise("complete")
    )
    outcomes = (
        with_citation_counts(check_files(files), citation_counts)
        .groupBy("batch_year", coalesce("reason", completeness_status).alias("outcome"))
        .agg(count("*").alias("file_count"))
    )
    year_total = F.sum("file_count").over(Window.partitionBy("batch_year"))
    return outcomes.withColumn("year_share", col("file_count") / year_total)


def audit_declared_counts(files: DataFrame) -> DataFrame:
    """Compare the declared and actual counts of current records, per batch year.

    Scoring uses a paper's declared reference count and its highest author sequence number. These
    are checked against the number of references and distinct author ids listed in the record.
    """

    def build_count_diff(field_name: str, declared: Column, listed: Column) -> Column:
        excess = declared - size(listed)
        return struct(lit(field_name).alias("field_name"), excess.alias("excess"))

    author_seqs = transform(fields.author_field_values("@seq"), read_count)
    count_diffs = array(
        build_count_diff("author_count", array_max(author_seqs), fields.author_ids()),
        build_count_diff(
            "ref_count",
            read_count(fields.ref_count_text()),
            fields.REFERENCES.elements(),
        ),
    )
    excess = col("excess")
    return (
        current_records(files, gaps=count_diffs)
        .select("batch_year", inline("gaps"))
        .groupBy("batch_year", "field_name")
        .agg(
            count_if(excess.isNull()).alias("undeclared"),
            count_if(excess == 0).alias("agreeing"),
            count_if(excess > 0).alias("overstated"),
            count_if(excess < 0).alias("understated"),
            F.max(F.abs(excess)).alias("max_gap"),
        )
    )


def compare_citation_counts(
    files: DataFrame, citation_counts: DataFrame, citedby_pages: DataFrame
) -> DataFrame:
    """Reconcile citation counts from the DOI lookup and the cited-by pages, per batch year."""
    records = current_records(
        files, doi=fields.DOI.text(), url=fields.link_href(CITED_BY)
    )
    joined = with_page_citations(
        with_citation_counts(records, citation_counts), citedby_pages
    )
    lookup_count = col("citation_count")
    page_count = col("page_citations")
    match_status = (
        when(page_count == lookup_count, "equal")
        .when(page_count > lookup_count, "page_higher")
        .when(page_count < lookup_count, "lookup_higher")
        .when(lookup_count.isNotNull(), "lookup_only")
        .when(page_count.isNotNull(), "page_only")
        .otherwise("neither")
    )
    abs_diff = F.abs(page_count - lookup_count)
    return joined.groupBy("batch_year", match_status.alias("verdict")).agg(
        count("*").alias("record_count"),
        F.sum(abs_diff).alias("total_gap"),
        F.max(abs_diff).alias("max_gap"),
    )
