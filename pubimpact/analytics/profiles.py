"""Output and impact of authors, institutions, journals, countries, keywords and cited sources.

Every public function takes record files and counts only the current version of each record.
`citation_counts` has one row per DOI, as returned by `operators.citations.get_latest_counts`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    posexplode_outer,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from pubimpact.functions import record_fields as fields
from pubimpact.functions.cells import read_count
from pubimpact.functions.json_values import JsonValue
from pubimpact.functions.scores import sum_scores
from pubimpact.functions.text import keyword_key
from pubimpact.operators.citations import with_citation_counts
from pubimpact.operators.pairs import count_code_pairs
from pubimpact.operators.records import build_current_papers, current_records
from pubimpact.operators.relational import (
    broadcast_or_salted_join,
    value_at_rank,
    build_value_histogram,
)
from pubimpact.operators.scoring import score_papers
from pubimpact.sources.folders import materialize

RECENT_YEARS = 5

# 2**14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def _sum_frequency_where(condition: Column) -> Column:
    return F.sum(when(condition, col("frequency")).otherwise(0))


def _histogram_mean(value_col: str) -> Column:
    return try_divide(F.sum(col(value_col) * col("frequency")), F.max("total"))


def build_author_profiles(files: DataFrame, citation_counts: DataFrame) -> DataFrame:
    """Compute total, first-author and fractional paper counts, citations and h-index per author."""

    def extract_author_entries(group: JsonValue) -> Column:
        return group["author"].map(
            lambda author: struct(*author.texts(auid="@auid", seq="@seq"))
        )

    records = current_records(
        files,
        doi=fields.DOI.text(),
        entries=fields.AUTHOR_GROUPS.flat_map(extract_author_entries),
    )
    record_authors = with_citation_counts(records, citation_counts).select(
        coalesce("citation_count", lit(0)).alias("cited"),
        fields.distinct_texts(col("entries.auid")).alias("team"),
        F.filter("entries", lambda entry: entry["seq"] == "1")["auid"].alias("leads"),
    )
    # Pre-aggregate by author and citation count so the window does not process one row per paper.
    citation_histogram = (
        record_authors.withColumn("size", size("team"))
        .withColumn("auid", explode("team"))
        .groupBy("auid", "cited")
        .agg(
            count("*").alias("papers"),
            count_if(array_contains("leads", col("auid"))).alias("led"),
            F.sum(1 / col("size")).alias("credit"),
        )
    )
    cumulative_papers = F.sum("papers").over(
        Window.partitionBy("auid").orderBy(desc("cited"))
    )
    return (
        citation_histogram.withColumn("h", least(cumulative_papers, col("cited")))
        .groupBy("auid")
        .agg(
            F.sum("papers").alias("paper_count"),
            F.sum("led").alias("first_author_papers"),
            F.sum("credit").alias("fractional_papers"),
            F.sum(col("cited") * col("papers")).alias("citations"),
            F.max("h").cast("int").alias("h_index"),
        )
    )


def compute_institution_totals(
    files: DataFrame, citation_counts: DataFrame
) -> DataFrame:
    """Sum paper scores per institution and year, using both full and fractional counting."""
    institutions = fields.distinct_texts(
        fields.AUTHOR_GROUPS.leaves("affiliation.@afid")
    )
    papers = materialize(
        build_current_papers(files, citation_counts, institutions=institutions)
    )
    institution_scores = score_papers(papers, scope=["batch_year"]).select(
        year("public_date").alias("pub_year"),
        "score",
        try_divide("score", size("institutions")).alias("share"),
        explode("institutions").alias("affiliation_id"),
    )
    return institution_scores.groupBy("affiliation_id", "pub_year").agg(
        count("*").alias("paper_count"),
        sum_scores("score").alias("total_score"),
        F.sum("share").alias("shared_score"),
    )


def compute_journal_totals(files: DataFrame, citation_counts: DataFrame) -> DataFrame:
    """Count papers per journal and year, with the mean and exact median of non-null citations."""
    group_keys = ["journal", "pub_year"]
    citation_col = "citation_count"
    records = current_records(
        files,
        doi=fields.DOI.text(),
        journal=fields.journal(),
        pub_year=fields.publication_year(),
    )
    histogram = build_value_histogram(
        with_citation_counts(records, citation_counts), group_keys, citation_col
    )
    lower_median, upper_median = (
        value_at_rank(citation_col, (col("total") + offset) / 2) for offset in (0, 1)
    )
    return histogram.groupBy(*group_keys).agg(
        F.sum("frequency").alias("paper_count"),
        F.max("total").alias("known_papers"),
        _sum_frequency_where(col(citation_col) == 0).alias("uncited_papers"),
        _histogram_mean(citation_col).alias("mean_citations"),
        (lower_median / 2 + upper_median / 2).alias("median_citations"),
    )


def compute_country_collaborations(files: DataFrame) -> DataFrame:
    """Count joint papers per country pair, with Salton's cosine as the collaboration strength."""
    countries = fields.distinct_texts(fields.AFFILIATIONS.leaves("affiliation-country"))
    pairs = count_code_pairs(current_records(files, codes=countries))
    geometric_mean_papers = sqrt(col("rows_a").cast("double") * col("rows_b"))
    return pairs.select(
        col("code_a").alias("country_a"),
        col("code_b").alias("country_b"),
        col("shared").alias("joint_papers"),
        col("rows_a").alias("papers_a"),
        col("rows_b").alias("papers_b"),
        (col("shared") / geometric_mean_papers).alias("strength"),
    )


def compute_keyword_usage(files: DataFrame) -> DataFrame:
    """Count papers per keyword and year, with the share of that year and a running total."""
    keywords = fields.KEYWORDS.map(lambda keyword: keyword_key(keyword["$"].text()))
    records = current_records(
        files,
        pub_year=fields.publication_year(),
        keywords=fields.distinct_texts(keywords),
    )
    # Append a null sentinel to each record's keywords so the same pass also counts records per year.
    keywords_with_sentinel = array_append("keywords", lit(None).cast("string"))
    keyword_counts = materialize(
        records.select("pub_year", explode(keywords_with_sentinel).alias("keyword"))
        .groupBy("keyword", "pub_year")
        .agg(count("*").alias("paper_count"))
    )
    is_year_total = col("keyword").isNull()
    year_totals = keyword_counts.filter(is_year_total).select(
        "pub_year", col("paper_count").alias("year_papers")
    )
    cumulative_window = Window.partitionBy("keyword").orderBy("pub_year")
    return broadcast_or_salted_join(
        keyword_counts.filter(~is_year_total), year_totals, ["pub_year"]
    ).select(
        *keyword_counts.columns,
        (col("paper_count") / col("year_papers")).alias("year_share"),
        F.sum("paper_count").over(cumulative_window).alias("cumulative_papers"),
    )


def compute_reference_ages(
    files: DataFrame, recent_years: int = RECENT_YEARS
) -> DataFrame:
    """Compute mean and median reference age and share of recent references per class and year."""
    records = current_records(
        files,
        pub_year=fields.publication_year(),
        codes=array_distinct(fields.subject_codes()),
        cited_years=fields.REFERENCES.map(
            lambda ref: read_count(ref[fields.CITED_YEAR].text())
        ),
    )
    group_keys = ["class_code", "pub_year"]
    ages = (
        records.withColumn("class_code", explode("codes"))
        .select(*group_keys, explode("cited_years").alias("cited_year"))
        .withColumn("age", col("pub_year") - col("cited_year"))
        .filter(col("age") >= 0)
    )
    reference_count = F.sum("frequency")
    return (
        build_value_histogram(ages, group_keys, "age")
        .groupBy(*group_keys)
        .agg(
            reference_count.alias("reference_count"),
            _histogram_mean("age").alias("mean_age"),
            value_at_rank("age", col("total") / 2).alias("median_age"),
            (_sum_frequency_where(col("age") <= recent_years) / reference_count).alias(
                "recent_share"
            ),
        )
    )


def estimate_distinct_authors(files: DataFrame) -> DataFrame:
    """Estimate distinct authors per class and batch year; a null year marks the all-years rollup.

    The rollup row merges the yearly HyperLogLog sketches, so the records are scanned only once.
    """
    records = current_records(
        files, codes=array_distinct(fields.subject_codes()), authors=fields.author_ids()
    )
    sketches = (
        records.withColumn("class_code", explode("codes"))
        .select(
            "class_code",
            "batch_year",
            posexplode_outer("authors").alias("index", "auid"),
        )
        .groupBy("class_code", "batch_year")
        .agg(
            count_if(coalesce("index", lit(0)) == 0).alias("records"),
            hll_sketch_agg("auid", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    grouped_sketches = sketches.groupingSets(
        [["class_code", "batch_year"], ["class_code"]], "class_code", "batch_year"
    )
    return grouped_sketches.agg(
        F.sum("records").alias("record_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_authors"),
    )


def get_most_cited_sources(files: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the sources that account for at least `min_share` of references with a source title.

    Tasks pre-aggregate references by title before the shuffle, which keeps the counts exact.
    """
    records = current_records(
        files, sources=fields.REFERENCES.leaves(fields.CITED_SOURCE)
    )
    source_counts = materialize(
        records.select(explode("sources").alias("source_title"))
        .filter(col("source_title") != "")
        .groupBy("source_title")
        .agg(count("*").alias("reference_count"))
    )
    total_references = source_counts.agg(F.sum("reference_count")).scalar()
    return source_counts.filter(col("reference_count") / total_references >= min_share)
