"""Record linkage by title and year, for references and articles that share no id with records.

Titles are matched on a normalized key. Records are aggregated to one row per title key and year
before any join, so a title shared by thousands of records never causes join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    sequence,
    size,
    struct,
    year,
)

from pubimpact.functions import record_fields as fields
from pubimpact.functions.cells import read_count, parse_iso_date
from pubimpact.functions.json_values import JsonValue
from pubimpact.functions.text import title_key
from pubimpact.operators.records import current_records
from pubimpact.sources.folders import materialize

_WORK_KEY_COLUMNS = ["title_key", "year"]


def _get_records_with_title_key(files: DataFrame, **extra_cols: Column) -> DataFrame:
    return current_records(
        files,
        title_key=title_key(fields.TITLE.text()),
        year=fields.publication_year(),
        **extra_cols,
    )


def _aggregate_works(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Count records per title key and year; `first` holds the lowest id and its `extra_cols`."""
    first_record = F.min(struct("record_id", *extra_cols)).alias("first")
    works = (
        records.dropna(subset=_WORK_KEY_COLUMNS)
        .groupBy(*_WORK_KEY_COLUMNS)
        .agg(count("*").alias("records"), first_record)
    )
    # Materialize because Spark's skew join handling applies when joining to a table, but not when
    # joining to an aggregate on the join key.
    return materialize(works)


def get_citing_records(files: DataFrame, **extra_cols: Column) -> DataFrame:
    """Materialize the current records with their `year`, cited works and `extra_cols`."""

    def build_work_key(reference: JsonValue) -> Column:
        return struct(
            title_key(reference[fields.CITED_TITLE].text()).alias("title_key"),
            read_count(reference[fields.CITED_YEAR].text()).alias("year"),
        )

    return materialize(
        _get_records_with_title_key(
            files, cites=fields.REFERENCES.map(build_work_key), **extra_cols
        )
    )


def resolve_references(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per reference that matches exactly one record, other than the citing one.

    `records` is the output of `get_citing_records`. `pos` is the reference's 1-based position in
    the bibliography. The `citing` and `cited` structs hold each side's `record_id` and `extra_cols`.
    """
    references = records.select(
        struct("record_id", *extra_cols).alias("citing"),
        posexplode("cites").alias("index", "work"),
    ).select("citing", (col("index") + 1).alias("pos"), "work.*")
    return (
        references.join(
            _aggregate_works(records, *extra_cols).filter(col("records") == 1),
            _WORK_KEY_COLUMNS,
        )
        .select("citing", "pos", col("first").alias("cited"))
        .filter(col("citing.record_id") != col("cited.record_id"))
    )


def build_citation_edges(files: DataFrame) -> DataFrame:
    """Build the corpus's citation edges, flagging those with a shared author as self-citations."""
    records = get_citing_records(files, authors=fields.author_ids())
    endpoints = [
        struct(f"{side}.team_size", f"{side}.record_id") for side in ("citing", "cited")
    ]
    edges = resolve_references(
        records.withColumn("team_size", size("authors")), "team_size"
    ).select(
        col("citing.record_id").alias("citing_id"),
        "pos",
        col("cited.record_id").alias("cited_id"),
        least(*endpoints)["record_id"].alias("smaller"),
        greatest(*endpoints)["record_id"].alias("larger"),
    )
    # Join the smaller author list first: only the list joined first is shuffled with each edge.
    for side in ("smaller", "larger"):
        edges = edges.join(
            records.select("record_id", "authors").toDF(side, f"{side}_team"), side
        )
    shares_author = arrays_overlap("smaller_team", "larger_team")
    return edges.select(
        "citing_id", "pos", "cited_id", shares_author.alias("self_citation")
    )


def article_matches(
    article_details: DataFrame, files: DataFrame, max_years_apart: int = 1
) -> DataFrame:
    """Match articles to index records by title, returning the closest by year and a match count."""
    article_year = col("article_year")
    lookup_keys = article_details.select(
        "url",
        title_key(col("title")).alias("title_key"),
        year(parse_iso_date(col("published_date"))).alias("article_year"),
    ).withColumn(
        "year",
        explode(
            sequence(article_year - max_years_apart, article_year + max_years_apart)
        ),
    )
    nearest_match = F.min(
        struct(F.abs(col("year") - article_year), "first.record_id", "year")
    )
    return (
        lookup_keys.join(
            _aggregate_works(_get_records_with_title_key(files)), _WORK_KEY_COLUMNS
        )
        .groupBy("url", "article_year")
        .agg(nearest_match.alias("nearest"), F.sum("records").alias("candidates"))
        .select(
            "url",
            "nearest.record_id",
            "article_year",
            col("nearest.year").alias("record_year"),
            "candidates",
        )
    )
