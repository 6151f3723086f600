"""Build normalized tables and structure profiles from parsed index records.

The input is the output of `operators.records.parse_all_records`. The section tables need no
shuffle because all grouping and counting happens within each record's arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    is_variant_null,
    lit,
    map_entries,
    posexplode,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

from pubimpact.functions import record_fields as fields
from pubimpact.functions import record_sections as sections
from pubimpact.functions.json_values import JsonValue
from pubimpact.operators.citations import CITED_BY, with_page_citations
from pubimpact.sources.folders import materialize

_PROFILED_OBJECTS = {
    "root": fields.RECORD,
    "item": fields.RECORD["item"],
    "bibrecord": fields.BIBRECORD,
    "head": fields.HEAD,
}
_PROFILED_LISTS = {
    "affiliation": fields.AFFILIATIONS,
    "author-group": fields.AUTHOR_GROUPS,
    "correspondence": fields.CORRESPONDENCE,
    "classifications": fields.CLASSIFICATION_SCHEMES,
    "reference": fields.REFERENCES,
    "link": fields.LINKS,
    "author-keyword": fields.KEYWORDS,
}


def section_table(records: DataFrame, section: Column) -> DataFrame:
    """Flatten a struct into columns, with one row per record."""
    return records.select("file_path", inline(array(section)))


def element_table(records: DataFrame, elements: Column) -> DataFrame:
    """Explode an array of structs into one row per element, with its 1-based position as `pos`."""
    exploded = records.select(
        "file_path", posexplode(elements).alias("index", "element")
    )
    return exploded.select("file_path", (col("index") + 1).alias("pos"), "element.*")


def _with_institutions(records: DataFrame) -> tuple[DataFrame, Column]:
    return records.withColumn("institutions", sections.affiliations()), col(
        "institutions"
    )


def build_places_table(records: DataFrame) -> DataFrame:
    """Return one row per record, country and city, listing the institutions at that location."""
    records, institutions = _with_institutions(records)
    return element_table(records, sections.group_institutions_by_location(institutions))


def build_institution_counts_table(records: DataFrame) -> DataFrame:
    """Return the affiliation, university, country and city counts for each record."""
    records, institutions = _with_institutions(records)
    return section_table(records, sections.institution_counts(institutions))


def normalize(records: DataFrame, citedby_pages: DataFrame) -> DataFrame:
    """Return one nested, fully typed row per record containing all of its sections.

    `declared_count` is the reference count the record declares, even if it lists no references.
    `page_citations` comes from the linked cited-by page and is null if no such page is stored.
    """
    records, institutions = _with_institutions(records)
    nested = records.select(
        "file_path",
        "batch_year",
        "record_id",
        fields.DOI.text().alias("doi"),
        fields.link_href(CITED_BY).alias("url"),
        fields.DECLARED_REFERENCES.text("0").alias("declared_count"),
        sections.source_info().alias("source_info"),
        sections.coredata().alias("coredata"),
        sections.authors().alias("authors"),
        sections.creators().alias("creators"),
        sections.correspondence().alias("correspondence"),
        sections.group_institutions_by_location(institutions).alias("places"),
        sections.institution_counts(institutions).alias("affiliation_stats"),
        sections.classifications().alias("classifications"),
        sections.subject_areas().alias("subject_areas"),
        sections.keywords().alias("keywords"),
        sections.links().alias("links"),
        sections.references().alias("references"),
    )
    return with_page_citations(nested, citedby_pages).drop("url")


def build_flat_tables(normalized: DataFrame) -> dict[str, DataFrame]:
    """Flatten each section of the `normalize` output into a table, keyed by section name."""
    flatteners = {StructType: section_table, ArrayType: element_table}
    return {
        section.name: flatteners[type(section.dataType)](normalized, col(section.name))
        for section in normalized.schema
        if type(section.dataType) in flatteners
    }


def build_section_profile(records: DataFrame) -> DataFrame:
    """Count, per year, the records in which each outer-object key is present, null or absent."""

    def extract_keys(parent: str, value: JsonValue) -> Column:
        entries = coalesce(map_entries(value.cast("map<string, variant>")), array())
        return transform(
            entries,
            lambda entry: struct(
                lit(parent).alias("parent"),
                entry["key"].alias("section_name"),
                is_variant_null(entry["value"]).alias("is_null"),
            ),
        )

    # Add a null sentinel per record so the same pass also counts the records per year.
    keys = concat(
        array(lit(None)), *[extract_keys(*item) for item in _PROFILED_OBJECTS.items()]
    )
    counts = materialize(
        records.select("batch_year", inline(keys))
        .groupBy("batch_year", "parent", "section_name")
        .agg(count("*").alias("present_count"), count_if("is_null").alias("null_count"))
    )
    records_per_year = counts.filter(col("parent").isNull()).select(
        "batch_year", col("present_count").alias("records")
    )
    return (
        counts.filter(col("parent").isNotNull())
        .join(records_per_year, "batch_year")
        .withColumn("absent_count", col("records") - col("present_count"))
        .drop("records")
    )


def build_shape_profile(records: DataFrame) -> DataFrame:
    """Count records and elements for each JSON shape of each repeatable field."""
    shapes = [
        struct(
            lit(name).alias("field_name"),
            value.shape().alias("shape"),
            array_size(value.elements()).alias("elements"),
        )
        for name, value in _PROFILED_LISTS.items()
    ]
    return (
        records.select(inline(array(*shapes)))
        .groupBy("field_name", "shape")
        .agg(
            count("*").alias("record_count"),
            F.sum("elements").alias("element_count"),
            F.max("elements").alias("max_elements"),
        )
    )
