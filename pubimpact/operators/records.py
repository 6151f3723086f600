"""Decode, validate and deduplicate index record files, and convert them to papers.

Each file is parsed once, in the task that reads it. Only the requested fields are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    char_length,
    coalesce,
    col,
    exists,
    flatten,
    lit,
    sha2,
    struct,
    when,
)

from pubimpact.functions import record_fields as fields
from pubimpact.functions.cells import read_count, read_date
from pubimpact.functions.json_values import JsonValue
from pubimpact.functions.text import (
    decode_text,
    detect_encoding,
    file_name,
    is_junk_file,
)
from pubimpact.operators.citations import with_citation_counts
from pubimpact.operators.parsing import with_pushdown_barrier, with_json
from pubimpact.operators.relational import deduplicate_by_key
from pubimpact.schemas import INDEX_WEIGHT

# Among files that share a record ID, the one that sorts last by these columns is current.
VERSION_ORDER = ("modified_at", "file_path")


def decode_files(files: DataFrame) -> DataFrame:
    """Filter out junk files and add `record_id`, `text_encoding` and `text`."""
    path = col("file_path")
    data = col("file_bytes")
    return (
        files.filter(~is_junk_file(path, data))
        .withColumns(
            {"record_id": file_name(path), "text_encoding": detect_encoding(data)}
        )
        .withColumn("text", decode_text(data, col("text_encoding")))
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Decode the files and add the parsed `document`, which is null for invalid JSON."""
    return with_json(decode_files(files), fields.DOCUMENT, col("text"))


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's decoded text, length, checksum and whether it contains a record."""
    return parse_files(files).select(
        "file_path",
        "batch_year",
        "record_id",
        "text_encoding",
        char_length("text").alias("char_count"),
        sha2("text", 256).alias("text_sha256"),
        col(fields.DOCUMENT).isNotNull().alias("valid_json"),
        fields.RECORD.is_object().alias("is_record"),
        "text",
    )


def parse_all_records(files: DataFrame) -> DataFrame:
    """Return the parsed files that contain a record, including duplicates and older versions."""
    return parse_files(files).filter(fields.RECORD.is_object())


def extract_record_versions(files: DataFrame, **values: Column) -> DataFrame:
    """Select the version metadata and the `values` columns from every record."""
    return parse_all_records(files).select(
        "record_id",
        "file_path",
        "batch_year",
        "modified_at",
        *[value.alias(name) for name, value in values.items()],
    )


def current_records(files: DataFrame, **values: Column) -> DataFrame:
    """Return the latest version of each `record_id`, with the `values` columns."""
    return deduplicate_by_key(
        extract_record_versions(files, **values), ["record_id"], VERSION_ORDER
    )


def check_files(files: DataFrame, **values: Column) -> DataFrame:
    """Validate every non-junk file and extract the paper fields and the `values` columns.

    `reason` is null for an accepted record and names the first failed check otherwise. Only
    rejected files retain their `file_bytes`, so that they can be quarantined.
    """

    def parse_author_group(group: JsonValue) -> Column:
        return struct(
            group["author"]
            .map(lambda author: read_count(author["@seq"].text()))
            .alias("seqs"),
            group["affiliation.organization"].leaves("$").alias("organizations"),
        )

    def has_null(values: Column) -> Column:
        return exists(values, lambda value: value.isNull())

    parsed = parse_files(files).withColumn(
        "groups", fields.AUTHOR_GROUPS.map(parse_author_group)
    )
    author_seqs = flatten("groups.seqs")
    date_text = fields.publication_date_text()
    has_required_paths = (
        fields.AUTHOR_GROUPS.is_present()
        & fields.PUBLICATION_DATE.is_present()
        & fields.ITEM_IDS.is_present()
    )
    reason = (
        when(col(fields.DOCUMENT).isNull(), "bad_json")
        .when(~has_required_paths, "missing_path")
        .when(has_null(flatten("groups.organizations")), "bad_organization")
        .when(
            has_null(fields.CLASSIFICATION_SCHEMES.leaves("@type")),
            "bad_classification",
        )
        .when(
            fields.PUBLICATION_DATE["day"].text().isNotNull() & date_text.isNull(),
            "bad_date",
        )
        .when(has_null(author_seqs), "bad_seq")
    )
    return with_pushdown_barrier(parsed, "reason", reason).select(
        *[column for column in files.columns if column != "file_bytes"],
        "record_id",
        fields.RECORD.is_object().alias("is_record"),
        "reason",
        when(col("reason").isNotNull(), col("file_bytes")).alias("file_bytes"),
        fields.DOI.text().alias("doi"),
        date_text.alias("date_text"),
        coalesce(array_max(author_seqs), lit(0)).alias("author_count"),
        fields.ref_count_text().alias("ref_count_text"),
        fields.subject_codes().alias("classes"),
        *[value.alias(name) for name, value in values.items()],
    )


def get_rejected_files(checked_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their rejection reason and raw bytes."""
    rejected = checked_files.filter(col("reason").isNotNull())
    return rejected.select("file_path", "batch_year", "reason", "file_bytes")


def get_accepted_records(
    checked_files: DataFrame, citation_counts: DataFrame, *scope: str
) -> DataFrame:
    """Return the records that passed validation, with their `citation_count` where known."""
    return with_citation_counts(
        checked_files.filter(col("reason").isNull()), citation_counts, *scope
    )


def record_papers(
    checked_files: DataFrame,
    citation_counts: DataFrame,
    *extra_columns: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Convert accepted records to typed papers. `author_count` is the highest author `@seq`."""
    return get_accepted_records(checked_files, citation_counts, *scope).select(
        "file_path",
        "batch_year",
        "doi",
        col("record_id").alias("paper_id"),
        read_date(col("date_text")).alias("public_date"),
        lit(float(INDEX_WEIGHT)).alias("source_weight"),
        "author_count",
        "citation_count",
        read_count(col("ref_count_text")).alias("ref_count"),
        "classes",
        *extra_columns,
    )


def build_current_papers(
    files: DataFrame, citation_counts: DataFrame, **values: Column
) -> DataFrame:
    """Build a paper, with the `values` columns, from each record whose latest version is valid."""
    records = check_files(files, **values).filter("is_record").drop("file_bytes")
    latest_records = deduplicate_by_key(records, ["record_id"], VERSION_ORDER)
    return record_papers(latest_records, citation_counts, *values)
