"""Build a catalog of cited works and match free-text references against it.

A reference matches a work if its normalized text contains the work's key. An n-gram index avoids a
cross join: each text is probed with an n-gram at every n-th character, and each work is indexed by
its first n n-grams, so one of them must align with a probe. An index hit yields only a candidate
start position and key length; that substring is then equi-joined to the full work keys. Join
fan-out is therefore one row per key length, not per work, even when many titles share a prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)

from pubimpact.functions import record_fields as fields
from pubimpact.functions.cells import read_count
from pubimpact.functions.json_values import JsonValue
from pubimpact.functions.text import title_key
from pubimpact.operators.records import current_records
from pubimpact.sources.folders import materialize
from pubimpact.sources.tables import get_partition_values

_WORK_KEY_COLUMNS = ["work_key", "work_year"]

# Each key is indexed with the largest size n for which it has at least 2n - 1 characters.
_NGRAM_SIZES = (16, 8, 4, 2, 1)


def build_work_catalog(
    files_df: DataFrame, article_references_df: DataFrame
) -> DataFrame:
    """Return citation counts for each work that a current record cites by title and year."""

    def parse_reference(reference: JsonValue) -> Column:
        key = title_key(reference[fields.CITED_TITLE].text())
        year = read_count(reference[fields.CITED_YEAR].text())
        text = when(key.isNull() | year.isNull(), reference["ref-fulltext"].text())
        return struct(
            key.alias("work_key"), year.alias("work_year"), text.alias("text")
        )

    records_df = current_records(files_df, cites=fields.REFERENCES.map(parse_reference))
    references_df = materialize(records_df.select("record_id", inline("cites")))
    structured_df = references_df.dropna(subset=_WORK_KEY_COLUMNS).select(
        "record_id", *_WORK_KEY_COLUMNS
    )
    free_text_df = references_df.select("record_id", "text").unionByName(
        article_references_df.select("url", col("details").alias("text")),
        allowMissingColumns=True,
    )
    matched_df = match_free_text(
        free_text_df, materialize(structured_df.select(_WORK_KEY_COLUMNS).distinct())
    )
    citations_df = (
        matched_df.unionByName(
            structured_df.withColumn("stated", lit(True)), allowMissingColumns=True
        )
        .groupBy(*_WORK_KEY_COLUMNS, "record_id", "url")
        .agg(F.max("stated").alias("stated"))
    )
    return citations_df.groupBy(_WORK_KEY_COLUMNS).agg(
        count("record_id").alias("citing_records"),
        count(when(isnull("stated"), col("record_id"))).alias("recovered_records"),
        count("url").alias("citing_articles"),
    )


def match_free_text(references_df: DataFrame, works_df: DataFrame) -> DataFrame:
    """Return the references that match a work, replacing `text` with the work's key and year.

    The text must contain the work's key and have its year as a standalone number. If several works
    match, prefer the longest key, then the lexicographically smallest, then the earliest year.
    """
    passthrough_cols = references_df.drop("text").columns
    ngram_size = col("gram")
    key_length = length("work_key")
    works_df = works_df.withColumn(
        "gram", coalesce(*[when(key_length >= 2 * n - 1, n) for n in _NGRAM_SIZES])
    )
    ngram_index_df = (
        works_df.withColumn("offset", explode(sequence(lit(0), ngram_size - 1)))
        .withColumn("probe", col("work_key").substr(col("offset") + 1, ngram_size))
        .select("work_year", "probe", "offset", key_length.alias("length"))
    )

    numbers = regexp_extract_all("text", lit("[0-9]+"), 0)
    texts_df = materialize(
        references_df.dropna(subset=["text"]).select(
            *passthrough_cols,
            monotonically_increasing_id().alias("text_id"),
            title_key(col("text")).alias("key"),
            array_distinct(transform(numbers, lambda x: x.try_cast("int"))).alias(
                "years"
            ),
        )
    )
    candidates_df = (
        texts_df.withColumn(
            "gram", explode(lit(get_partition_values(works_df, "gram") or [1]))
        )
        .filter(length("key") >= ngram_size)
        .withColumn(
            "at", explode(sequence(lit(1), length("key") - ngram_size + 1, ngram_size))
        )
        .withColumn("probe", col("key").substr(col("at"), ngram_size))
        .select("text_id", "at", "probe", explode("years").alias("work_year"))
        .join(materialize(ngram_index_df.distinct()), ["work_year", "probe"])
        .select(
            "text_id", "work_year", (col("at") - col("offset")).alias("start"), "length"
        )
    )
    return (
        candidates_df.filter(col("start") >= 1)
        .join(texts_df, "text_id")
        .withColumn("work_key", col("key").substr(col("start"), col("length")))
        .join(works_df, _WORK_KEY_COLUMNS, "left_semi")
        .groupBy("text_id", *passthrough_cols)
        .agg(F.min(struct(-key_length, *_WORK_KEY_COLUMNS)).alias("best"))
        .select(*passthrough_cols, *[f"best.{name}" for name in _WORK_KEY_COLUMNS])
    )
