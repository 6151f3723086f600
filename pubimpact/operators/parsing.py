"""Document parsing: strict JSON, parsed once per row, and HTML in batches of a few megabytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from pubimpact.functions.json_values import parse_with_sentinel, reached_sentinel
from pubimpact.functions.markup import Extractor, extract_from_html
from pubimpact.session import cap_size_setting

# A Python worker needs several times the batch size in memory, since it holds both the pages and
# their parsed parts as objects and arrays.
_PAGE_BATCH_BYTES = 4 * 2**20


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a regular column's expression into every filter that uses it. The
    optimizer cannot push a filter below the `explode` that produces the column.
    """
    return df.withColumn(name, explode(array(value)))


def with_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse `text` into a column for `JsonValue.parsed(name)`; null unless all of it is valid JSON."""
    # Duplicate keys are valid JSON, and the parser only reads this option from the session config.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = with_pushdown_barrier(df, name, parse_with_sentinel(text))
    return parsed.withColumn(name, when(reached_sentinel(col(name)), col(name)))


def with_html(pages: DataFrame, name: str, extractor: Extractor) -> DataFrame:
    """Add the result of `extractor` on each row's full `html`, using memory independent of row count."""
    # Spark only reads the Arrow batch size from the session config, at execution time.
    cap_size_setting(
        pages.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        _PAGE_BATCH_BYTES,
    )
    return pages.withColumn(name, extract_from_html(col("html"), extractor))
