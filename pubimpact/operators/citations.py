"""Extract citation counts from stored lookup service responses and cited-by pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lag,
    lead,
    lit,
    regexp_extract,
    when,
)

from pubimpact.functions.cells import read_count
from pubimpact.functions.json_values import JsonValue
from pubimpact.functions.markup import STRIPPED_TEXT, Selector, first
from pubimpact.operators.parsing import with_html, with_json
from pubimpact.operators.relational import deduplicate_by_key
from pubimpact.schemas import HTTP_OK

# Link relation that identifies a record's cited-by page.
CITED_BY = "citedby"

# Sort key for the lookups of a DOI; the highest value is the latest lookup.
_LOOKUP_ORDER = ("fetched_at", "lookup_id")

_PAGE_HEADLINE = first(
    Selector("span", attributes={"id": "pageTitleHeader"}), STRIPPED_TEXT
)


def _parse_lookup_responses(lookups: DataFrame) -> DataFrame:
    """Parse `citation_count` from each lookup response; it is null on any failure."""
    ok_response_body = when(col("http_status") == HTTP_OK, col("response_body"))
    count = JsonValue.parsed("reply")["search-results.entry[0].citedby-count"]
    return with_json(lookups, "reply", ok_response_body).select(
        "doi", read_count(count.text()).alias("citation_count"), *_LOOKUP_ORDER
    )


def get_latest_counts(lookups: DataFrame) -> DataFrame:
    """Return the latest successful lookup for each DOI, with lookup and failure totals."""
    latest = deduplicate_by_key(
        _parse_lookup_responses(lookups).withColumn(
            "succeeded", col("citation_count").isNotNull()
        ),
        ["doi"],
        ["succeeded", *_LOOKUP_ORDER],
        lookups=F.count("*"),
        failures=count_if(~col("succeeded")),
    )
    return latest.filter("succeeded").drop("succeeded", "lookup_id")


def build_count_history(lookups: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per DOI and period of unchanged citation count.

    Each day's count comes from its last successful lookup. `valid_until` is the first day of the
    next period and is null for the current one; `change` is null for the first period. Lookups are
    deduplicated to one row per DOI and day before the window, which limits skew from hot DOIs.
    """
    successful_lookups = _parse_lookup_responses(lookups).dropna(
        subset=["citation_count"]
    )
    dated_lookups = successful_lookups.withColumn(
        "valid_from", col("fetched_at").cast("date")
    )
    doi_window = Window.partitionBy("doi").orderBy("valid_from")
    return (
        deduplicate_by_key(dated_lookups, ["doi", "valid_from"], _LOOKUP_ORDER)
        .withColumn(
            "change", col("citation_count") - lag("citation_count").over(doi_window)
        )
        .filter(~col("change").eqNullSafe(0))
        .withColumn("valid_until", lead("valid_from").over(doi_window))
        .select("doi", "valid_from", "valid_until", "citation_count", "change")
    )


def with_citation_counts(
    df: DataFrame, citation_counts: DataFrame, *extra_keys: str
) -> DataFrame:
    """Left join `citation_count` from a table that is unique on `doi` and `extra_keys`."""
    join_keys = ["doi", *extra_keys]
    return df.join(
        citation_counts.select(*join_keys, "citation_count"), join_keys, "left"
    )


def with_page_citations(df: DataFrame, citedby_pages: DataFrame) -> DataFrame:
    """Add `page_citations` from the cited-by page at each row's `url`, or null if none is stored.

    The count is the first number in the page headline, or 0 if there is none. It is extracted
    before the join, so no HTML is shuffled.
    """
    pages = with_html(
        citedby_pages.filter(col("html").isNotNull()), "headline", _PAGE_HEADLINE
    )
    digits = regexp_extract("headline", "[0-9]+", 0)
    citation_count = concat_ws("", lit("0"), digits).try_cast("bigint")
    counts = pages.select("url", citation_count.alias("page_citations"))
    return df.join(counts, "url", "left")
