"""Convert journal site articles to papers, from either cards with details or listing files.

Both inputs first produce *candidates*: one row per listing with its `subject`, date and counts,
plus a `reason` if it is rejected. An article that is listed twice produces two papers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode_outer, split, when

from pubimpact.functions.cells import (
    format_site_id,
    list_size,
    parse_iso_date,
    parse_site_number,
)
from pubimpact.functions.json_values import JsonValue
from pubimpact.functions.text import file_name
from pubimpact.operators.articles import get_latest_fetches
from pubimpact.operators.parsing import with_json
from pubimpact.operators.relational import (
    broadcast_or_salted_join,
    with_global_row_number,
)
from pubimpact.schemas import SITE_WEIGHT, UNKNOWN_CLASS

# Partial read schema for listing files. Only the sizes of the three lists are used.
LISTINGS_SCHEMA = """array<struct<Detail: struct<
    `Published Date`: string,
    `Authors List`: array<struct<_: string>>,
    Cited: array<struct<_: string>>,
    `References`: array<struct<_: string>>
>>>"""


def parse_listing_candidates(listing_files: DataFrame) -> DataFrame:
    """Parse `.json` files into candidates. A file that isn't a JSON array yields one rejected row."""
    files = with_json(
        listing_files.filter(col("file_path").endswith(".json")),
        "document",
        col("file_text"),
    )
    parsed = files.select(
        "file_path",
        JsonValue.parsed("document").cast(LISTINGS_SCHEMA).alias("listings"),
    )
    listings = parsed.select(
        "file_path",
        col("listings").isNull().alias("unreadable"),
        posexplode_outer("listings").alias("index", "listing"),
    ).filter(col("unreadable") | col("index").isNotNull())
    detail = col("listing.Detail")
    date = parse_iso_date(detail["Published Date"])
    return listings.select(
        "file_path",
        (col("index") + 1).alias("pos"),
        get(split(file_name(col("file_path")), "_"), 2).alias("subject"),
        date.alias("public_date"),
        list_size(detail["Authors List"]).alias("author_count"),
        list_size(detail["Cited"]).alias("citation_count"),
        list_size(detail["References"]).alias("ref_count"),
        when(col("unreadable"), "unreadable_file")
        .when(detail.isNull(), "no_detail")
        .when(date.isNull(), "no_date")
        .alias("reason"),
    )


def card_candidates(cards: DataFrame, fetches: DataFrame, *scope: str) -> DataFrame:
    """Left-join each card to the date and counts from its link's latest fetch within `scope`."""
    join_keys = ["link", *scope]
    latest_fetches = get_latest_fetches(fetches.drop("detail"), *scope).select(
        *join_keys,
        "has_detail",
        parse_iso_date(col("published_date")).alias("public_date"),
        "author_count",
        "citation_count",
        "ref_count",
    )
    reason = (
        when(col("has_detail").isNull(), "no_page")
        .when(~col("has_detail"), "no_detail")
        .when(col("public_date").isNull(), "no_date")
    )
    listings = cards.select(
        "page_id", "pos", "subject", "search_year", "title", *join_keys
    )
    return (
        listings.join(latest_fetches, join_keys, "left")
        .withColumn("reason", reason)
        .drop("has_detail")
    )


def with_subject_class(df: DataFrame, subject_classes: DataFrame) -> DataFrame:
    """Look up the `class_code` for each row's `subject`, defaulting to `UNKNOWN_CLASS`."""
    class_lookup = subject_classes.select("subject", "class_code")
    return broadcast_or_salted_join(df, class_lookup, ["subject"], "left").fillna(
        {"class_code": UNKNOWN_CLASS}
    )


def get_max_site_number(papers: DataFrame) -> int:
    """Return the highest sequence number among the site paper IDs, or 0 if there are none."""
    return papers.agg(F.max(parse_site_number(col("paper_id")))).first()[0] or 0


def assign_paper_ids(
    candidates: DataFrame,
    subject_classes: DataFrame,
    order_by: Sequence[str],
    id_offset: int = 0,
) -> DataFrame:
    """Convert accepted candidates to papers, with consecutive IDs starting at `id_offset + 1`.

    `ordinal` is each paper's 1-based row number when sorted by `order_by`.
    """
    accepted = candidates.filter(col("reason").isNull()).drop("reason")
    return with_subject_class(
        with_global_row_number(accepted, order_by, "ordinal"), subject_classes
    ).withColumns(
        {
            "paper_id": format_site_id(col("ordinal") + id_offset),
            "source_weight": lit(SITE_WEIGHT),
        }
    )
