"""Parse result cards from the journal site's stored search pages and find pending crawl work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    when,
)

from pubimpact.functions.json_values import JsonValue
from pubimpact.functions.markup import HREF, Selector, select_all, fields, first
from pubimpact.functions.text import percent_encode
from pubimpact.operators.articles import FETCH_ORDER, is_usable_fetch
from pubimpact.operators.parsing import with_html, with_json
from pubimpact.operators.relational import deduplicate_by_key
from pubimpact.schemas import COVERED_YEARS

SITE_URL = "https://journals.example"
CARDS_PER_PAGE = 10

# Columns that identify a search.
SEARCH_KEY = ("subject", "search_year")


def _tag_with_classes(name: str, classes: str) -> Selector:
    return Selector(name, attributes={"class": classes})


# Result card selectors. The journal and volume elements differ by only one CSS class.
_CARDS = select_all(
    _tag_with_classes("article", "u-full-height c-card c-card--flush"),
    fields(
        title=first(Selector("h3", "c-card__title")),
        link=first(_tag_with_classes("a", "c-card__link u-link-inherit"), HREF),
        summary=first(Selector("div", "c-card__summary")),
        authors=first(
            _tag_with_classes(
                "ul", "c-author-list c-author-list--compact c-author-list--truncated"
            ),
            select_all(Selector("span", attributes={"itemprop": "name"})),
        ),
        article_type=first(Selector("span", "c-meta__type")),
        open_access=first(Selector("span", "u-color-open-access")),
        publication_date=first(
            Selector("time", attributes={"itemprop": "datePublished"})
        ),
        journal_title=first(
            _tag_with_classes(
                "div", "c-meta__item c-meta__item--block-at-lg u-text-bold"
            )
        ),
        volume_and_pages=first(
            _tag_with_classes("div", "c-meta__item c-meta__item--block-at-lg")
        ),
    ),
)
_REQUIRED_FIELDS = (
    "title",
    "link",
    "article_type",
    "publication_date",
    "journal_title",
)
_OPTIONAL_FIELDS = ("summary", "open_access", "volume_and_pages")

# Maps each card field to its key in the JSON files from earlier crawls.
_STORED_JSON_KEYS = {
    "title": "Title",
    "link": "Link",
    "summary": "Summary",
    "authors": "Authors",
    "article_type": "Article Type",
    "open_access": "Open Access",
    "publication_date": "Publication Date",
    "journal_title": "Journal Title",
    "volume_and_pages": "Volume and Pages",
}
_FILE_NAME_PATTERN = r"research_([^/]*)_([0-9]{4})\.json\z"


def validate_cards(
    search_pages: DataFrame,
    cards_per_page: int = CARDS_PER_PAGE,
    site_url: str = SITE_URL,
) -> DataFrame:
    """Parse and validate the top result cards of each page, numbered by a one-based `pos`.

    `reason` names the first missing required field and is null for valid cards.
    """
    parsed = with_html(search_pages, "results", _CARDS)
    top_results = F.slice("results", 1, cards_per_page)
    cards = parsed.select(
        "page_id", *SEARCH_KEY, posexplode(top_results).alias("index", "card")
    ).select("page_id", (col("index") + 1).alias("pos"), *SEARCH_KEY, "card.*")
    return cards.fillna("", subset=_OPTIONAL_FIELDS).withColumns(
        {
            "link": concat(lit(site_url), "link"),
            "authors": coalesce("authors", array()),
            "reason": coalesce(
                *[when(col(name).isNull(), f"no_{name}") for name in _REQUIRED_FIELDS]
            ),
        }
    )


def get_accepted_cards(validated_cards: DataFrame) -> DataFrame:
    """Return the cards that have every required field."""
    return validated_cards.filter(col("reason").isNull()).drop("reason")


def get_rejected_cards(validated_cards: DataFrame) -> DataFrame:
    """Return the cards that failed validation, with their page, position and rejection reason."""
    rejected = validated_cards.filter(col("reason").isNotNull())
    return rejected.select("page_id", "pos", *SEARCH_KEY, "title", "link", "reason")


def parse_stored_cards(files: DataFrame) -> DataFrame:
    """Parse cards from `*research_<subject>_<year>.json` array files, keyed by file and `pos`."""
    subject, year = (
        regexp_extract("file_path", _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    parsed = with_json(files.filter(year != ""), "document", col("file_text"))
    elements = parsed.select(
        "file_path",
        subject.alias("subject"),
        year.try_cast("int").alias("search_year"),
        posexplode(JsonValue.parsed("document").cast("array<variant>")).alias(
            "index", "card"
        ),
    )
    card = JsonValue("card")
    columns = {name: card[key].text("") for name, key in _STORED_JSON_KEYS.items()}
    # These files store [""] for a card without authors.
    authors = coalesce(
        card[_STORED_JSON_KEYS["authors"]].cast("array<string>"), array()
    )
    columns["authors"] = F.filter(authors, lambda author: author != "")
    return elements.filter(card.is_object()).select(
        "file_path",
        (col("index") + 1).alias("pos"),
        *SEARCH_KEY,
        *[column.alias(name) for name, column in columns.items()],
    )


def build_search_url(
    subject: Column, year: Column | None = None, site_url: str = SITE_URL
) -> Column:
    """Build the search URL for a subject's research articles, optionally limited to one year."""
    query = format_string(
        "/search?article_type=research&subject=%s&order=relevance",
        percent_encode(subject),
    )
    date_range = (
        lit("") if year is None else format_string("&date_range=%d-%d", year, year)
    )
    return concat(lit(site_url), query, date_range)


def plan_searches(
    subjects: DataFrame, years: Sequence[int] = COVERED_YEARS
) -> DataFrame:
    """Return one row per planned subject and year, with its output file name and search URL."""
    searches = subjects.filter("planned").select(
        "subject", explode(lit(list(years))).alias("search_year")
    )
    return searches.withColumns(
        {
            "file_name": format_string("research_%s_%d.json", *SEARCH_KEY),
            "url": build_search_url(col("subject"), col("search_year")),
        }
    )


def find_pending_searches(
    subjects: DataFrame, search_pages: DataFrame, years: Sequence[int] = COVERED_YEARS
) -> DataFrame:
    """Return the planned searches that have no successfully fetched page."""
    completed = (
        search_pages.filter(col("html").isNotNull()).select(*SEARCH_KEY).distinct()
    )
    return plan_searches(subjects, years).join(completed, list(SEARCH_KEY), "left_anti")


def find_pending_fetches(cards: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Return card links with no usable page yet, with their attempt count and latest attempt."""
    links = cards.groupBy("link").agg(count("*").alias("listings"))
    fetches = article_pages.select(
        col("url").alias("link"),
        *FETCH_ORDER,
        "http_status",
        is_usable_fetch().alias("usable"),
    )
    attempts = deduplicate_by_key(
        fetches,
        ["link"],
        FETCH_ORDER,
        attempts=count("*"),
        successes=count_if("usable"),
    )
    return (
        links.join(attempts, "link", "left")
        .fillna(0, subset=["attempts", "successes"])
        .filter(col("successes") == 0)
        .select(
            "link",
            "listings",
            "attempts",
            col("fetched_at").alias("last_attempt"),
            col("http_status").alias("last_status"),
        )
    )
