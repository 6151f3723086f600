"""Extract metadata, references, citing works and recommendations from stored article pages.

Pages are parsed in the task that reads them, and only the requested fields are extracted.
Deduplication to the latest fetch per URL happens afterwards, so no HTML is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from pubimpact.functions.markup import (
    HREF,
    SPACED_TEXT,
    TEXT,
    STRIPPED_TEXT,
    Extractor,
    Selector,
    attribute,
    count,
    select_all,
    fields,
    first,
    select_nth,
)
from pubimpact.functions.text import first_word
from pubimpact.operators.parsing import with_html
from pubimpact.operators.relational import deduplicate_by_key
from pubimpact.schemas import HTTP_OK

# Sort key for the fetches of a URL; the highest value is the latest fetch.
FETCH_ORDER = ("fetched_at", "fetch_id")


def _data_test_tag(name: str, label: str, has_class: str | None = None) -> Selector:
    return Selector(name, has_class, {"data-test": label})


def _section_tag(label: str) -> Selector:
    return Selector("section", attributes={"aria-labelledby": label})


# Article page selectors. The first header is the site banner and the second is the article header.
_HEADER = Selector("header")
_AUTHOR = _data_test_tag("a", "author-name")
_REFERENCE_ITEM = Selector(
    "li", "c-article-references__item", inside=_section_tag("Bib1")
)
_CITING_SECTION = Selector("div", attributes={"id": "further-reading-section"})
_CITING_ITEM = Selector("li", "c-article-further-reading__item", inside=_CITING_SECTION)
_CITING_TITLE = Selector("h3", "c-article-further-reading__title")
_CITING_LINK = first(_CITING_TITLE, first(Selector("a"), HREF))
_FRONT_MATTER = {
    "header": select_nth(
        2,
        _HEADER,
        fields(
            title=first(Selector("h1", "c-article-title"), STRIPPED_TEXT),
            category=first(
                _data_test_tag("li", "article-category", "c-article-identifiers__item"),
                STRIPPED_TEXT,
            ),
            authors=select_all(_AUTHOR, STRIPPED_TEXT),
            journal=first(_data_test_tag("a", "journal-link"), STRIPPED_TEXT),
            volume=first(_data_test_tag("b", "journal-volume"), STRIPPED_TEXT),
            article_number=first(
                _data_test_tag("span", "article-number"), STRIPPED_TEXT
            ),
            publication_year=first(
                _data_test_tag("span", "article-publication-year"), STRIPPED_TEXT
            ),
            metrics=select_all(
                Selector("p", "c-article-metrics-bar__count"), SPACED_TEXT
            ),
        ),
    ),
    "abstract": first(
        Selector("div", "c-article-section__content", inside=_section_tag("Abs1")),
        STRIPPED_TEXT,
    ),
    "history": select_all(
        Selector("li", "c-bibliographic-information__list-item"),
        fields(text=TEXT, times=select_all(Selector("time"), attribute("datetime"))),
    ),
}
_REFERENCES = select_all(
    _REFERENCE_ITEM,
    fields(
        details=first(Selector("p", "c-article-references__text"), STRIPPED_TEXT),
        anchors=select_all(Selector("a"), fields(text=TEXT, href=HREF)),
    ),
)
_CITED_BY = select_all(
    _CITING_ITEM,
    fields(
        title=first(_CITING_TITLE),
        link=_CITING_LINK,
        authors=first(Selector("ul", "c-author-list"), select_all(Selector("li"))),
        journal_title=first(Selector("p", "c-article-further-reading__journal-title")),
    ),
)
_RECOMMENDATIONS = select_all(
    Selector(
        "article",
        "c-article-recommendations-card",
        inside=_section_tag("inline-recommendations"),
    ),
    fields(
        title=first(Selector("h3", "c-article-recommendations-card__heading")),
        link=first(Selector("a", "c-article-recommendations-card__link"), HREF),
    ),
)

# Reference link types. A link is assigned the first type whose label appears in its text.
_LINK_LABELS = {
    "article_link": "Article",
    "cas_link": "CAS",
    "scholar_link": "Google Scholar",
}


def is_usable_fetch() -> Column:
    """Return whether an `article_pages` row is a successful fetch with non-empty HTML."""
    return (col("http_status") == HTTP_OK) & (col("html") != "")


def _parse_fetches(article_pages: DataFrame, **extractors: Extractor) -> DataFrame:
    """Return one row per usable fetch, with a column per extractor and an `is_article` flag."""
    page_extractor = fields(headers=count(_HEADER), **extractors)
    parsed = with_html(article_pages.filter(is_usable_fetch()), "page", page_extractor)
    is_article = (col("page.headers") >= 2).alias("is_article")
    return parsed.select(
        "url", *FETCH_ORDER, is_article, *[f"page.{name}" for name in extractors]
    )


def get_latest_fetches(fetches: DataFrame, *keys: str) -> DataFrame:
    """Return the latest fetch for each combination of `link` and `keys`."""
    return deduplicate_by_key(fetches, ["link", *keys], FETCH_ORDER)


def _parse_latest_pages(article_pages: DataFrame, **extractors: Extractor) -> DataFrame:
    return deduplicate_by_key(
        _parse_fetches(article_pages, **extractors), ["url"], FETCH_ORDER
    )


def _published_date() -> Column:
    published_entries = F.filter(
        "history",
        lambda item: item["text"].contains("Published") & (size(item["times"]) > 0),
    )
    return get(try_element_at(published_entries, lit(-1))["times"], 0).alias(
        "published_date"
    )


def _front_matter_columns() -> list[Column]:
    header = col("header")
    return [
        *[
            header[name].alias(name)
            for name in ("title", "category", "authors", "journal")
        ],
        substr(header["volume"], lit(len("volume") + 1)).alias("volume"),
        *[header[name].alias(name) for name in ("article_number", "publication_year")],
        first_word(get(header["metrics"], 0)).alias("accesses"),
        first_word(get(header["metrics"], 1)).alias("second_metric"),
        col("abstract"),
        _published_date(),
    ]


def _reference_struct(item: Column) -> Column:
    def classify_link(anchor: Column) -> Column:
        text = anchor["text"]
        return coalesce(
            *[
                when(text.contains(label), link_type)
                for link_type, label in _LINK_LABELS.items()
            ]
        )

    def get_last_link(link_type: str) -> Column:
        matching_anchors = F.filter(
            item["anchors"], lambda anchor: classify_link(anchor) == link_type
        )
        return try_element_at(matching_anchors, lit(-1))["href"].alias(link_type)

    return struct(item["details"].alias("details"), *map(get_last_link, _LINK_LABELS))


def _citing_work_struct(item: Column) -> Column:
    return item.withField("authors", coalesce(item["authors"], array()))


def _explode_page_items(
    article_pages: DataFrame, items_extractor: Extractor
) -> DataFrame:
    articles = _parse_latest_pages(article_pages, items=items_extractor).filter(
        "is_article"
    )
    exploded = articles.select("url", posexplode("items").alias("index", "item"))
    return exploded.select("url", (col("index") + 1).alias("pos"), "item")


def extract_details(article_pages: DataFrame) -> DataFrame:
    """Return one row per article with header fields, two metrics, abstract and publication date."""
    articles = _parse_latest_pages(article_pages, **_FRONT_MATTER).filter("is_article")
    return articles.select("url", *_front_matter_columns())


def references(article_pages: DataFrame) -> DataFrame:
    """Return one row per work an article cites, with its article, CAS and Google Scholar links."""
    items = _explode_page_items(article_pages, _REFERENCES).withColumn(
        "item", _reference_struct(col("item"))
    )
    return items.select("url", "pos", "item.*")


def cited_by(article_pages: DataFrame) -> DataFrame:
    """Return one row per citing work listed on an article's page."""
    items = _explode_page_items(article_pages, _CITED_BY).withColumn(
        "item", _citing_work_struct(col("item"))
    )
    return items.select("url", "pos", "item.*")


def extract_citing_links(article_pages: DataFrame) -> DataFrame:
    """Return one row per article, cited or not, with the distinct `links` of its citing works."""
    pages = _parse_latest_pages(
        article_pages, links=select_all(_CITING_ITEM, _CITING_LINK)
    )
    links = array_distinct(array_compact("links")).alias("links")
    return pages.filter("is_article").select("url", links)


def extract_recommendations(article_pages: DataFrame) -> DataFrame:
    """Return one row per similar article recommended on a page."""
    return _explode_page_items(article_pages, _RECOMMENDATIONS).select(
        "url", "pos", "item.*"
    )


def _overview_columns(
    author_count: Column, ref_count: Column, citation_count: Column
) -> list[Column]:
    return [
        col("url").alias("link"),
        *map(col, FETCH_ORDER),
        col("is_article").alias("has_detail"),
        _published_date(),
        author_count.alias("author_count"),
        ref_count.alias("ref_count"),
        citation_count.alias("citation_count"),
    ]


def extract_fetch_overviews(article_pages: DataFrame) -> DataFrame:
    """Return one row per usable fetch of a `link`, with only the fields a paper record needs."""
    pages = _parse_fetches(
        article_pages,
        history=_FRONT_MATTER["history"],
        authors=select_nth(2, _HEADER, count(_AUTHOR)),
        references=count(_REFERENCE_ITEM),
        cited_by=count(_CITING_ITEM),
    )
    return pages.select(
        _overview_columns(*map(col, ("authors", "references", "cited_by")))
    )


def fetch_details(article_pages: DataFrame) -> DataFrame:
    """Like `extract_fetch_overviews`, plus the full `detail` struct (null for non-articles)."""
    pages = _parse_fetches(
        article_pages,
        **_FRONT_MATTER,
        references=_REFERENCES,
        cited_by=_CITED_BY,
        recommendations=_RECOMMENDATIONS,
    )
    detail = struct(
        *_front_matter_columns(),
        transform("references", _reference_struct).alias("references"),
        transform("cited_by", _citing_work_struct).alias("cited_by"),
        "recommendations",
    )
    overview = _overview_columns(
        *map(array_size, ("header.authors", "references", "cited_by"))
    )
    return pages.select(*overview, when(col("is_article"), detail).alias("detail"))


def with_latest_fetch_id(cards: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add the latest `fetch_id` to each card, dropping cards with no match in `fetches`."""
    latest = get_latest_fetches(fetches.select("link", *FETCH_ORDER))
    return cards.join(latest, "link").select(*cards.columns, "fetch_id")


def attach_details(cards: DataFrame, fetches: DataFrame) -> DataFrame:
    """Replace each card's `fetch_id` with the `detail` of that fetch."""
    return cards.join(fetches.select("fetch_id", "detail"), "fetch_id").drop("fetch_id")


def summarize_details(enriched_cards: DataFrame) -> DataFrame:
    """Flatten enriched cards, with counts of references, citing works and recommendations."""
    return enriched_cards.select(
        "page_id",
        "pos",
        "subject",
        "search_year",
        "link",
        col("title").alias("article_name"),
        col("detail").isNotNull().alias("has_detail"),
        "detail.title",
        "detail.published_date",
        "detail.authors",
        array_size("detail.references").alias("ref_count"),
        array_size("detail.cited_by").alias("cited_count"),
        array_size("detail.recommendations").alias("recommendation_count"),
    )
