"""Jobs and tables for the site branch: search pages, article pages and listing files.

A *card* is one result on a search page. Its current page comes from the latest fetch of its link
that returned a page, and that page is an *article* if it has an article header. A *listing* is a
card that an earlier crawl stored together with its article details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubimpact.operators import articles, cards
from pubimpact.plans import site
from pubimpact.sources.csv_files import QUARTERLY
from pubimpact.sources.tables import read_table
from pubimpact.sources.topics import FileTopicTransport
from pubimpact.workspace import Workspace

_SITE_PAPER_COLUMNS = (
    "pos",
    "subject",
    "public_date",
    "source_weight",
    "author_count",
    "citation_count",
    "ref_count",
    "class_code",
)


def _read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def _read_article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_pages")


def _read_subject_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subject_classes")


def _load_accepted_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.get_accepted_cards(
        cards.validate_cards(_read_search_pages(spark, data_dir))
    )


def _build_papers_from_pages(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    return site.write_papers_from_pages(
        _read_search_pages(spark, data_dir),
        _read_article_pages(spark, data_dir),
        _read_subject_classes(spark, data_dir),
        workspace,
    )


def _build_papers_from_listings(
    files: DataFrame, data_dir: str, workspace: Workspace
) -> DataFrame:
    spark = files.sparkSession
    landed_df = read_table(spark, data_dir, "paper_rows")
    return site.convert_listings(
        files, _read_subject_classes(spark, data_dir), landed_df, workspace
    )


def harvest_search_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the complete cards from the top ten results of each search page.

    Cards are saved as JSON by subject and year. Rejected cards still count toward the top ten, so
    `pos` always matches the site's original ranking.
    """
    return site.harvest_cards(
        _read_search_pages(spark, data_dir), Workspace.temporary(spark)
    )


def rejected_search_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that fail validation, with the field each one is missing."""
    return cards.get_rejected_cards(
        cards.validate_cards(_read_search_pages(spark, data_dir))
    )


def attach_article_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cards with details from their article pages, save them and return a summary.

    Cards without a stored page are excluded. If the page is not an article, the card is kept
    without details.
    """
    workspace = Workspace.temporary(spark)
    fetches_df = site.parse_new_fetches(_read_article_pages(spark, data_dir), workspace)
    enriched_df = site.enrich_cards(
        _load_accepted_cards(spark, data_dir), fetches_df, workspace
    )
    return articles.summarize_details(enriched_df)


def papers_from_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each card whose article page has a date to a paper with a sequential id."""
    papers_df = _build_papers_from_pages(spark, data_dir, Workspace.temporary(spark))
    return papers_df.select("paper_id", "link", "page_id", *_SITE_PAPER_COLUMNS)


def pages_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site's impact report across all years from its search and article pages.

    Each card whose article has a date becomes one paper, classified by its search subject. An
    article found under two subjects therefore counts toward both.
    """
    workspace = Workspace.temporary(spark)
    site.write_site_report(
        _build_papers_from_pages(spark, data_dir, workspace), workspace
    )
    return QUARTERLY.read(spark, workspace.site_report)


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the listing files from earlier crawls into the same schema as harvested cards."""
    return cards.parse_stored_cards(read_table(spark, data_dir, "listing_files"))


def convert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert listings from earlier crawls to papers, with ids continuing after the landed ids.

    Ids are consecutive, ordered by file and position. The class is derived from the subject in the
    file name.
    """
    files_df = read_table(spark, data_dir, "listing_files")
    papers_df = _build_papers_from_listings(
        files_df, data_dir, Workspace.temporary(spark)
    )
    return papers_df.select("paper_id", "file_path", *_SITE_PAPER_COLUMNS)


def publish_listing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the converted listings as arrays of up to 50 papers and return the messages.

    The cap keeps each message within the broker's size limit regardless of the number of papers.
    """
    workspace = Workspace.temporary(spark)
    papers_df = _build_papers_from_listings(
        read_table(spark, data_dir, "listing_files"), data_dir, workspace
    )
    return site.publish_papers(papers_df, FileTopicTransport(workspace.topics))


def article_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's header fields, metrics, abstract and publication date.

    Values are returned as they appear on the page, and missing fields are null.
    """
    return articles.extract_details(_read_article_pages(spark, data_dir))


def article_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's references and their external links."""
    return articles.references(_read_article_pages(spark, data_dir))


def article_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the similar articles recommended on each article page."""
    return articles.extract_recommendations(_read_article_pages(spark, data_dir))


def article_cited_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the citing works listed on each article page."""
    return articles.cited_by(_read_article_pages(spark, data_dir))


def pending_search_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned subject-year searches with no stored page, with their file name and URL.

    This is the crawler's work queue. A search stays pending after a failed fetch, but not after an
    empty result.
    """
    return cards.find_pending_searches(
        _read_subject_classes(spark, data_dir), _read_search_pages(spark, data_dir)
    )


def pending_article_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the harvested card links that have no usable page, with their fetch attempt counts.

    The last status and the number of cards referencing each link help prioritize retries.
    """
    return cards.find_pending_fetches(
        _load_accepted_cards(spark, data_dir), _read_article_pages(spark, data_dir)
    )
