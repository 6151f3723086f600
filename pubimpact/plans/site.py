"""Site branch jobs that turn stored pages and listing files into papers and a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from pubimpact.operators import articles, cards, site_papers
from pubimpact.operators.cards import SEARCH_KEY
from pubimpact.operators.messages import build_site_messages
from pubimpact.operators.scoring import aggregate_quarterly_totals, score_papers
from pubimpact.plans.progress import ProgressTracker, parse_incrementally
from pubimpact.session import run_concurrently, get_shuffle_partitions
from pubimpact.sources.csv_files import write_report
from pubimpact.sources.folders import materialize, list_partition_dirs, removing_scratch
from pubimpact.sources.tables import HIVE_DEFAULT_PARTITION, overwrite_partitions
from pubimpact.sources.topics import Topics
from pubimpact.workspace import Workspace


def _overwrite_pending_partitions(
    df: DataFrame, path: str, progress: ProgressTracker
) -> None:
    """Overwrite the pending subject-year partitions in `path`, including any that are now empty."""
    spark = df.sparkSession
    stale_dirs = []
    if subject_dirs := list_partition_dirs(spark, path, "subject"):
        for subject, year in progress.pending_units.collect():
            if subject_dir := subject_dirs.get(subject or HIVE_DEFAULT_PARTITION):
                stale_dirs.append(f"{subject_dir}/search_year={year}")
    # Range partitioning writes few files per subject-year but spreads large ones across many tasks.
    repartitioned = df.repartitionByRange(
        get_shuffle_partitions(spark), *SEARCH_KEY, "page_id"
    )
    overwrite_partitions(repartitioned, path, SEARCH_KEY, stale_dirs, "json")


def _read_partitions(template_df: DataFrame, path: str) -> DataFrame:
    df = template_df.sparkSession.read.json(path, template_df.schema)
    return df.select(template_df.columns).fillna("", subset=["subject"])


@removing_scratch()
def harvest_cards(search_pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Write each search page's top cards as JSON partitioned by subject and year; return all cards.

    Incomplete cards are quarantined. Partitions with no new pages are skipped.
    """
    fetches = search_pages.select(*SEARCH_KEY, "page_id", "fetched_at")
    progress = ProgressTracker(workspace.cards, fetches, SEARCH_KEY)
    validated = cards.validate_cards(progress.pending(search_pages))
    if not progress.is_complete():
        parsed = materialize(validated)
        accepted = cards.get_accepted_cards(parsed)
        rejected = cards.get_rejected_cards(parsed)
        run_concurrently(
            parsed.sparkSession,
            lambda: _overwrite_pending_partitions(accepted, workspace.cards, progress),
            lambda: _overwrite_pending_partitions(
                rejected, workspace.quarantine("cards"), progress
            ),
        )
        progress.record()
    return _read_partitions(cards.get_accepted_cards(validated), workspace.cards)


def parse_new_fetches(article_pages: DataFrame, workspace: Workspace) -> DataFrame:
    """`articles.fetch_details`, parsing only the fetches that earlier calls have not seen."""
    store_path = workspace.parsed_fetches
    key_cols = articles.FETCH_ORDER
    return parse_incrementally(
        article_pages, articles.fetch_details, store_path, key_cols, ["fetched_at"]
    )


@removing_scratch()
def enrich_cards(
    harvested: DataFrame, fetches: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write cards with nested article details, partitioned by subject and year; return all cards.

    `fetches` must already be parsed. Partitions with unchanged cards and latest pages are skipped.
    """
    linked_cards = materialize(articles.with_latest_fetch_id(harvested, fetches))
    progress = ProgressTracker(workspace.articles, linked_cards, SEARCH_KEY)
    enriched = articles.attach_details(progress.pending(linked_cards), fetches)
    if not progress.is_complete():
        _overwrite_pending_partitions(enriched, workspace.articles, progress)
        progress.record()
    return _read_partitions(enriched, workspace.articles)


def write_papers(
    candidates: DataFrame, subject_classes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Overwrite the site papers table, assigning IDs by page and position, and return it.

    Cards missing a page, details or a date are quarantined.
    """
    spark = candidates.sparkSession
    with removing_scratch():
        candidates = materialize(candidates)
        rejected = candidates.filter(col("reason").isNotNull())
        rejected.write.parquet(workspace.quarantine("articles"), "overwrite")
        papers = site_papers.assign_paper_ids(
            candidates, subject_classes, ["page_id", "pos"]
        )
        papers.write.parquet(workspace.site_papers, "overwrite")
    return spark.read.schema(papers.schema).parquet(workspace.site_papers)


def write_papers_from_pages(
    search_pages: DataFrame,
    article_pages: DataFrame,
    subject_classes: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Run `write_papers` directly from raw pages, without persisting cards or details."""
    accepted_cards = cards.get_accepted_cards(cards.validate_cards(search_pages))
    candidates = site_papers.card_candidates(
        accepted_cards, articles.extract_fetch_overviews(article_pages)
    )
    return write_papers(candidates, subject_classes, workspace)


def write_site_report(papers: DataFrame, workspace: Workspace) -> None:
    """Overwrite the site report, normalizing scores across papers of all years."""
    scored = score_papers(papers.withColumn("classes", array("class_code")), scope=())
    write_report(aggregate_quarterly_totals(scored, scope=()), workspace.site_report)


def convert_listings(
    listing_files: DataFrame,
    subject_classes: DataFrame,
    landed_papers: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Convert listings from earlier crawls to a single JSON dataset of papers and return it.

    IDs are assigned by file and position, starting after the highest site ID in `landed_papers`.
    Unreadable files and listings without a date are quarantined.
    """
    spark = listing_files.sparkSession
    with removing_scratch():
        candidates = materialize(site_papers.parse_listing_candidates(listing_files))
        rejected = candidates.select("file_path", "pos", "reason").dropna(
            subset=["reason"]
        )
        rejected.write.parquet(workspace.quarantine("listings"), "overwrite")
        papers = site_papers.assign_paper_ids(
            candidates,
            subject_classes,
            ["file_path", "pos"],
            site_papers.get_max_site_number(landed_papers),
        )
        papers.write.json(workspace.listing_papers, "overwrite")
    return spark.read.json(workspace.listing_papers, papers.schema)


def publish_papers(papers: DataFrame, topics: Topics) -> DataFrame:
    """Publish numbered site papers to the article topic in order and return the messages."""
    messages = materialize(build_site_messages(papers))
    topics.publish(messages.orderBy("message_no"))
    return messages.drop("msg_key")
