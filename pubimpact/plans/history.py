"""Backfill historical daily reports from the data available as of each day.

Files and pages are parsed once for all days. Joins and version selection run once per *validity
interval*: a range of days in which no new data arrives for a paper. An interval is the half-open
range [`since`, `until`) of indices into the list of days. Only the few columns needed for scoring
are then exploded to one row per day, and those rows are aggregated without a sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lead,
    lit,
    posexplode,
    sort_array,
)

from pubimpact.operators import archives, articles, cards, site_papers
from pubimpact.operators.citations import build_count_history
from pubimpact.operators.papers import best_versions
from pubimpact.operators.records import check_files, record_papers
from pubimpact.operators.scoring import build_impact_report
from pubimpact.plans.daily import Deliveries
from pubimpact.schemas import ARTICLE_BATCH, PAPER_VALUES, SITE_WEIGHT
from pubimpact.sources.folders import materialize, removing_scratch
from pubimpact.sources.tables import (
    get_partition_values,
    read_table_or_empty,
    replace_partitions,
)
from pubimpact.workspace import Workspace

DAY_COLUMN = "report_day"

_INTERVAL_COLUMNS = ("since", "until")


@removing_scratch()
def backfill(
    deliveries: Deliveries, workspace: Workspace, days: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite only the report history partitions for `days` and return the full history.

    `days` defaults to every day with at least one delivery.
    """
    days = sorted(set(days or get_delivery_days(deliveries)))
    scope = (DAY_COLUMN, "batch")
    branch_dfs = _build_index_papers(deliveries, days), _build_site_papers(
        deliveries, days
    )
    daily_dfs = [
        _explode_to_days(papers, days).select(*scope, *PAPER_VALUES)
        for papers in branch_dfs
    ]
    reports = build_impact_report(reduce(DataFrame.union, daily_dfs), scope)
    replace_partitions(
        reports.repartition(DAY_COLUMN), workspace.report_history, DAY_COLUMN, days
    )
    return read_table_or_empty(reports, workspace.report_history)


def get_delivery_days(deliveries: Deliveries) -> list[date]:
    """Return the days on which any file, lookup or page was delivered, valid or not."""
    fetch_dfs = (
        deliveries.citation_lookups,
        deliveries.search_pages,
        deliveries.article_pages,
    )
    timestamp_dfs = [deliveries.record_files.select("modified_at")]
    timestamp_dfs += [df.select("fetched_at") for df in fetch_dfs]
    return get_partition_values(
        reduce(DataFrame.union, timestamp_dfs).select(_to_report_day("modified_at")),
        DAY_COLUMN,
    )


def _to_report_day(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date").alias(DAY_COLUMN)


def _place(timestamp_col: str, days: list[date]) -> Column:
    """Return the index of the first day on or after the delivery, or 0 for a null timestamp."""
    delivery_date = col(timestamp_col).cast("date")
    return array_size(
        F.filter(lit(days).cast("array<date>"), lambda day: day < delivery_date)
    )


def _with_validity_interval(
    df: DataFrame, timestamp_col: str, days: list[date]
) -> DataFrame:
    """Add a validity interval that runs from each row's delivery to the end of `days`."""
    return df.withColumns(
        {"since": _place(timestamp_col, days), "until": lit(len(days))}
    )


def _close_superseded_intervals(
    df: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """End each interval where the next for its `key` starts. Assumes at most one row per key per day."""
    next_start = lead("since").over(Window.partitionBy(key).orderBy(timestamp_col))
    return df.withColumn("until", coalesce(next_start, "until"))


def _align_intervals(key: str, *tables: DataFrame) -> list[DataFrame]:
    """Split the intervals of each table at every interval boundary that shares the same `key`.

    Collecting the boundaries takes an extra pass, so the tables should be materialized first.
    """
    endpoint_dfs = [
        df.select(key, explode(array(*_INTERVAL_COLUMNS)).alias("cut")) for df in tables
    ]
    sorted_boundaries = sort_array(collect_set("cut")).alias("cuts")
    boundaries_df = materialize(
        reduce(DataFrame.union, endpoint_dfs).groupBy(key).agg(sorted_boundaries)
    )
    return [
        df.join(boundaries_df, key)
        .select("*", posexplode("cuts").alias("index", "cut"))
        .filter((col("cut") >= col("since")) & (col("cut") < col("until")))
        .withColumns({"since": col("cut"), "until": get("cuts", col("index") + 1)})
        .select(df.columns)
        for df in tables
    ]


def _explode_to_days(df: DataFrame, days: list[date]) -> DataFrame:
    """Explode each row into one row per day of its validity interval."""
    since, until = map(col, _INTERVAL_COLUMNS)
    valid_days = F.slice(lit(days).cast("array<date>"), since + 1, until - since)
    return df.withColumn(DAY_COLUMN, explode(valid_days))


def _build_index_papers(deliveries: Deliveries, days: list[date]) -> DataFrame:
    members = archives.member_files(archives.unpack(deliveries.record_archives))
    validated = check_files(
        deliveries.record_files.unionByName(members, allowMissingColumns=True)
    )
    validated = materialize(
        _with_validity_interval(validated.drop("file_bytes"), "modified_at", days)
    )
    counts = _with_validity_interval(
        build_count_history(deliveries.citation_lookups), "valid_from", days
    )
    dois = validated.select("record_id", "doi").distinct()
    counts = materialize(
        _close_superseded_intervals(counts, "doi", "valid_from").join(dois, "doi")
    )
    validated, counts = _align_intervals("record_id", validated, counts)
    papers = record_papers(
        validated, counts, *_INTERVAL_COLUMNS, scope=["record_id", "since"]
    )
    batch = col("batch_year").cast("string").alias("batch")
    versions = papers.select(*_INTERVAL_COLUMNS, batch, "paper_id", *PAPER_VALUES)
    return best_versions(versions, [*_INTERVAL_COLUMNS, "batch"])


def _build_site_papers(deliveries: Deliveries, days: list[date]) -> DataFrame:
    search_pages = deliveries.search_pages
    cards_df = cards.get_accepted_cards(cards.validate_cards(search_pages))
    cards_df = cards_df.select("page_id", "pos", *cards.SEARCH_KEY, "title", "link")
    cards_df = cards_df.join(search_pages.select("page_id", "fetched_at"), "page_id")
    cards_df = materialize(_with_validity_interval(cards_df, "fetched_at", days))
    # Deduplicate to one fetch per link per day first, so frequently fetched links don't cause skew.
    fetches = articles.extract_fetch_overviews(deliveries.article_pages)
    daily_fetches = articles.get_latest_fetches(
        _with_validity_interval(fetches, "fetched_at", days), "since"
    )
    daily_fetches = materialize(
        _close_superseded_intervals(daily_fetches, "link", "fetched_at")
    )
    cards_df, daily_fetches = _align_intervals("link", cards_df, daily_fetches)
    candidates = site_papers.card_candidates(
        cards_df, daily_fetches, *_INTERVAL_COLUMNS
    )
    papers = site_papers.with_subject_class(candidates, deliveries.subject_classes)
    return papers.filter(col("reason").isNull()).withColumns(
        {
            "batch": lit(ARTICLE_BATCH),
            "source_weight": lit(SITE_WEIGHT),
            "classes": array("class_code"),
        }
    )
