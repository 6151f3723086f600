"""Daily pipeline: publish papers from the index and site branches, then land and score them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from pubimpact.functions.cells import escape_classes, unescape_classes
from pubimpact.operators.papers import best_versions, cast_cells
from pubimpact.operators.scoring import build_impact_report
from pubimpact.operators.site_papers import card_candidates
from pubimpact.plans import index, site
from pubimpact.session import run_concurrently
from pubimpact.sources.csv_files import BATCH, PAPERS, write_batch_reports
from pubimpact.sources.folders import (
    list_child_names,
    create_marker,
    exists,
    removing_scratch,
)
from pubimpact.sources.tables import read_table
from pubimpact.sources.topics import FileTopicTransport
from pubimpact.streaming.landing import land_papers
from pubimpact.workspace import Workspace

logger = logging.getLogger(__name__)

# The two branches run concurrently. Downstream stages depend on both.
_INDEX_BRANCH = ("unpack", "publish_records")
_SITE_BRANCH = ("extract_pages",)
STAGES = (*_INDEX_BRANCH, *_SITE_BRANCH, "publish_articles", "land", "report")


@dataclass(frozen=True)
class Deliveries:
    """All input data received from the two sources so far."""

    record_archives: DataFrame
    record_files: DataFrame
    citation_lookups: DataFrame
    search_pages: DataFrame
    article_pages: DataFrame
    subject_classes: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Deliveries:
        """Load each field from the Parquet table of the same name."""
        return cls(*[read_table(spark, data_dir, field.name) for field in fields(cls)])


class DailyRun:
    """A pipeline run that resumes the workspace's last run if unfinished, or starts a new one.

    Unpacked archives, validated records, cards and details are shared across runs, so completed
    work is skipped. Topics and landed files are isolated per run under `runs/<number>/`, because
    citation counts and site IDs change between runs and stale versions must not reach a report.
    Class codes are escaped before publishing, since a list cell cannot contain commas, quotes or
    brackets.
    """

    def __init__(
        self, spark: SparkSession, deliveries: Deliveries, workspace: Workspace
    ) -> None:
        self._spark = spark
        self._deliveries = deliveries
        self._workspace = workspace
        runs_dir = f"{workspace.root}/runs"
        run_number = max(
            (int(name) for name in list_child_names(spark, runs_dir) if name.isdigit()),
            default=1,
        )
        self._own = Workspace(f"{runs_dir}/{run_number}")
        if self._is_done(STAGES[-1]):
            self._own = Workspace(f"{runs_dir}/{run_number + 1}")
        self._topics = FileTopicTransport(self._own.topics)

    def run(self, until: str = STAGES[-1]) -> None:
        """Run the pending stages up to and including `until`. Each stage is idempotent."""
        selected_stages = STAGES[: STAGES.index(until) + 1]
        run_concurrently(
            self._spark,
            lambda: self._finish(
                [stage for stage in _INDEX_BRANCH if stage in selected_stages]
            ),
            lambda: self._finish(
                [stage for stage in _SITE_BRANCH if stage in selected_stages]
            ),
        )
        self._finish(selected_stages)

    def _finish(self, stages: Sequence[str]) -> None:
        stage_handlers = {
            "unpack": self._unpack,
            "publish_records": self._publish_records,
            "extract_pages": self._extract_pages,
            "publish_articles": self._publish_articles,
            "land": self._land,
            "report": self._report,
        }
        for stage in stages:
            if not self._is_done(stage):
                logger.info("Stage %s of %s", stage, self._own.root)
                with removing_scratch():
                    stage_handlers[stage]()
                create_marker(self._spark, self._marker(stage))

    def _marker(self, stage: str) -> str:
        return f"{self._own.root}/done/{stage}"

    def _is_done(self, stage: str) -> bool:
        return exists(self._spark, self._marker(stage))

    def _unpack(self) -> None:
        index.unpack_deliveries(self._deliveries.record_archives, self._workspace)

    def _publish_records(self) -> None:
        unpacked = index.open_unpacked_store(self._spark, self._workspace).read()
        files = self._deliveries.record_files
        lookups = self._deliveries.citation_lookups
        checked_files = index.validate_new_deliveries(files, unpacked, self._workspace)
        escaped = checked_files.withColumn("classes", escape_classes(col("classes")))
        index.publish_accepted(escaped, lookups, self._topics)

    def _extract_pages(self) -> None:
        deliveries = self._deliveries
        workspace = self._workspace
        cards, fetches = run_concurrently(
            self._spark,
            lambda: site.harvest_cards(deliveries.search_pages, workspace),
            lambda: site.parse_new_fetches(deliveries.article_pages, workspace),
        )
        candidates = card_candidates(cards, fetches)
        run_concurrently(
            self._spark,
            lambda: site.enrich_cards(cards, fetches, workspace),
            lambda: site.write_papers(
                candidates, deliveries.subject_classes, workspace
            ),
        )

    def _publish_articles(self) -> None:
        papers = self._spark.read.parquet(self._workspace.site_papers)
        escaped = papers.withColumn("class_code", escape_classes(array("class_code")))
        site.publish_papers(escaped, self._topics)

    def _land(self) -> None:
        land_papers(self._topics.subscribe(self._spark), self._own)

    def _report(self) -> None:
        landed = cast_cells(
            PAPERS.read_partitions(self._spark, self._own.landed, BATCH)
        )
        papers = best_versions(
            landed.withColumn("classes", unescape_classes(col("classes")))
        )
        # Each run lands a full snapshot, so a batch with no papers has its previous report removed.
        write_batch_reports(build_impact_report(papers), self._workspace.reports)
