"""Directory layout for job outputs under a single root path."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pubimpact.sources.folders import Scratch


class Workspace:
    """Output paths under `root`, which can be on any file system accessible to Spark."""

    def __init__(self, root: str) -> None:
        self.root = root = root.rstrip("/")

        self.unpacked = f"{root}/index/unpacked"
        self.record_texts = f"{root}/index/texts"
        self.checked_records = f"{root}/index/checked"
        self.normalized_records = f"{root}/index/normalized"
        self.citation_counts = f"{root}/index/citation_counts"
        self.record_arrivals = f"{root}/index/arrivals"
        self.current_records = f"{root}/index/current_records"
        self.record_papers = f"{root}/index/papers"
        self.record_reports = f"{root}/index/reports"

        self.cards = f"{root}/site/cards"
        self.parsed_fetches = f"{root}/site/fetches"
        self.articles = f"{root}/site/articles"
        self.listing_papers = f"{root}/site/listing_papers"
        self.site_papers = f"{root}/site/papers"
        self.site_report = f"{root}/site/report"

        self.topics = f"{root}/stream/topics"
        self.landed = f"{root}/stream/landed"
        self.article_papers = f"{root}/stream/article_papers"
        self.yearly_papers = f"{root}/stream/yearly_papers"
        self.yearly_csv = f"{root}/stream/yearly_csv"
        self.paper_versions = f"{root}/stream/paper_versions"
        self.dead_letters = f"{root}/stream/dead_letters"
        self.maxima = f"{root}/stream/maxima"
        self.traffic = f"{root}/stream/traffic"

        self.typed_papers = f"{root}/papers/typed"
        self.papers = f"{root}/papers/current"
        self.reports = f"{root}/reports/batches"
        self.corpus_report = f"{root}/reports/corpus"
        self.report_history = f"{root}/reports/history"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the shared scratch directory."""
        return cls(Scratch(spark, "workspace").folder)

    def trend(self, name: str) -> str:
        """Return the path of a time series or yearly table written by the trend jobs."""
        return f"{self.root}/trends/{name}"

    def quarantine(self, kind: str) -> str:
        """Return the quarantine path for rejected input of the given kind."""
        return f"{self.root}/quarantine/{kind}"

    def checkpoint(self, consumer: str) -> str:
        """Return the checkpoint location for a streaming consumer's offsets and state."""
        return f"{self.root}/checkpoints/{consumer}"
