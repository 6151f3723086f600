"""Command-line interface: run `python -m pubimpact <job> ...` or use `spark-submit`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pubimpact.functions.periods import COVERED_QUARTERS, QuarterRange
from pubimpact.functions.scores import Weights
from pubimpact.operators.papers import deduplicate_papers
from pubimpact.plans import history, impact, index, quarantines, site, trends, updates
from pubimpact.plans.daily import STAGES, DailyRun, Deliveries
from pubimpact.queries.catalog import get_all_queries, describe_queries
from pubimpact.schemas import TABLE_SCHEMAS
from pubimpact.session import build_session
from pubimpact.sources import raw_files
from pubimpact.sources.csv_files import BATCH, PAPERS, read_batch_reports
from pubimpact.sources.folders import remove_scratch
from pubimpact.sources.tables import create_empty_df, read_table, stream_table
from pubimpact.sources.topics import FileTopicTransport, KafkaTopicTransport, Topics
from pubimpact.streaming import arrivals, landing, tracking, traffic
from pubimpact.workspace import Workspace

# Readers for the input tables that can also be loaded from a folder of raw files.
_FOLDER_READERS = {
    "paper_rows": partial(PAPERS.read_partitions, by=BATCH, multiline=False),
    "record_files": raw_files.read_record_files,
    "record_archives": raw_files.read_record_archives,
    "listing_files": raw_files.read_listing_files,
}

_CONSUMERS = {
    "papers": landing.land_papers,
    "articles": landing.land_article_papers,
    "years": landing.gather_topics,
    "dead-letters": landing.land_dead_letters,
    "versions": tracking.pass_new_versions,
    "maxima": tracking.track_maxima,
    "traffic": traffic.count_traffic,
}


def _quarter(label: str) -> tuple[int, int]:
    year, quarter = label.split(".")
    return int(year), int(quarter)


_OPTIONS = {
    "--workspace": {"required": True, "help": "root folder of the outputs"},
    "--tables": {"help": "folder with the input tables as <name>.parquet"},
    "--paper-rows": {"help": "folder with batch=<name>/ folders of paper CSV files"},
    "--record-files": {"help": "folder with <year>/ folders of record files"},
    "--record-archives": {
        "help": "folder of ZIP files that have their year in their name"
    },
    "--listing-files": {"help": "folder of JSON listing files"},
    "--kafka": {
        "help": "Kafka bootstrap servers (default: the workspace's topic folder)"
    },
    "--year": {
        "type": int,
        "action": "append",
        "help": "only this batch year; may be repeated",
    },
    "--batch": {
        "action": "append",
        "help": "only this batch; may be repeated (default: all)",
    },
    "--csv": {"nargs": "+", "required": True, "help": "paper CSV files or folders"},
    "--complete-only": {
        "action": "store_true",
        "help": "leave out papers that lack a value",
    },
    "--multiline": {"action": "store_true", "help": "CSV cells may hold line breaks"},
    "--weights": {
        "type": float,
        "nargs": 3,
        "default": (),
        "metavar": ("CITATIONS", "REFERENCES", "AUTHORS"),
        "help": "the weights of the three counts in the score",
    },
    "--existing": {"required": True, "help": "CSV of the sparse quarterly series"},
    "--new": {"required": True, "help": "CSV of the new quarterly series"},
    "--quarters": {
        "type": _quarter,
        "nargs": 2,
        "default": (COVERED_QUARTERS.first, COVERED_QUARTERS.last),
        "metavar": ("FIRST", "LAST"),
        "help": "the range to fill, such as 2018.1 2023.4",
    },
    "--series": {
        "nargs": 2,
        "required": True,
        "help": "two stored Year.Quarter CSV files",
    },
    "--day": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "only this day, such as 2024-06-03; may be repeated",
    },
    "--until": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "stop after this stage",
    },
    "--output": {
        "help": "write the result here as Parquet (default: print its first rows)"
    },
    "consumer": {"choices": _CONSUMERS},
    "name": {
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
}


@dataclass(frozen=True)
class Call:
    """The Spark session, parsed arguments and inputs of a single job run."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def workspace(self) -> Workspace:
        return Workspace(self.args.workspace)

    @property
    def topics(self) -> Topics:
        servers = self.args.kafka
        return (
            KafkaTopicTransport(servers)
            if servers
            else FileTopicTransport(self.workspace.topics)
        )

    @property
    def tables(self) -> str:
        if not self.args.tables:
            raise SystemExit(
                "An input of this job has no folder of its own, so give --tables."
            )
        return self.args.tables

    @property
    def weights(self) -> Weights:
        return Weights(*self.args.weights)

    @property
    def deliveries(self) -> Deliveries:
        return Deliveries(*[self.table(field.name) for field in fields(Deliveries)])

    @property
    def messages(self) -> DataFrame:
        """The message stream, read from `paper_messages` if --tables is set, else the topics."""
        if self.args.tables:
            return stream_table(self.spark, self.tables, "paper_messages")
        return self.topics.subscribe(self.spark)

    def table(self, name: str) -> DataFrame:
        """Read an input from its raw file folder if one is set, otherwise from --tables."""
        if folder := self.folder(name):
            return _FOLDER_READERS[name](self.spark, folder)
        return read_table(self.spark, self.tables, name)

    def folder(self, name: str) -> str | None:
        """Return an input's raw file folder, if set, and quarantine its unreadable files."""
        folder = getattr(self.args, name, None)
        if folder and name != "paper_rows":
            quarantines.quarantine_unreadable_files(
                self.spark, folder, name, self.workspace
            )
        return folder


Job = Callable[[Call], int | None]
_JOBS: dict[Job, Sequence[str]] = {}


def _register_job(*options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[job] = options
        return job

    return register


@_register_job(
    "--workspace", "--tables", "--record-archives", "--record-files", "--until"
)
def daily(call: Call) -> None:
    """Run or resume the daily refresh, from raw records and pages to batch reports."""
    DailyRun(call.spark, call.deliveries, call.workspace).run(call.args.until)


@_register_job(
    "--workspace", "--tables", "--record-archives", "--record-files", "--day"
)
def backfill(call: Call) -> None:
    """Rebuild the reports of past days from the data delivered as of each day."""
    history.backfill(call.deliveries, call.workspace, call.args.day)


@_register_job("--workspace", "--paper-rows", "--batch", "--weights", "--multiline")
def report(call: Call) -> int:
    """Score landed batches and replace their reports; exits with 1 if a batch is missing."""
    missing_batches = impact.report_batches(
        call.spark,
        call.args.paper_rows or call.workspace.landed,
        call.workspace.reports,
        call.args.batch,
        call.weights,
        multiline=call.args.multiline or not call.args.paper_rows,
    )
    return 1 if missing_batches else 0


@_register_job("--workspace", "--csv", "--complete-only", "--weights", "--multiline")
def report_corpus(call: Call) -> None:
    """Score any paper CSV files as one corpus and replace its report."""
    args = call.args
    path = call.workspace.corpus_report
    impact.report_corpus(
        call.spark, args.csv, path, args.complete_only, call.weights, args.multiline
    )


@_register_job("--workspace", "--existing", "--new", "--quarters", "--multiline")
def trend(call: Call) -> None:
    """Gap-fill one quarterly series, merge another into it, and roll both up to years."""
    args = call.args
    quarter_range = QuarterRange(*call.args.quarters)
    trends.run_trends(
        call.spark,
        args.existing,
        args.new,
        call.workspace,
        quarter_range,
        args.multiline,
    )


@_register_job("--workspace", "--series", "--multiline")
def merge_series(call: Call) -> None:
    """Merge two stored cumulative series and roll the result up to years."""
    trends.merge_series_files(
        call.spark, *call.args.series, call.workspace, call.args.multiline
    )


@_register_job("--workspace", "--quarters")
def trend_reports(call: Call) -> None:
    """Compute yearly and cumulative impact per class from the workspace's batch reports."""
    reports_df = read_batch_reports(call.spark, call.workspace.reports)
    trends.build_trends_from_reports(
        reports_df, call.workspace, QuarterRange(*call.args.quarters)
    )


@_register_job("--workspace", "--tables", "--record-archives")
def unpack(call: Call) -> None:
    """Unpack the archives that have not been unpacked yet."""
    index.unpack_deliveries(call.table("record_archives"), call.workspace)


@_register_job("--workspace", "--tables", "--record-files", "--year", "--kafka")
def publish_records(call: Call) -> None:
    """Publish a paper for every valid record, standalone or unpacked, to its year's topic."""
    files_df = call.table("record_files")
    lookups_df = call.table("citation_lookups")
    unpacked_df = index.open_unpacked_store(call.spark, call.workspace).read()
    index.publish_records(
        files_df, lookups_df, call.topics, call.workspace, call.args.year, unpacked_df
    )


@_register_job(
    "--workspace", "--tables", "--record-archives", "--record-files", "--year"
)
def report_records(call: Call) -> None:
    """Build one report per batch year directly from archives and record files."""
    inputs = map(call.table, ("record_archives", "record_files", "citation_lookups"))
    index.report_records(*inputs, call.workspace, call.args.year)


@_register_job("--workspace", "--tables", "--record-files", "--year")
def decode_records(call: Call) -> None:
    """Decode record files of any encoding into one table of Unicode texts."""
    index.write_texts(call.table("record_files"), call.workspace, call.args.year)


@_register_job("--workspace", "--tables", "--record-files", "--year")
def normalize_records(call: Call) -> None:
    """Parse the records into one nested, fully typed table with all of their sections."""
    empty_pages_df = create_empty_df(call.spark, TABLE_SCHEMAS["citedby_pages"])
    pages_df = call.table("citedby_pages") if call.args.tables else empty_pages_df
    index.write_normalized(
        call.table("record_files"), pages_df, call.workspace, call.args.year
    )


@_register_job("--workspace", "--tables")
def snapshot_citations(call: Call) -> None:
    """Overwrite the citation snapshot with the latest known count for each DOI."""
    index.snapshot_citations(call.table("citation_lookups"), call.workspace)


@_register_job("--workspace", "--tables")
def harvest(call: Call) -> None:
    """Save the result cards from search pages, then enrich them with article details."""
    cards_df = site.harvest_cards(call.table("search_pages"), call.workspace)
    fetches_df = site.parse_new_fetches(call.table("article_pages"), call.workspace)
    site.enrich_cards(cards_df, fetches_df, call.workspace)


@_register_job("--workspace", "--tables")
def report_pages(call: Call) -> None:
    """Build the site report directly from search and article pages."""
    inputs = map(call.table, ("search_pages", "article_pages", "subject_classes"))
    site.write_site_report(
        site.write_papers_from_pages(*inputs, call.workspace), call.workspace
    )


@_register_job("--workspace", "--tables", "--listing-files", "--paper-rows", "--kafka")
def publish_listings(call: Call) -> None:
    """Convert the listing files of earlier crawls to papers and publish them."""
    inputs = map(call.table, ("listing_files", "subject_classes", "paper_rows"))
    site.publish_papers(site.convert_listings(*inputs, call.workspace), call.topics)


@_register_job("consumer", "--workspace", "--tables", "--kafka")
def consume(call: Call) -> None:
    """Drain the topics, or the table paper_messages if --tables is given, with one consumer."""
    _CONSUMERS[call.args.consumer](call.messages, call.workspace)


@_register_job("--workspace", "--tables", "--kafka")
def report_topics(call: Call) -> None:
    """Merge the yearly topics into one CSV and score its complete papers as one corpus."""
    merged_df = landing.merge_topics_to_csv(call.messages, call.workspace)
    impact.report_cells(merged_df, call.workspace.corpus_report, complete_only=True)


@_register_job("--workspace", "--tables", "--record-files")
def track_records(call: Call) -> None:
    """Merge newly arrived record files into the table of current records."""
    if folder := call.folder("record_files"):
        files_df = raw_files.stream_record_files(call.spark, folder)
    else:
        files_df = stream_table(call.spark, call.tables, "record_files")
    arrivals.track_records(files_df, call.workspace)


@_register_job("--workspace", "--tables", "--paper-rows")
def load_papers(call: Call) -> None:
    """Load the landed rows into the table of current papers, and write all of its reports."""
    table = updates.open_paper_table(call.spark, call.workspace.papers)
    table.load(deduplicate_papers(call.table("paper_rows")))
    updates.write_reports(table.read(), call.workspace.reports)


@_register_job("--workspace", "--tables")
def update_papers(call: Call) -> None:
    """Upsert paper messages into the table of current papers and refresh affected reports."""
    table = updates.open_paper_table(call.spark, call.workspace.papers)
    updates.merge_messages(table, call.table("paper_messages"), call.workspace.reports)


@_register_job("--workspace")
def compact(call: Call) -> None:
    """Compact the tables of current papers and current records."""
    updates.open_paper_table(call.spark, call.workspace.papers).compact()
    arrivals.get_record_store(call.spark, call.workspace).compact()


@_register_job("--workspace")
def quarantined(call: Call) -> None:
    """Print counts of quarantined input by kind and reason."""
    for row in (
        quarantines.summarize(call.spark, call.workspace)
        .sort("kind", "reason")
        .collect()
    ):
        print(*row, sep="\t")


@_register_job("name", "--tables", "--output")
def query(call: Call) -> None:
    """Run one of the predefined queries over a folder of tables."""
    result_df = get_all_queries()[call.args.name](call.spark, call.tables)
    if call.args.output:
        result_df.write.parquet(call.args.output)
    else:
        result_df.show()


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line into the selected `job` and its options."""
    parser = argparse.ArgumentParser(
        "pubimpact", description="Research impact analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            epilog=describe_queries() if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a job in the given session, remove its scratch data, and return the exit status."""
    try:
        return args.job(Call(spark, args)) or 0
    finally:
        remove_scratch(spark)


def main(argv: Sequence[str] | None = None) -> int:
    """Create a Spark session, run the requested job, and return the exit status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pubimpact").setLevel(logging.INFO)
    with build_session(f"pubimpact {args.job.__name__}") as spark:
        return run(spark, args)
