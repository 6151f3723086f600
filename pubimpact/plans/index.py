"""Index branch jobs that turn delivered archives and record files into messages and reports.

When `years` is given, a job processes only those batch years and leaves the output of other years
untouched; otherwise it processes all years at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pubimpact.operators import archives, record_tables, records
from pubimpact.operators.citations import get_latest_counts
from pubimpact.operators.messages import build_record_messages
from pubimpact.operators.papers import best_versions
from pubimpact.operators.scoring import build_impact_report
from pubimpact.plans.progress import parse_incrementally
from pubimpact.session import run_concurrently
from pubimpact.sources.csv_files import BATCH_YEAR, write_batch_reports
from pubimpact.sources.folders import Scratch, removing_scratch
from pubimpact.sources.stores import AppendOnlyTable
from pubimpact.sources.tables import read_table_or_empty, replace_partitions
from pubimpact.sources.topics import Topics
from pubimpact.workspace import Workspace

Years = Sequence[int] | None

# Up to this many new archives are selected with a name filter, so the scan can skip the rest.
MAX_NAMED_ARCHIVES = 1_000


def _filter_years(df: DataFrame, years: Years) -> DataFrame:
    return df if years is None else df.filter(col("batch_year").isin(*years))


def _overwrite_year_partitions(
    df: DataFrame, table_path: str, years: Years
) -> DataFrame:
    """Overwrite the table's partitions for `years` with the rows of `df` and read them back."""
    replace_partitions(_filter_years(df, years), table_path, "batch_year", years)
    return _filter_years(read_table_or_empty(df, table_path), years)


def open_unpacked_store(spark: SparkSession, workspace: Workspace) -> AppendOnlyTable:
    """Open the table of all archive members extracted so far by `operators.archives.unpack`."""
    return AppendOnlyTable(
        spark, workspace.unpacked, archives.UNPACKED_SCHEMA, ["batch_year"]
    )


def unpack_deliveries(
    deliveries: DataFrame,
    workspace: Workspace,
    max_named_archives: int = MAX_NAMED_ARCHIVES,
) -> DataFrame:
    """Unpack new archives into the store and return its full contents."""
    store = open_unpacked_store(deliveries.sparkSession, workspace)
    if store.runs():
        processed_archives = archives.list_opened_archives(store.read()).select(
            "archive_name"
        )
        new_archives = deliveries.join(processed_archives, "archive_name", "left_anti")
        new_names = [
            row[0]
            for row in new_archives.select("archive_name").take(max_named_archives + 1)
        ]
        if not new_names:
            return store.read()
        use_name_filter = len(new_names) <= max_named_archives
        deliveries = (
            deliveries.filter(col("archive_name").isin(new_names))
            if use_name_filter
            else new_archives
        )
    store.append(archives.unpack(deliveries))
    return store.read()


def write_texts(
    files: DataFrame, workspace: Workspace, years: Years = None
) -> DataFrame:
    """Decode the files into a Unicode text table partitioned by batch year and return it."""
    return _overwrite_year_partitions(
        records.describe_files(files), workspace.record_texts, years
    )


def write_normalized(
    files: DataFrame,
    citedby_pages: DataFrame,
    workspace: Workspace,
    years: Years = None,
) -> DataFrame:
    """Parse the records once into a nested table partitioned by batch year and return it.

    Parquet stores each section in separate columns, so column pruning lets
    `record_tables.build_flat_tables` read authors or references without scanning whole records.
    """
    nested = record_tables.normalize(records.parse_all_records(files), citedby_pages)
    return _overwrite_year_partitions(nested, workspace.normalized_records, years)


def snapshot_citations(lookups: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the citation table with the latest count for each DOI and return it."""
    counts = get_latest_counts(lookups)
    counts.write.parquet(workspace.citation_counts, "overwrite")
    return lookups.sparkSession.read.schema(counts.schema).parquet(
        workspace.citation_counts
    )


def validate_deliveries(
    files: DataFrame, unpacked: DataFrame | None = None
) -> DataFrame:
    """Validate standalone files and archive members, with one rejected row per unreadable archive."""
    if unpacked is None:
        return records.check_files(files)
    members = archives.member_files(unpacked)
    validated = records.check_files(files.select(members.columns).unionByName(members))
    return validated.unionByName(
        archives.unreadable_archives(unpacked), allowMissingColumns=True
    )


def quarantine(
    validated: DataFrame, workspace: Workspace, years: Years = None
) -> DataFrame:
    """Quarantine the rejected files with their bytes and rejection reason, and return them."""
    return _overwrite_year_partitions(
        records.get_rejected_files(validated), workspace.quarantine("records"), years
    )


def validate_new_deliveries(
    files: DataFrame, unpacked: DataFrame, workspace: Workspace
) -> DataFrame:
    """Run `validate_deliveries` incrementally, parsing only new files and archives.

    Parsing is by far the most expensive step of the branch. A file counts as new if its path or
    timestamp is new. Each call appends its rejected files to the deliveries quarantine.
    """
    unpacked_in = col("run").alias("unpacked_in")
    all_files = files
    for extract in (archives.member_files, archives.unreadable_archives):
        all_files = all_files.unionByName(
            extract(unpacked, unpacked_in), allowMissingColumns=True
        )

    def validate(df: DataFrame) -> DataFrame:
        is_readable = col("reason").isNull()
        validated = records.check_files(df.filter(is_readable).drop("reason"))
        return validated.unionByName(df.filter(~is_readable), allowMissingColumns=True)

    def quarantine_rejects(validated: DataFrame, run_id: int) -> None:
        path = f"{workspace.quarantine('deliveries')}/run={run_id}"
        records.get_rejected_files(validated).write.parquet(path, "overwrite")

    watermark_cols = ["modified_at", "unpacked_in"]
    key_cols = ["file_path", "batch_year", *watermark_cols]
    return parse_incrementally(
        all_files,
        validate,
        workspace.checked_records,
        key_cols,
        watermark_cols,
        quarantine_rejects,
    )


def publish_accepted(validated: DataFrame, lookups: DataFrame, topics: Topics) -> None:
    """Publish a paper message with the latest citation count for each accepted file."""
    topics.publish(
        build_record_messages(
            records.get_accepted_records(validated, get_latest_counts(lookups))
        )
    )


def publish_records(
    files: DataFrame,
    lookups: DataFrame,
    topics: Topics,
    workspace: Workspace,
    years: Years = None,
    unpacked: DataFrame | None = None,
) -> None:
    """Publish each accepted record as a paper to its year's topic and quarantine the rest."""
    spark = files.sparkSession
    with Scratch(spark, "records") as scratch:
        validated = scratch.table(
            _filter_years(validate_deliveries(files, unpacked), years)
        )
        run_concurrently(
            spark,
            lambda: publish_accepted(validated, lookups, topics),
            lambda: quarantine(validated, workspace, years),
        )


@removing_scratch()
def report_records(
    deliveries: DataFrame,
    files: DataFrame,
    lookups: DataFrame,
    workspace: Workspace,
    years: Years = None,
) -> None:
    """Unpack and validate deliveries, write the papers, and overwrite each batch year's report."""
    spark = files.sparkSession
    unpacked = unpack_deliveries(_filter_years(deliveries, years), workspace)
    with Scratch(spark, "records") as scratch:
        validated = scratch.table(
            _filter_years(validate_deliveries(files, unpacked), years)
        )
        accepted = records.record_papers(validated, get_latest_counts(lookups))
        papers, _ = run_concurrently(
            spark,
            lambda: _overwrite_year_partitions(
                accepted, workspace.record_papers, years
            ),
            lambda: quarantine(validated, workspace, years),
        )
    reports = build_impact_report(best_versions(papers, ["batch_year"]), ["batch_year"])
    write_batch_reports(reports, workspace.record_reports, years, BATCH_YEAR)
