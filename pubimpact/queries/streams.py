"""Streaming queries that process all available rows of an input table, plus the daily run.

A message contains one paper or an array of papers, and anything with an id counts as a paper. Each
consumer checkpoints its offsets, and its result is independent of restarts and arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from pubimpact.plans import history, impact
from pubimpact.plans.daily import DailyRun, Deliveries
from pubimpact.schemas import PAPER_FIELDS
from pubimpact.sources.csv_files import BATCH, PAPERS, QUARTERLY, read_batch_reports
from pubimpact.sources.folders import Scratch
from pubimpact.sources.tables import read_table, stream_table
from pubimpact.streaming import arrivals, landing, tracking, traffic
from pubimpact.workspace import Workspace


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "paper_messages")


def land_paper_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all streamed papers, including replays, as CSV partitioned by batch and return the rows.

    Values are written as received, without validation. Anything that is not a paper is quarantined.
    """
    workspace = Workspace.temporary(spark)
    landing.land_papers(_read_message_stream(spark, data_dir), workspace)
    return PAPERS.read_partitions(spark, workspace.landed, BATCH).select(
        "batch", *PAPER_FIELDS
    )


def stream_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the message stream and build each batch's impact report, scoring each paper once.

    Scoring starts only after the stream is drained, because even the last message can raise a
    maximum and change every score in its batch.
    """
    workspace = Workspace.temporary(spark)
    landing.land_papers(_read_message_stream(spark, data_dir), workspace)
    impact.report_batches(spark, workspace.landed, workspace.reports, multiline=True)
    return read_batch_reports(spark, workspace.reports)


def resume_article_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the article topic's papers in two runs, with the later messages arriving between them.

    The second run resumes from the first run's checkpoint, so each paper is landed exactly once.
    """
    workspace = Workspace.temporary(spark)
    messages_df = read_table(spark, data_dir, "paper_messages")
    topic_df = messages_df.filter(col("topic") == landing.ARTICLE_TOPIC)
    in_first_run = col("msg_offset") <= (
        topic_df.agg(avg("msg_offset")).first()[0] or 0
    )
    with Scratch(spark, "topic") as scratch:
        for increment_df in (
            topic_df.filter(in_first_run),
            topic_df.filter(~in_first_run),
        ):
            increment_df.write.parquet(scratch.folder, "append")
            stream_df = spark.readStream.schema(topic_df.schema).parquet(scratch.folder)
            landed_df = landing.land_article_papers(stream_df, workspace)
    return landed_df


def merge_year_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the yearly topics into one table and summarize each topic's contribution.

    `shared_papers` covers ids that also appear in another year's topic and would therefore be
    counted in two reports.
    """
    merged_df = landing.gather_topics(
        _read_message_stream(spark, data_dir), Workspace.temporary(spark)
    )
    return landing.summarize_topic_contributions(merged_df)


def year_topics_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all yearly topics into one CSV and build a single report from the complete papers.

    Papers are deduplicated by id across topics, and all years are normalized by the same maxima.
    """
    workspace = Workspace.temporary(spark)
    merged_df = landing.merge_topics_to_csv(
        _read_message_stream(spark, data_dir), workspace
    )
    impact.report_cells(merged_df, workspace.corpus_report, complete_only=True)
    return QUARTERLY.read(spark, workspace.corpus_report)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message or array element that is not a paper, with the rejection reason.

    The stored dead letters retain their payload. Position 0 means the entire message could not be
    parsed.
    """
    dead_letters_df = landing.land_dead_letters(
        _read_message_stream(spark, data_dir), Workspace.temporary(spark)
    )
    return dead_letters_df.drop("payload")


def stream_dedup_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream to one row per distinct version of each paper.

    Versions are compared by typed value, so the counts "5" and 5 are treated as duplicates.
    """
    return tracking.pass_new_versions(
        _read_message_stream(spark, data_dir), Workspace.temporary(spark)
    )


def stream_running_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's three maxima and the offset at which the last of them was reached.

    Scores computed before that offset are stale.
    """
    return tracking.track_maxima(
        _read_message_stream(spark, data_dir), Workspace.temporary(spark)
    )


def stream_producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each topic's messages, starting a new session after a gap of over 20 seconds.

    A consumer with that idle timeout would treat each session as a separate delivery.
    """
    slot_counts_df = traffic.count_traffic(
        _read_message_stream(spark, data_dir), Workspace.temporary(spark)
    )
    return traffic.sessionize_producer_runs(slot_counts_df)


def stream_record_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all record files and return the latest version of each record.

    The most recently modified version is kept, regardless of arrival order.
    """
    files_df = stream_table(spark, data_dir, "record_files")
    return arrivals.track_records(files_df, Workspace.temporary(spark))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on the raw records and pages and return each batch's report.

    Both branches publish their papers, which are landed as CSV and scored. Each stage is recorded
    on completion, so an interrupted run can safely be restarted.
    """
    workspace = Workspace.temporary(spark)
    DailyRun(spark, Deliveries.from_tables(spark, data_dir), workspace).run()
    return read_batch_reports(spark, workspace.reports)


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each batch's report as the daily run would have written it at the end of each day.

    Each day's counts, pages and maxima use only the data delivered up to and including that day.
    """
    return history.backfill(
        Deliveries.from_tables(spark, data_dir), Workspace.temporary(spark)
    )
