"""Streaming consumers that land the paper topics as files and tables.

Each consumer processes all available messages and then stops. Offsets are checkpointed in the
workspace, so the next call resumes from there without losing or duplicating data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from pubimpact.operators.messages import (
    get_dead_letter_messages,
    dead_letters,
    decode,
    extract_paper_cells,
    parse_papers,
)
from pubimpact.schemas import (
    ARTICLE_BATCH,
    COVERED_YEARS,
    PAPER_FIELDS,
    PAPER_VALUES,
    TOPIC_PREFIX,
)
from pubimpact.sources.csv_files import EPOCH, PAPERS
from pubimpact.streaming.drain import drain_foreach_batch, drain_to_table, write_epoch
from pubimpact.workspace import Workspace

ARTICLE_TOPIC = TOPIC_PREFIX + ARTICLE_BATCH
YEAR_TOPICS = tuple(f"{TOPIC_PREFIX}{year}" for year in COVERED_YEARS)


def land_papers(messages: DataFrame, workspace: Workspace) -> None:
    """Write all papers as CSV partitioned by batch and epoch, and quarantine invalid messages."""

    def write_batch(decoded: DataFrame, epoch: int) -> None:
        decoded.persist()
        try:
            raw_papers = extract_paper_cells(decoded).withColumn("epoch", lit(epoch))
            PAPERS.write_partitions(raw_papers, workspace.landed, ["batch", "epoch"])
            write_epoch(
                get_dead_letter_messages(decoded),
                epoch,
                workspace.quarantine("messages"),
            )
        finally:
            decoded.unpersist()

    drain_foreach_batch(decode(messages), write_batch, workspace.checkpoint("landed"))


def land_article_papers(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse the article topic into typed papers, append them to their table and return it."""
    papers = parse_papers(messages.filter(col("topic") == ARTICLE_TOPIC))
    return drain_to_table(
        papers.select("msg_offset", "pos", "paper_id", *PAPER_VALUES),
        workspace.article_papers,
        workspace.checkpoint("article_papers"),
    )


def land_dead_letters(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Append invalid messages with their raw payloads to the dead-letter table and return its rows."""
    invalid_messages = get_dead_letter_messages(decode(messages))
    checkpoint_path = workspace.checkpoint("dead_letters")
    return dead_letters(
        drain_to_table(invalid_messages, workspace.dead_letters, checkpoint_path)
    )


def gather_topics(
    messages: DataFrame, workspace: Workspace, topics: Sequence[str] = YEAR_TOPICS
) -> DataFrame:
    """Append papers from the given topics, including replays, to a single table and return it."""
    raw_papers = extract_paper_cells(
        decode(messages.filter(col("topic").isin(*topics)))
    )
    return drain_to_table(
        raw_papers.select(*PAPER_FIELDS, "topic", "msg_offset"),
        workspace.yearly_papers,
        workspace.checkpoint("yearly_papers"),
    )


def merge_topics_to_csv(
    messages: DataFrame, workspace: Workspace, topics: Sequence[str] = YEAR_TOPICS
) -> DataFrame:
    """Append papers from the given topics to a single CSV dataset and return its raw rows."""

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        PAPERS.write(batch_df, f"{workspace.yearly_csv}/epoch={epoch}")

    raw_papers = extract_paper_cells(
        decode(messages.filter(col("topic").isin(*topics)))
    )
    drain_foreach_batch(
        raw_papers.select(*PAPER_FIELDS),
        write_batch,
        workspace.checkpoint("yearly_csv"),
    )
    return PAPERS.read_partitions(
        messages.sparkSession, workspace.yearly_csv, EPOCH
    ).drop("epoch")


def summarize_topic_contributions(
    papers: DataFrame, topics: Sequence[str] = YEAR_TOPICS
) -> DataFrame:
    """Return each topic's offset range and its total, distinct and cross-topic paper counts."""
    paper_stats = papers.groupBy("topic", "paper_id").agg(
        count("*").alias("sent"),
        F.min("msg_offset").alias("low"),
        F.max("msg_offset").alias("high"),
    )
    topic_count = count("*").over(Window.partitionBy("paper_id"))
    topic_stats = (
        paper_stats.withColumn("shared", topic_count > 1)
        .groupBy("topic")
        .agg(
            F.sum("sent").alias("paper_count"),
            count("*").alias("distinct_papers"),
            count_if("shared").alias("shared_papers"),
            F.min("low").alias("first_offset"),
            F.max("high").alias("last_offset"),
        )
    )
    expected_topics = papers.sparkSession.tvf.explode(lit(list(topics))).toDF("topic")
    count_cols = ["paper_count", "distinct_papers", "shared_papers"]
    return expected_topics.join(topic_stats, "topic", "left").fillna(
        0, subset=count_cols
    )
