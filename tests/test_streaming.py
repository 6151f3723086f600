"""Check that consumer results are unaffected by out-of-order messages, restarts and crashes."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from pubimpact.operators.messages import dead_letters, decode, extract_paper_cells
from pubimpact.schemas import PAPER_FIELDS, TABLE_SCHEMAS
from pubimpact.session import using_settings
from pubimpact.sources import stores
from pubimpact.sources.csv_files import BATCH, PAPERS
from pubimpact.sources.topics import parse_kafka_records
from pubimpact.streaming import arrivals, landing, tracking, traffic
from pubimpact.streaming.drain import drain_foreach_batch
from tests import samples
from tests.plain import messages, records
from tests.support import (
    Stopped,
    tables_to_dicts,
    assert_rows_equal,
    list_data_files,
    make_input_df,
    stop_at,
)


def land_papers(stream, workspace):
    landing.land_papers(stream, workspace)
    landed_df = PAPERS.read_partitions(stream.sparkSession, workspace.landed, BATCH)
    return landed_df.select("batch", *PAPER_FIELDS)


def gather_topics(stream, workspace):
    return landing.summarize_topic_contributions(
        landing.gather_topics(stream, workspace)
    )


def find_runs(stream, workspace):
    return traffic.sessionize_producer_runs(traffic.count_traffic(stream, workspace))


def dead_letters_with_payload(tables):
    payloads = {
        (m["topic"], m["msg_offset"]): m["payload"] for m in tables["paper_messages"]
    }
    return [(*row, payloads[row[:2]]) for row in messages.stream_dead_letters(tables)]


CONSUMERS = {
    land_papers: messages.land_paper_stream,
    gather_topics: messages.merge_year_topics,
    find_runs: messages.stream_producer_runs,
    landing.land_article_papers: messages.resume_article_stream,
    landing.land_dead_letters: dead_letters_with_payload,
    tracking.pass_new_versions: messages.stream_dedup_papers,
    tracking.track_maxima: messages.stream_running_maxima,
    arrivals.track_records: records.stream_record_arrivals,
}

# These consumers use Spark's built-in file sink, which commits each micro-batch atomically.
ATOMIC_CONSUMERS = {
    gather_topics,
    landing.land_article_papers,
    landing.land_dead_letters,
}


@pytest.mark.parametrize("consumer", CONSUMERS)
def test_consumers_are_exactly_once_across_restarts(
    spark, workspace, tmp_path, monkeypatch, consumer
):
    table = "record_files" if consumer is arrivals.track_records else "paper_messages"
    rows = samples.EDGE_CASE_TABLES[table]
    input_dir = str(tmp_path / "inbox")
    original_foreach_batch = DataStreamWriter.foreachBatch

    def append_input(batch_rows):
        make_input_df(spark, table, batch_rows).coalesce(1).write.parquet(
            input_dir, "append"
        )

    def run_consumer():
        reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxFilesPerTrigger", 1
        )
        return consumer(reader.parquet(input_dir), workspace)

    def fail_before_commit(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise Stopped

        return original_foreach_batch(writer, write_and_fail)

    append_input(rows[1::3])
    run_consumer()
    append_input(rows[0::3])
    append_input(rows[2::3])
    if consumer not in ATOMIC_CONSUMERS:
        expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(DataStreamWriter, "foreachBatch", fail_before_commit)
            run_consumer()
    run_consumer()
    files_before_rerun = list_data_files(workspace.root)
    assert_rows_equal(
        run_consumer(), CONSUMERS[consumer](tables_to_dicts(**{table: rows}))
    )
    assert list_data_files(workspace.root) == files_before_rerun


def make_message_stream(spark, base_dir, rows):
    make_input_df(spark, "paper_messages", rows).write.parquet(f"{base_dir}/inbox")
    return spark.readStream.schema(TABLE_SCHEMAS["paper_messages"]).parquet(
        f"{base_dir}/inbox"
    )


def test_landing_quarantines_invalid_messages_and_skips_empty_topics(
    spark, workspace, tmp_path
):
    landing.land_papers(
        make_message_stream(spark, tmp_path, samples.PAPER_MESSAGES), workspace
    )
    files = list_data_files(workspace.landed)
    assert {file.parents[1].name[6:] for file in files} == {
        "2020",
        "2021",
        "2030",
        "articles",
    }
    assert {file.read_text().splitlines()[0] for file in files} == {
        samples.PAPER_HEADER
    }
    quarantined_df = dead_letters(spark.read.parquet(workspace.quarantine("messages")))
    assert_rows_equal(
        quarantined_df,
        dead_letters_with_payload(tables_to_dicts(**samples.EDGE_CASE_TABLES)),
    )


def test_payload_is_stored_once_for_multiple_dead_letters(spark, workspace, tmp_path):
    message = samples.message(2020, 0, [samples.paper(None)] * 1200)
    stream = make_message_stream(spark, tmp_path, [message])
    landing.land_papers(stream, workspace)
    dead_letters_df = landing.land_dead_letters(stream, workspace)
    stored_dfs = map(
        spark.read.parquet, (workspace.quarantine("messages"), workspace.dead_letters)
    )
    for df in (decode(make_input_df(spark, "paper_messages", [message])), *stored_dfs):
        assert_rows_equal(df.select("payload"), [message[3:]])
    assert dead_letters_df.filter(dead_letters_df.payload == message[3]).count() == 1200


def test_replayed_messages_are_deduplicated_with_frozen_clock(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(F, "current_timestamp", lambda: timestamp_seconds(lit(0)))
    messages_df = make_input_df(spark, "paper_messages", samples.PAPER_MESSAGES)
    for _ in range(2):
        messages_df.write.parquet(f"{tmp_path}/in", "append")
        stream = spark.readStream.schema(TABLE_SCHEMAS["paper_messages"]).parquet(
            f"{tmp_path}/in"
        )
        deduplicated_df = tracking.pass_new_versions(stream, workspace)
    assert_rows_equal(
        deduplicated_df,
        messages.stream_dedup_papers(tables_to_dicts(**samples.EDGE_CASE_TABLES)),
    )


def test_consumer_settings_do_not_leak_into_caller_session(spark, workspace, tmp_path):
    key = "spark.sql.shuffle.partitions"
    observed_values = []
    original_value = spark.conf.get(key)

    def capture_settings(batch_df, _batch_id):
        batch_df.count()
        observed_values.append(
            (batch_df.sparkSession.conf.get(key), spark.conf.get(key))
        )

    stream = make_message_stream(spark, tmp_path, samples.PAPER_MESSAGES)
    drain_foreach_batch(
        stream, capture_settings, workspace.checkpoint("test"), settings={key: "2"}
    )
    assert observed_values == [("2", original_value)]


def test_sessionization_is_exact_across_blocks_and_dst_transition(
    spark, workspace, tmp_path
):
    # The session time zone switches to daylight saving time on 31 March 2024.
    rng = random.Random(4)
    rows = []
    event_seconds = -62 * 86400 + 5000
    for offset in range(900):
        event_seconds += rng.choice([0, 1, 7, 7, 19.999999, 20, 20, 20.000001, 45])
        rows.append(
            samples.message(
                2020 + offset // 600, offset, samples.paper("a"), event_seconds
            )
        )
    expected = messages.stream_producer_runs(tables_to_dicts(paper_messages=rows))
    stream = make_message_stream(spark, tmp_path, rows)
    with using_settings(spark, {"spark.sql.session.timeZone": "Europe/Oslo"}):
        slots_df = traffic.count_traffic(stream, workspace)
        for slots_per_block in (1, 3, 50):
            assert_rows_equal(
                traffic.sessionize_producer_runs(
                    slots_df, slots_per_block=slots_per_block
                ),
                expected,
            )


def test_kafka_records_parse_to_messages_with_distinct_offsets(spark):
    value = json.dumps(samples.paper("é"), ensure_ascii=False).encode()
    kafka_df = spark.createDataFrame(
        [
            ("papers-2020", n // 2, n % 2, samples.make_timestamp(), value)
            for n in range(4)
        ],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    rows = extract_paper_cells(decode(parse_kafka_records(kafka_df))).collect()
    assert {(row.batch, row.paper_id) for row in rows} == {("2020", "é")}
    assert len({row.msg_offset for row in rows}) == 4


@pytest.mark.parametrize(
    "stopped_in", [(stores.KeyedTable, "merge"), (stores, "create_marker")]
)
def test_record_backlog_is_merged_once_and_recovers_from_interrupted_merge(
    spark, workspace, tmp_path, stopped_in
):
    def ingest_batches(*batches):
        for batch_rows in batches:
            make_input_df(spark, "record_files", batch_rows).coalesce(1).write.parquet(
                input_dir, "append"
            )
        reader = spark.readStream.schema(TABLE_SCHEMAS["record_files"])
        return arrivals.track_records(
            reader.load(input_dir, maxFilesPerTrigger=1), workspace
        )

    input_dir = f"{tmp_path}/inbox"
    rows = samples.RECORD_FILES
    ingest_batches(rows[0::4], rows[3::4])
    assert arrivals.get_record_store(spark, workspace).log.runs() == [0]
    with stop_at(*stopped_in):
        ingest_batches(rows[1::4])
    assert_rows_equal(
        ingest_batches(rows[2::4]),
        records.stream_record_arrivals(tables_to_dicts(record_files=rows)),
    )
