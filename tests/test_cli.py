"""End-to-end tests that run the CLI jobs against files on disk."""

import os
from collections import Counter
from datetime import UTC

import pytest

from pubimpact import cli
from pubimpact.operators.record_tables import build_flat_tables
from pubimpact.plans.updates import open_paper_table
from pubimpact.queries.catalog import get_all_queries
from pubimpact.session import using_settings
from pubimpact.sources import raw_files
from pubimpact.sources.csv_files import BATCH_YEAR, QUARTERLY, read_batch_reports
from pubimpact.streaming.arrivals import get_record_store
from tests import samples
from tests.plain import messages, pages, papers, records
from tests.support import (
    tables_to_dicts,
    assert_rows_equal,
    list_data_files,
    read_text_lines,
)

TABLES = tables_to_dicts(**samples.EDGE_CASE_TABLES)


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """Write the edge-case record files, archives, listing files and papers CSV to disk."""
    root = tmp_path_factory.mktemp("files") / "with space"

    def write_file(path, data):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(data)
        return root / path

    for path, _, modified_at, data in samples.RECORD_FILES:
        os.utime(
            write_file(f"records/{path}", data),
            (0, modified_at.replace(tzinfo=UTC).timestamp()),
        )
    for name, year, data in samples.RECORD_ARCHIVES:
        write_file(f"archives/{year}-{name}", data)
    for path, text in samples.LISTING_FILES:
        write_file(f"listings/{path}", text.encode())
    write_file(
        "papers.csv", "\n".join([samples.PAPER_HEADER, *samples.PAPER_LINES]).encode()
    )
    return root


@pytest.fixture
def run(spark, workspace):
    def run_job(*args):
        args = [*map(str, args), "--workspace", workspace.root]
        return cli.run(spark, cli.parse_arguments(args))

    return run_job


@pytest.fixture
def odd(data_dirs):
    return "--tables", data_dirs["odd"]


def test_record_files_read_from_disk_match_input_table(spark, folders):
    with using_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        actual = raw_files.read_record_files(spark, str(folders / "records")).collect()
    expected = {
        f[0]: f for f in samples.RECORD_FILES if not records.is_junk(f[0], f[3])
    }
    skipped = raw_files.find_skipped_files(
        spark, str(folders / "records"), "record_files"
    ).collect()
    assert_rows_equal(
        [*actual, *[expected[row.file_path] for row in skipped]], expected.values()
    )
    assert [row.reason for row in skipped] == ["hidden_name"]


def test_skipped_files_are_quarantined_and_logged(
    spark, workspace, run, tmp_path, caplog
):
    hidden = ["_2020.zip", "deep/er/.2020.zip", "_old/"]
    valid = ["2020.ZIP", "deep/er/2021.zip"]
    misnamed = ["latest.zip", "deep/2020.txt"]
    junk = [".DS_Store", "deep/__MACOSX/._2021.zip"]
    for name in [*valid, *misnamed, *junk, *hidden[:2], "_old/2019.zip"]:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(samples.make_archive({}))
    run("unpack", "--record-archives", tmp_path / "in")

    assert_rows_equal(
        spark.read.parquet(workspace.unpacked).select("archive_name"), zip(valid)
    )
    quarantined_df = spark.read.parquet(workspace.quarantine("files")).drop("input")
    expected = dict.fromkeys(hidden, "hidden_name") | dict.fromkeys(
        misnamed, "no_batch_year"
    )
    assert_rows_equal(quarantined_df, expected.items())
    assert "5 files or folders" in caplog.text


def test_record_pipeline_stepwise_and_single_job_reports_match(
    spark, workspace, run, folders, odd
):
    archive_args = "--record-archives", folders / "archives"
    file_args = "--record-files", folders / "records"
    run("unpack", *archive_args)
    run("publish-records", *file_args, *odd)
    run("consume", "papers")
    assert run("report") == 0
    assert run("report", "--batch", "2020", "--batch", "1999") == 1
    run("report-records", *archive_args, *file_args, *odd)

    expected = records.records_to_report(TABLES)
    assert_rows_equal(
        read_batch_reports(spark, workspace.record_reports, BATCH_YEAR), expected
    )
    expected_batch_rows = [(str(year), *rest) for year, *rest in expected]
    assert_rows_equal(read_batch_reports(spark, workspace.reports), expected_batch_rows)


def test_writes_decoded_records_normalized_records_and_citation_counts(
    spark, workspace, run, odd
):
    run("decode-records", *odd)
    run("normalize-records", *odd, "--year", 2020, "--year", 2021)
    run("snapshot-citations", *odd)

    texts_df = spark.read.parquet(workspace.record_texts).filter("is_record")
    assert_rows_equal(
        texts_df["file_path", "text"],
        [(f.path, f.text) for f in records.records(TABLES)],
    )
    authors_df = build_flat_tables(spark.read.parquet(workspace.normalized_records))[
        "authors"
    ]
    expected = [
        row for row in records.record_authors(TABLES) if row[0][:4] in ("2020", "2021")
    ]
    assert_rows_equal(authors_df, expected)
    counts_df = spark.read.parquet(workspace.citation_counts)
    assert_rows_equal(counts_df, records.latest_citation_counts(TABLES))


def test_quarantine_summary_prints_counts_by_reason(run, odd, capsys):
    run("publish-records", *odd)
    run("harvest", *odd)
    run("quarantined")
    expected_counts = Counter(
        ("records", row[-1]) for row in records.quarantine_records(TABLES)
    )
    expected_counts += Counter(
        ("cards", row[-1]) for row in pages.rejected_search_cards(TABLES)
    )
    output_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert output_rows == [
        [*key, str(count)] for key, count in sorted(expected_counts.items())
    ]


def test_query_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["query", "--help"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.splitlines())


def test_track_records_stores_file_arrivals(spark, workspace, run, folders):
    run("track-records", "--record-files", folders / "records")
    stored_df = get_record_store(spark, workspace).read().drop("epoch")
    assert_rows_equal(stored_df, records.stream_record_arrivals(TABLES))


def test_site_pipeline_end_to_end(spark, workspace, run, folders, odd):
    run("harvest", *odd)
    run("report-pages", *odd)
    run("publish-listings", "--listing-files", folders / "listings", *odd)
    run("consume", "articles")

    assert len(read_text_lines(workspace.articles)) == len(
        pages.attach_article_details(TABLES)
    )
    assert_rows_equal(
        QUARTERLY.read(spark, workspace.site_report), pages.pages_to_report(TABLES)
    )
    ingested_rows = (
        spark.read.parquet(workspace.article_papers)
        .orderBy("msg_offset", "pos")
        .collect()
    )
    expected = [(row[0], *row[4:9], [row[9]]) for row in pages.convert_listings(TABLES)]
    assert [row[2:] for row in ingested_rows] == expected


def test_paper_table_load_trend_upsert_and_compaction(spark, workspace, run, odd):
    run("load-papers", *odd)
    run("trend-reports")
    trend_df = spark.read.csv(
        workspace.trend("cumulative_yearly"), header=True, inferSchema=True
    )
    assert trend_df.columns == ["Class", "Year", "Total Score", "Cumulative Score"]
    assert_rows_equal(trend_df.fillna(""), papers.papers_to_trends(TABLES))
    run("update-papers", *odd)
    run("compact")
    table = open_paper_table(spark, workspace.papers)
    assert (table.log.runs(), table.read().count()) == (
        [2],
        len(messages.upsert_papers(TABLES)),
    )


def test_scores_csv_and_builds_trend_from_report(workspace, run, folders):
    run(
        "report-corpus",
        "--csv",
        folders / "papers.csv",
        "--weights",
        1,
        0,
        0,
        "--complete-only",
    )
    report_path = workspace.corpus_report
    run(
        "trend",
        "--existing",
        report_path,
        "--new",
        report_path,
        "--quarters",
        "2020.1",
        "2020.2",
    )
    assert read_text_lines(workspace.trend("yearly"))[1:] == [
        "COMP,2020,31.0",
        "MEDI,2020,52.5",
    ]

    merged_lines = read_text_lines(workspace.trend("merged"))
    run(
        "merge-series",
        "--series",
        workspace.trend("cumulative"),
        workspace.trend("filled"),
    )
    assert read_text_lines(workspace.trend("merged")) == merged_lines
    with pytest.raises(ValueError, match="Year.Quarter"):
        run("merge-series", "--series", report_path, report_path)


def test_report_topics_is_idempotent_and_scores_yearly_topics(
    spark, workspace, run, odd
):
    run("report-topics", *odd)
    first_run_lines = read_text_lines(workspace.yearly_csv)
    run("report-topics", *odd)
    assert (
        read_text_lines(workspace.yearly_csv) == first_run_lines
        and first_run_lines[0] == samples.PAPER_HEADER
    )
    report_df = QUARTERLY.read(spark, workspace.corpus_report)
    assert_rows_equal(report_df, messages.year_topics_to_report(TABLES))


def test_backfill_preserves_other_day_partitions(spark, workspace, run, odd):
    run("backfill", *odd, "--day", "2024-05-30")
    earlier_day_files = list_data_files(workspace.report_history)
    run("backfill", *odd)
    assert earlier_day_files and set(earlier_day_files) < set(
        list_data_files(workspace.report_history)
    )
    last_day_df = spark.read.parquet(
        f"{workspace.report_history}/report_day=2024-06-01"
    )
    assert_rows_equal(last_day_df, records.daily_refresh(TABLES))


def test_daily_run_stops_after_until_stage(workspace, run, odd):
    run("daily", *odd, "--until", "unpack")
    assert list_data_files(workspace.unpacked) == list_data_files(workspace.root) != []


def test_query_writes_output_and_cleans_up_checkpoints(spark, tmp_path, odd):
    args = ["query", "paper_scores", *odd, "--output", f"{tmp_path}/out"]
    cli.run(spark, cli.parse_arguments(args))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), papers.paper_scores(TABLES)
    )
    assert list_data_files(spark.conf.get("spark.checkpoint.dir")) == []


def test_job_exits_when_tables_option_is_missing(run):
    with pytest.raises(SystemExit, match="--tables"):
        run("harvest")
