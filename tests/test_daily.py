"""Test that the daily run recovers from a crash at any stage and picks up input changes."""

from dataclasses import fields
from pathlib import Path

from pubimpact.plans import daily
from pubimpact.sources.csv_files import read_batch_reports
from tests import samples
from tests.plain import records
from tests.support import (
    tables_to_dicts,
    assert_rows_equal,
    list_data_files,
    make_input_df,
    stop_at,
    read_text_lines,
)


def start(spark, tables, workspace):
    input_dfs = [
        make_input_df(spark, field.name, tables[field.name])
        for field in fields(daily.Deliveries)
    ]
    return daily.DailyRun(spark, daily.Deliveries(*input_dfs), workspace)


def assert_reports(spark, tables, workspace):
    expected = records.daily_refresh(tables_to_dicts(**tables))
    assert_rows_equal(read_batch_reports(spark, workspace.reports), expected)


def test_each_stage_can_be_retried_after_crash_before_completion_marker(
    spark, workspace
):
    for stage in daily.STAGES:
        with stop_at(daily, "create_marker"):
            start(spark, samples.EDGE_CASE_TABLES, workspace).run(until=stage)
        start(spark, samples.EDGE_CASE_TABLES, workspace).run(until=stage)
    assert [run_dir.name for run_dir in Path(workspace.root, "runs").iterdir()] == ["1"]
    assert_reports(spark, samples.EDGE_CASE_TABLES, workspace)


def test_incremental_runs_skip_completed_work_and_drop_stale_versions(spark, workspace):
    def list_extracted_files():
        output_dirs = (
            workspace.unpacked,
            workspace.checked_records,
            workspace.cards,
            workspace.articles,
        )
        return [list_data_files(folder) for folder in output_dirs]

    # On the first day, one citation count is higher than its final value, and the article page
    # linked from the first search cards is missing.
    first_day_tables = samples.EDGE_CASE_TABLES | {
        "citation_lookups": samples.CITATION_LOOKUPS[:1],
        "article_pages": samples.ARTICLE_PAGES[5:],
    }
    start(spark, first_day_tables, workspace).run()
    assert_reports(spark, first_day_tables, workspace)

    start(spark, samples.EDGE_CASE_TABLES, workspace).run()
    assert_reports(spark, samples.EDGE_CASE_TABLES, workspace)

    files_before = list_extracted_files()
    start(spark, samples.EDGE_CASE_TABLES, workspace).run()
    assert list_extracted_files() == files_before
    assert_reports(spark, samples.EDGE_CASE_TABLES, workspace)


def test_removes_rows_when_batch_or_subject_year_has_no_valid_input(spark, workspace):
    start(spark, samples.EDGE_CASE_TABLES, workspace).run()
    checkpoint_files = list_data_files(spark.conf.get("spark.checkpoint.dir"))

    def make_redelivered_tables(corrupt_years, empty_subjects):
        # Synthetic redelivery: the record files are malformed JSON and the search pages have no cards.
        record_files = [
            (
                samples.make_record_file(file[0], "{", seconds=99)
                if file[1] in corrupt_years
                else file
            )
            for file in samples.RECORD_FILES
        ]
        search_pages = [
            (
                (*page[:4], samples.make_timestamp(99), "<p>")
                if page[1] in empty_subjects
                else page
            )
            for page in samples.SEARCH_PAGES
        ]
        return samples.EDGE_CASE_TABLES | {
            "record_files": record_files,
            "search_pages": search_pages,
        }

    tables = make_redelivered_tables([2021], ["Cancer", "cancer", ""])
    start(spark, tables, workspace).run()
    assert_reports(spark, tables, workspace)
    output_dirs = workspace.cards, workspace.articles, workspace.quarantine("cards")
    assert [len(read_text_lines(folder)) for folder in output_dirs] == [1, 1, 0]
    assert list_data_files(spark.conf.get("spark.checkpoint.dir")) == checkpoint_files


def test_class_codes_round_trip_and_run_without_papers_clears_reports(spark, workspace):
    codes = ["BIOC, GENE", "WOMEN'S", ' ["x"] ', "100%+é", "", "a\nb"]
    tables = samples.EDGE_CASE_TABLES | {
        "record_archives": [],
        "record_files": [
            samples.make_record_file("2020/x/1", samples.record(codes=codes))
        ],
        "subject_classes": [("cancer", codes[0], True), ("Cancer", "", True)],
    }
    start(spark, tables, workspace).run()
    assert_reports(spark, tables, workspace)
    reports_df = read_batch_reports(spark, workspace.reports)
    assert_rows_equal(
        reports_df.filter("batch = '2020'").select("class_code"), zip(codes)
    )

    start(spark, tables | {"record_files": [], "search_pages": []}, workspace).run()
    assert read_batch_reports(spark, workspace.reports).isEmpty()
