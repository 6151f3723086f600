"""Batch job tests: output files, incremental processing and recovery from interrupted runs."""

import json
import logging
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from pubimpact.functions.periods import QuarterRange
from pubimpact.functions.scores import Weights
from pubimpact.operators import archives, articles
from pubimpact.operators.papers import deduplicate_papers
from pubimpact.operators.records import check_files
from pubimpact.plans import impact, index, site, trends, updates
from pubimpact.queries.catalog import get_all_queries
from pubimpact.sources import stores
from pubimpact.sources import topics as transports
from pubimpact.sources.csv_files import BATCH_YEAR, QUARTERLY, read_batch_reports
from pubimpact.sources.topics import FileTopicTransport
from tests import samples
from tests.plain import messages, pages, papers, records
from tests.support import (
    tables_to_dicts,
    assert_rows_equal,
    list_data_files,
    make_input_df,
    stop_at,
    read_text_lines,
    write_tables,
)

REPORT_HEADER = "Class,Year,Quarter,Total Score,Paper Count"


def write_landing_csv(landing_dir, batch, lines, newline="\n"):
    partition_dir = Path(landing_dir, f"batch={batch}")
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / "papers.csv").write_bytes(
        newline.join([samples.PAPER_HEADER, *lines, ""]).encode()
    )


@pytest.mark.parametrize(
    ("newline", "multiline"), [("\n", True), ("\r\n", True), ("\r\n", False)]
)
def test_batch_report_is_single_file_with_expected_scores(
    spark, workspace, newline, multiline
):
    write_landing_csv(workspace.landed, "2020", samples.PAPER_LINES, newline)
    impact.report_batches(
        spark, workspace.landed, workspace.reports, multiline=multiline
    )
    assert len(list_data_files(workspace.reports)) == 1
    assert read_text_lines(f"{workspace.reports}/batch=2020") == [
        REPORT_HEADER,
        "COMP,,,1.4,1",
        "COMP,2020,1,7.0,1",
        "COMP,2020,3,0.7,1",
        "MEDI,2020,1,12.25,3",
        "PHYS,2020,4,,1",
    ]


def test_complete_only_report_drops_papers_with_missing_values(spark, workspace):
    write_landing_csv(workspace.landed, "2020", samples.PAPER_LINES[:3])
    write_landing_csv(workspace.landed, "2021", samples.PAPER_LINES[1:], "\r\n")
    impact.report_corpus(
        spark, workspace.landed, workspace.corpus_report, complete_only=True
    )
    expected = [
        REPORT_HEADER,
        "COMP,2020,1,7.0,1",
        "COMP,2020,3,0.7,1",
        "MEDI,2020,1,12.25,2",
    ]
    assert read_text_lines(workspace.corpus_report) == expected


def test_report_applies_custom_weights_and_rounds_half_up(spark, workspace):
    write_landing_csv(workspace.landed, "x", ["a,1/1/2020,0.00015,1,1,1,A"])
    weights = Weights(citations=0.1, references=0, authors=0)
    impact.report_corpus(
        spark, workspace.landed, workspace.corpus_report, weights=weights
    )
    assert_rows_equal(
        QUARTERLY.read(spark, workspace.corpus_report), [("A", 2020, 1, 0.0002, 1)]
    )


def test_missing_batch_is_logged_and_other_reports_are_preserved(
    spark, workspace, caplog
):
    write_landing_csv(workspace.landed, "2020", samples.PAPER_LINES)
    write_landing_csv(workspace.landed, "2021", samples.PAPER_LINES)
    impact.report_batches(spark, workspace.landed, workspace.reports)
    files_before = list_data_files(f"{workspace.reports}/batch=2021")

    write_landing_csv(workspace.landed, "2020", ["z,1/1/2020,1,1,1,1,"])
    with caplog.at_level(logging.WARNING):
        requested_batches = ["2020", "1999"]
        missing_batches = impact.report_batches(
            spark, workspace.landed, workspace.reports, requested_batches
        )
    assert missing_batches == ["1999"] and "1999" in caplog.text
    assert not Path(workspace.reports, "batch=1999").exists()
    assert read_text_lines(f"{workspace.reports}/batch=2020") == [REPORT_HEADER]
    assert list_data_files(f"{workspace.reports}/batch=2021") == files_before


def test_missing_corpus_file_raises(spark, workspace):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        impact.report_corpus(
            spark, f"{workspace.root}/none.csv", workspace.corpus_report
        )


def test_trend_job_writes_sorted_output_for_each_step(spark, workspace, tmp_path):
    (tmp_path / "old.csv").write_text(
        f"{REPORT_HEADER}\nA,2020,4,3.0,1\nA,2020,2,2.0,1\n"
    )
    (tmp_path / "new.csv").write_text(
        f"{REPORT_HEADER}\nA,2020,3,1.0,4\nA,2020,1,5.0,2\n"
    )
    quarter_range = QuarterRange((2020, 1), (2020, 4))
    for _ in range(2):
        trends.run_trends(
            spark,
            f"{tmp_path}/old.csv",
            f"{tmp_path}/new.csv",
            workspace,
            quarter_range,
        )

    header = "Class,Year.Quarter,Total Score,Paper Count,Cumulative_Total_Score"
    expected_filled = [
        "A,2020.1,,,",
        "A,2020.2,2.0,1,2.0",
        "A,2020.3,2.0,,4.0",
        "A,2020.4,3.0,1,7.0",
    ]
    expected_merged = [
        "A,2020.1,5.0,2,5.0",
        "A,2020.2,2.0,1,2.0",
        "A,2020.3,3.0,4,10.0",
        "A,2020.4,3.0,1,7.0",
    ]
    assert read_text_lines(workspace.trend("filled")) == [header, *expected_filled]
    assert read_text_lines(workspace.trend("merged")) == [header, *expected_merged]
    assert read_text_lines(workspace.trend("cumulative")) == [
        "Class,Total Score,Paper Count,Year.Quarter,Year_Quarter_Sortable,Cumulative_Total_Score",
        "A,5.0,2,2020.1,20201,5.0",
        "A,1.0,4,2020.3,20203,6.0",
    ]
    assert read_text_lines(workspace.trend("yearly")) == [
        "Class,Year,Total Score",
        "A,2020,13.0",
    ]


@pytest.fixture
def paper_table(spark, workspace):
    table = updates.open_paper_table(spark, workspace.papers)
    table.load(
        deduplicate_papers(make_input_df(spark, "paper_rows", samples.PAPER_ROWS))
    )
    updates.write_reports(table.read(), workspace.reports)
    return table


def assert_merged(spark, table, workspace):
    tables = tables_to_dicts(
        paper_rows=samples.PAPER_ROWS, paper_messages=samples.PAPER_MESSAGES
    )
    expected_papers = [
        papers.Paper(*row[:-1]) for row in messages.upsert_papers(tables)
    ]
    assert_rows_equal(
        table.read(), [(*paper[1:], paper.batch) for paper in expected_papers]
    )
    assert_rows_equal(
        read_batch_reports(spark, workspace.reports), papers.report(expected_papers)
    )


def test_merge_writes_only_changed_rows_and_is_idempotent(
    spark, workspace, paper_table
):
    base_files = list_data_files(workspace.papers)
    report_files = list_data_files(f"{workspace.reports}/batch=2022")
    messages_df = make_input_df(spark, "paper_messages", samples.PAPER_MESSAGES)
    changes_df = updates.merge_messages(paper_table, messages_df, workspace.reports)
    written_files = list_data_files(workspace.root)
    assert (
        base_files
        and report_files
        and {*base_files, *report_files} < set(written_files)
    )
    added_files = set(list_data_files(workspace.papers)) - set(base_files)
    assert spark.read.parquet(*map(str, added_files)).count() == changes_df.count()

    assert updates.merge_messages(paper_table, messages_df, workspace.reports).isEmpty()
    assert list_data_files(workspace.root) == written_files
    assert_merged(spark, paper_table, workspace)


def test_interrupted_merge_and_compaction_lose_no_data(spark, workspace, paper_table):
    def merge(rows):
        updates.merge_messages(
            paper_table, make_input_df(spark, "paper_messages", rows), workspace.reports
        )

    merge(samples.PAPER_MESSAGES[:1])
    rows_before = paper_table.read().collect()
    with stop_at(stores, "create_marker"):
        merge(samples.PAPER_MESSAGES)
    assert_rows_equal(paper_table.read(), rows_before)
    merge(samples.PAPER_MESSAGES)
    with stop_at(stores, "create_marker"):
        paper_table.compact()
    assert_merged(spark, paper_table, workspace)
    paper_table.compact()
    assert paper_table.log.runs() == [3]
    assert_merged(spark, paper_table, workspace)


def test_reloading_batch_preserves_other_batches(paper_table):
    other_batch_rows = paper_table.read().filter("batch != '2022'").collect()
    reload_df = paper_table.read().filter("paper_id = 't0'")
    paper_table.load(reload_df)
    assert_rows_equal(paper_table.read(), other_batch_rows + reload_df.collect())


@pytest.mark.parametrize("max_named", [0, 100])
def test_unpack_skips_processed_archives_and_retries_interrupted_run(
    spark, workspace, max_named
):
    def unpack(rows):
        return index.unpack_deliveries(
            make_input_df(spark, "record_archives", rows), workspace, max_named
        )

    unpack(samples.RECORD_ARCHIVES[:1])
    # Corrupt the first archive on purpose so that reprocessing it would change the result.
    later_archives = [("a.zip", 2020, b"damaged"), *samples.RECORD_ARCHIVES[1:]]
    with stop_at(stores, "create_marker"):
        unpack(later_archives)
    unpack(later_archives)
    written_files = list_data_files(workspace.unpacked)
    expected = records.unpack_archives(
        tables_to_dicts(record_archives=samples.RECORD_ARCHIVES)
    )
    assert_rows_equal(archives.build_inventory(unpack(later_archives)), expected)
    assert list_data_files(workspace.unpacked) == written_files
    assert {file.parent.name for file in written_files} == {
        f"batch_year={y}" for y in range(2018, 2022)
    }


def test_unpack_handles_archives_spanning_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(archives, "_BATCH_BYTES", 10)
    unpacked_df = archives.unpack(
        make_input_df(spark, "record_archives", samples.RECORD_ARCHIVES)
    )
    expected = records.unpack_archives(
        tables_to_dicts(record_archives=samples.RECORD_ARCHIVES)
    )
    assert_rows_equal(archives.build_inventory(unpacked_df), expected)


def test_reporting_one_year_preserves_other_years(spark, workspace):
    table_names = ("record_archives", "record_files", "citation_lookups")
    input_dfs = [
        make_input_df(spark, name, samples.EDGE_CASE_TABLES[name])
        for name in table_names
    ]
    index.report_records(*input_dfs, workspace, years=[2021])
    index.report_records(*input_dfs, workspace, years=[2020])

    expected = records.records_to_report(tables_to_dicts(**samples.EDGE_CASE_TABLES))
    reports_df = read_batch_reports(spark, workspace.record_reports, BATCH_YEAR)
    assert_rows_equal(reports_df, [row for row in expected if row[0] in (2020, 2021)])
    assert len(list_data_files(workspace.record_reports)) == 2
    quarantined = spark.read.parquet(workspace.quarantine("records")).collect()
    rejected_by_path = {row.file_path: row for row in quarantined}
    assert (
        rejected_by_path["nothing.zip"].reason
        == rejected_by_path["cut.zip"].reason
        == "bad_archive"
    )
    assert rejected_by_path["a.zip/2020/z"][1:3] == ("bad_json", b"{")


def test_records_are_published_to_their_topic_with_increasing_offsets(spark, workspace):
    transport = FileTopicTransport(workspace.topics)
    files_df = make_input_df(spark, "record_files", samples.RECORD_FILES)
    lookups_df = make_input_df(spark, "citation_lookups", samples.CITATION_LOOKUPS)
    index.publish_records(files_df, lookups_df, transport, workspace, years=[2022])
    first_offsets = {row.msg_offset for row in transport.read(spark).collect()}
    index.publish_records(files_df, lookups_df, transport, workspace, years=[2022])
    second_offsets = {
        row.msg_offset for row in transport.read(spark).collect()
    } - first_offsets

    assert len(first_offsets) == len(second_offsets) and max(first_offsets) < min(
        second_offsets
    )
    assert {file.parent.name for file in list_data_files(workspace.topics)} == {
        "topic=papers-2022"
    }
    expected = records.quarantine_records(
        tables_to_dicts(record_files=samples.RECORD_FILES)
    )
    quarantined_df = spark.read.parquet(workspace.quarantine("records"))
    expected_2022 = [row for row in expected if row[1] == 2022]
    assert_rows_equal(
        quarantined_df.select("file_path", "batch_year", "reason"), expected_2022
    )


def test_offsets_keep_increasing_after_empty_and_interrupted_publishes(
    spark, workspace
):
    def publish(*payloads):
        rows = [("papers-2020", None, payload) for payload in payloads]
        transport.publish(
            spark.createDataFrame(rows, "topic string, msg_key string, payload string")
        )

    transport = FileTopicTransport(workspace.topics)
    publish("a", "b")
    publish()
    with stop_at(transports, "create_marker"):
        publish("c", "d")
    publish("e", "f")
    stored_messages = sorted(
        transport.read(spark).select("msg_offset", "payload").collect()
    )
    assert list(dict(stored_messages).values()) == list("abcdef")


def test_harvest_rewrites_only_incomplete_partitions_and_those_with_new_pages(
    spark, workspace
):
    def harvest(rows):
        return site.harvest_cards(make_input_df(spark, "search_pages", rows), workspace)

    harvest(samples.SEARCH_PAGES[1:3])
    committed_files = list_data_files(
        f"{workspace.cards}/subject=Cancer/search_year=2019"
    )
    with stop_at(stores, "create_marker"):
        harvest(samples.SEARCH_PAGES)
    harvest(samples.SEARCH_PAGES)
    written_files = list_data_files(workspace.root)

    tables = tables_to_dicts(search_pages=samples.SEARCH_PAGES)
    assert_rows_equal(harvest(samples.SEARCH_PAGES), pages.harvest_search_cards(tables))
    assert (
        list_data_files(workspace.root) == written_files
        and committed_files
        and set(committed_files) <= set(written_files)
    )
    rejected = [
        json.loads(line) for line in read_text_lines(workspace.quarantine("cards"))
    ]
    expected = [row[:2] for row in pages.rejected_search_cards(tables)]
    assert_rows_equal([(card["page_id"], card["pos"]) for card in rejected], expected)


def test_enriched_cards_include_full_details_and_update_on_new_fetches(
    spark, workspace
):
    def enrich(rows):
        fetches_df = site.parse_new_fetches(
            make_input_df(spark, "article_pages", rows), workspace
        )
        return site.enrich_cards(cards_df, fetches_df, workspace)

    cards_df = site.harvest_cards(
        make_input_df(spark, "search_pages", samples.SEARCH_PAGES), workspace
    )
    enrich([fetch for fetch in samples.ARTICLE_PAGES if fetch[0] != 3])
    unaffected_partition = f"{workspace.articles}/subject=Cancer/search_year=2019"
    files_before = list_data_files(unaffected_partition)
    enriched_df = enrich(samples.ARTICLE_PAGES)

    expected = pages.attach_article_details(tables_to_dicts(**samples.EDGE_CASE_TABLES))
    assert_rows_equal(articles.summarize_details(enriched_df), expected)
    assert files_before and list_data_files(unaffected_partition) == files_before
    (detail,) = [
        json.loads(line)["detail"] for line in read_text_lines(unaffected_partition)
    ]
    assert detail["abstract"] == "Ab" and detail["references"] == []
    assert [work["title"] for work in detail["cited_by"]] == ["By a", "By h"]
    assert detail["recommendations"] == [{}]


def test_unconvertible_cards_are_quarantined_with_reason(spark, workspace):
    table_names = ("search_pages", "article_pages", "subject_classes")
    site.write_papers_from_pages(
        *[make_input_df(spark, n, samples.EDGE_CASE_TABLES[n]) for n in table_names],
        workspace,
    )
    rejected = spark.read.parquet(workspace.quarantine("articles")).collect()
    assert sorted((row.link[-1], row.reason) for row in rejected) == [
        ("c", "no_detail"),
        ("d", "no_date"),
        ("e", "no_date"),
        ("f", "no_page"),
        ("g", "no_page"),
        ("g", "no_page"),
    ]


def test_unconvertible_listings_are_quarantined_with_reason(spark, workspace):
    table_names = ("listing_files", "subject_classes", "paper_rows")
    site.convert_listings(
        *[make_input_df(spark, n, samples.EDGE_CASE_TABLES[n]) for n in table_names],
        workspace,
    )
    rejected = spark.read.parquet(workspace.quarantine("listings")).collect()
    expected = [(year, None, "unreadable_file") for year in ("2018", "2021", "2023")]
    expected += [
        ("2020", pos, "no_detail" if pos < 4 else "no_date") for pos in (2, 3, 4, 5)
    ]
    assert_rows_equal(
        [(row.file_path[-9:-5], row.pos, row.reason) for row in rejected], expected
    )


def spy_on_row_counts(monkeypatch, target, func):
    """Patch a parsing function to record the input row count of each call."""
    row_counts = []

    def spy(df):
        row_counts.append(df.count())
        return func(df)

    monkeypatch.setattr(f"pubimpact.operators.{target}", spy)
    return row_counts


def test_only_new_files_and_archives_are_validated(spark, workspace, monkeypatch):
    def validate(file_rows, archive_rows):
        unpacked_df = index.unpack_deliveries(
            make_input_df(spark, "record_archives", archive_rows), workspace
        )
        files_df = make_input_df(spark, "record_files", file_rows)
        validated_df = index.validate_new_deliveries(files_df, unpacked_df, workspace)
        return validated_df.select("file_path", "batch_year", "reason")

    stale_file = samples.make_record_file("2020/bad/2", samples.record(), seconds=-9)
    file_rows = [
        stale_file,
        *(file for file in samples.RECORD_FILES if file[0] != stale_file[0]),
    ]
    archive_rows = [
        row for row in samples.RECORD_ARCHIVES if row[0] not in ("b.zip", "cut.zip")
    ]
    validate(file_rows, archive_rows)
    initial_files = list_data_files(workspace.checked_records)
    parsed_counts = spy_on_row_counts(monkeypatch, "records.check_files", check_files)
    with stop_at(stores, "create_marker"):
        validate(samples.RECORD_FILES, archive_rows)
    assert parsed_counts[-1] == 1
    validate(samples.RECORD_FILES, samples.RECORD_ARCHIVES)
    assert parsed_counts[-1] == 2

    updated_files = list_data_files(workspace.checked_records)
    unpacked_df = archives.unpack(
        make_input_df(spark, "record_archives", samples.RECORD_ARCHIVES)
    )
    full_refresh_df = index.validate_deliveries(
        make_input_df(spark, "record_files", samples.RECORD_FILES), unpacked_df
    )
    validated_df = validate(samples.RECORD_FILES, samples.RECORD_ARCHIVES)
    assert_rows_equal(validated_df, full_refresh_df.select(validated_df.columns))
    assert (
        set(initial_files)
        < set(updated_files)
        == set(list_data_files(workspace.checked_records))
    )
    quarantined_df = spark.read.parquet(workspace.quarantine("deliveries"))
    assert_rows_equal(
        quarantined_df.select(validated_df.columns), validated_df.dropna()
    )


def test_only_new_fetches_are_parsed(spark, workspace, monkeypatch):
    site.parse_new_fetches(
        make_input_df(spark, "article_pages", samples.ARTICLE_PAGES[1:]), workspace
    )
    all_pages_df = make_input_df(spark, "article_pages", samples.ARTICLE_PAGES)
    expected = articles.extract_fetch_overviews(all_pages_df)
    parsed_counts = spy_on_row_counts(
        monkeypatch, "articles.fetch_details", articles.fetch_details
    )
    assert_rows_equal(
        site.parse_new_fetches(all_pages_df, workspace).drop("detail"), expected
    )
    assert parsed_counts[-1] == 1


def test_report_jobs_clean_up_scratch_tables(spark, workspace):
    write_landing_csv(workspace.landed, "2020", samples.PAPER_LINES)
    files_before = list_data_files(spark.conf.get("spark.checkpoint.dir"))
    impact.report_batches(spark, workspace.landed, workspace.reports)
    impact.report_corpus(
        spark, workspace.landed, workspace.corpus_report, complete_only=True
    )
    assert list_data_files(spark.conf.get("spark.checkpoint.dir")) == files_before


@pytest.mark.parametrize(
    "name",
    [
        *("harvest_search_cards", "rejected_search_cards", "citedby_page_counts"),
        *(
            "article_details",
            "article_references",
            "article_recommendations",
            "article_cited_by",
        ),
    ],
)
def test_pages_with_overlong_html_entities_are_not_dropped(spark, tmp_path, name):
    def inject_overlong_entities(row):
        # Synthetic data: encode the first character of each text node as a 5,000-digit HTML entity.
        html = row[-1] and re.sub(
            r">(\w)", lambda match: f">&#{ord(match[1]):05000};", row[-1]
        )
        return *row[:-1], html

    html_table_names = ("search_pages", "article_pages", "citedby_pages")
    tables = {
        table: map(inject_overlong_entities, samples.EDGE_CASE_TABLES[table])
        for table in html_table_names
    }
    result_df = get_all_queries()[name](
        spark, write_tables(tmp_path, **samples.EDGE_CASE_TABLES | tables)
    )
    reference_impl = getattr(pages, name, None) or getattr(records, name)
    assert_rows_equal(
        result_df, reference_impl(tables_to_dicts(**samples.EDGE_CASE_TABLES))
    )
