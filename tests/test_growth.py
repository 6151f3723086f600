"""Scalability tests: worker memory and shuffle volume stay small as the input grows."""

import random
import re
from dataclasses import fields
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pubimpact.operators import articles, overlaps, relational, site_papers
from pubimpact.plans import history
from pubimpact.plans.daily import Deliveries
from pubimpact.queries.catalog import get_all_queries
from pubimpact.sources.folders import Scratch, materialize
from tests import samples
from tests.plain import messages, pages, papers, records, studies
from tests.support import (
    tables_to_dicts,
    assert_rows_equal,
    make_input_df,
    new_session,
    recorded_stages,
    write_tables,
)

QUERIES = get_all_queries()
DAY = 24 * 3600
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def small_workers(monkeypatch):
    """Run all pages through one task whose Python worker fails on Arrow batches over 6 MB."""
    arrow_udf = F.arrow_udf

    def memory_limited_udf(func, data_type):
        def wrapper(batch: pa.Array) -> pa.Array:
            if batch.nbytes > 6 * 2**20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return func(batch)

        return arrow_udf(wrapper, data_type)

    monkeypatch.setattr(F, "arrow_udf", memory_limited_udf)
    monkeypatch.setattr("pubimpact.sources.tables._COSTLY_TO_PARSE", set())


def pad_html(html):
    # Synthetic data: prepend a 1 MB HTML comment to the content.
    return f"<!--{'x' * 2**20}-->{html}"


@pytest.mark.usefixtures("small_workers")
def test_cards_and_details_are_parsed_in_small_batches(spark, tmp_path):
    tables = {
        "search_pages": [
            samples.make_search_page(n, "cancer", 2020, pad_html(samples.card(str(n))))
            for n in range(12)
        ],
        "article_pages": [
            samples.make_article_fetch(
                n, str(n), pad_html(samples.make_article_html(f"Tide {n}"))
            )
            for n in range(12)
        ],
    }
    data_dir = write_tables(tmp_path, **tables)
    expected = pages.attach_article_details(tables_to_dicts(**tables))
    assert len(expected) == 12
    assert_rows_equal(
        QUERIES["attach_article_details"](new_session(spark, {}), data_dir), expected
    )


def test_small_arrow_batch_size_is_preserved_and_does_not_truncate_pages(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = new_session(spark, {config_key: "100"})
    result_df = articles.extract_details(
        make_input_df(session, "article_pages", samples.ARTICLE_PAGES)
    )
    assert_rows_equal(
        result_df,
        pages.article_details(tables_to_dicts(article_pages=samples.ARTICLE_PAGES)),
    )
    assert session.conf.get(config_key) == "100"


def make_record_on_day(day, path, **record_kwargs):
    return samples.make_record_file(path, samples.record(**record_kwargs), day * DAY)


def make_lookup_on_day(day, doi, count):
    return (
        day,
        doi,
        samples.make_timestamp(day * DAY),
        200,
        samples.make_lookup_response(str(count)),
    )


# Synthetic data: two versions of a paper alternate as the best version, and an article page
# is only intermittently available.
FORTY_DAY_TABLES = {
    "record_archives": [
        ("a.zip", 2020, samples.make_archive({"3": samples.record(doi="10.1/b")}))
    ],
    "record_files": [
        make_record_on_day(2, "2020/x/1"),
        make_record_on_day(9, "2020/y/1", doi="10.1/b", codes=["COMP"]),
        make_record_on_day(12, "2021/x/1", doi=None),
    ],
    "citation_lookups": [
        (
            make_lookup_on_day(day, "10.1/a", 5 + 20 * (day > 30))
            if day % 2
            else make_lookup_on_day(day, "10.1/b", n)
        )
        for day, n in enumerate(["n/a"] * 4 + [1] * 16 + [9] * 20)
    ],
    "search_pages": [
        (
            day,
            "cancer",
            2020,
            "url",
            samples.make_timestamp(day * DAY),
            samples.card("a"),
        )
        for day in (1, 7)
    ],
    "article_pages": [
        samples.make_article_fetch(
            1, "a", samples.make_article_html("Early"), seconds=3 * DAY
        ),
        samples.make_article_fetch(
            2, "a", "<header>Sign in</header>", seconds=15 * DAY
        ),
        samples.make_article_fetch(
            3,
            "a",
            samples.make_article_html("Late", "2021-05-01", citing="b"),
            seconds=25 * DAY,
        ),
    ],
    "subject_classes": [("cancer", "MEDI", True)],
}


@pytest.mark.parametrize("chosen", [range(40), [33, 8, 22], [16], [0]])
def test_backfill_selects_versions_per_change_not_per_day(spark, workspace, chosen):
    deliveries = Deliveries(
        *[
            make_input_df(spark, f.name, FORTY_DAY_TABLES[f.name])
            for f in fields(Deliveries)
        ]
    )
    days = [samples.make_timestamp(day * DAY).date() for day in chosen]
    with (
        patch.object(
            history, "best_versions", wraps=history.best_versions
        ) as versions_spy,
        patch.object(
            site_papers, "card_candidates", wraps=site_papers.card_candidates
        ) as cards_spy,
        patch("pubimpact.sources.folders.Scratch.remove"),
    ):
        reports_df = history.backfill(deliveries, workspace, days)
    expected = records.report_history(tables_to_dicts(**FORTY_DAY_TABLES))
    assert_rows_equal(reports_df, [row for row in expected if row[0] in days])
    assert versions_spy.call_args.args[0].count() < 20
    assert cards_spy.call_args.args[0].count() < 10


@pytest.fixture
def shuffles(monkeypatch):
    """Record the row count and byte size of each shuffle in the plan of every written DataFrame."""
    shuffle_stats = []
    original_init = DataFrameWriter.__init__
    stage_pattern = (
        r"ShuffleQueryStage .*sizeInBytes=(\S+) (\w)\w*, rowCount=([\d.E+]+)"
    )

    def instrumented_init(writer, df):
        df.collect()
        plan = df._sc._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for size, unit, count in re.findall(stage_pattern, plan):
            shuffle_stats.append(
                (float(count), float(size) * 1024 ** "BKMG".index(unit))
            )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", instrumented_init)
    monkeypatch.setattr("pubimpact.sources.tables._COSTLY_TO_PARSE", set())
    return shuffle_stats


def assert_papers_are_shuffled_once(spark, data_dir, shuffles, query_name):
    incoming_papers = [
        samples.paper("1"),
        samples.paper("2", citations=50),
        samples.paper("new"),
    ]
    tables = {
        "paper_rows": [
            (str(n), "2020", "1/2/2020", "1", "2", "5", "10", "['MEDI']")
            for n in range(2000)
        ],
        "paper_messages": [samples.message(2020, 1, incoming_papers)],
    }
    result_df = QUERIES[query_name](
        new_session(spark, NO_BROADCAST_SETTINGS), write_tables(data_dir, **tables)
    )
    assert_rows_equal(
        materialize(result_df), getattr(messages, query_name)(tables_to_dicts(**tables))
    )
    assert [row_count for row_count, _ in shuffles if row_count > 100] == [2000]


def test_upsert_does_not_reshuffle_unchanged_papers(spark, tmp_path, shuffles):
    assert_papers_are_shuffled_once(spark, tmp_path, shuffles, "upsert_papers")


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_bloom_filter_join_is_exact_regardless_of_filter_size(spark, how, filter_words):
    keys = [(a, b) for a in ("x", None) for b in (*range(60), None)] * 2
    large_df = spark.createDataFrame(
        [(0, *key) for key in keys], "own int, a string, b int"
    )
    small_df = spark.createDataFrame(
        [(1, *key) for key in keys[::6] * 2], "new int, a string, b int"
    )
    result_df = relational.bloom_filter_join(
        large_df, small_df, ["a", "b"], how, filter_words
    )
    assert_rows_equal(result_df, large_df.join(small_df, ["a", "b"], how).collect())


def test_report_refresh_does_not_reshuffle_unchanged_papers(spark, tmp_path, shuffles):
    assert_papers_are_shuffled_once(
        spark, tmp_path, shuffles, "refresh_changed_reports"
    )


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_materialized_full_join_is_exact_with_null_and_duplicate_keys(
    spark, filter_words
):
    keys = [(a, b) for a in ("x", None) for b in (*range(60), None)] * 2
    large_df = spark.createDataFrame(
        [(0, *key) for key in keys], "own int, a string, b int"
    )
    small_side = [(1, *key) for key in [*keys[::6], ("y", 1)] * 2]
    small_side = spark.createDataFrame(small_side, "new int, a string, b int")
    with Scratch(spark, "joined") as scratch:
        result_df = relational.bloom_filter_join(
            large_df, small_side, ["a", "b"], "full", filter_words, scratch
        )
        assert_rows_equal(
            result_df, large_df.join(small_side, ["a", "b"], "full").collect()
        )


def make_paper_row(paper_id, batch="2020", citations="5"):
    return paper_id, batch, "1/2/2020", "1", "2", citations, "10", "['MEDI']"


def test_report_refresh_scans_stored_papers_four_times(spark, tmp_path):
    tables = {
        "paper_rows": [make_paper_row(str(n)) for n in range(2000)],
        "paper_messages": [
            samples.message(2020, 1, [samples.paper("2", citations=50)])
        ],
    }
    data_dir = write_tables(tmp_path, **tables)
    with recorded_stages(spark) as stages:
        result_df = QUERIES["refresh_changed_reports"](
            new_session(spark, NO_BROADCAST_SETTINGS), data_dir
        )
        assert_rows_equal(
            result_df, messages.refresh_changed_reports(tables_to_dicts(**tables))
        )
    # The extra scan reads the raw input rows.
    assert sum(stage.inputRecords() for stage in stages) // 2000 == 4 + 1


@pytest.mark.parametrize(
    "sent",
    [
        [],
        [samples.paper("top", citations=1)] * 2,
        [samples.paper("top", citations=None)],
    ],
    ids=["nothing", "lowered twice", "blanked"],
)
def test_replaced_paper_is_excluded_from_batch_maximum(spark, tmp_path, sent):
    rows = [make_paper_row("top", batch, "90") for batch in ("2020", "2020", "2021")]
    rows += [
        make_paper_row("other"),
        make_paper_row(None, citations="8"),
        ("x", "2020", *[None] * 6),
    ]
    tables = {"paper_rows": rows, "paper_messages": [samples.message(2020, 1, sent)]}
    expected = messages.refresh_changed_reports(tables_to_dicts(**tables))
    assert bool(expected) == bool(sent)
    # A paper with a null batch is excluded from both reports.
    rows.append(make_paper_row("top", None))
    data_dir = write_tables(tmp_path, **tables)
    assert_rows_equal(QUERIES["refresh_changed_reports"](spark, data_dir), expected)


def assert_versions_are_counted(session, data_dir, rows):
    result_df = materialize(
        QUERIES["dedup_papers"](session, write_tables(data_dir, paper_rows=rows))
    )
    assert_rows_equal(result_df, papers.dedup_papers(tables_to_dicts(paper_rows=rows)))
    return result_df


def test_dedup_shuffles_and_sorts_once_without_skew(spark, tmp_path, shuffles):
    rows = [
        make_paper_row(str(n % 1900), citations=str(n // 1950)) for n in range(2000)
    ]
    assert_versions_are_counted(spark, tmp_path, rows)
    assert [row_count for row_count, _ in shuffles] == [2000]
    plan = (
        QUERIES["dedup_papers"](spark, str(tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("- Sort [") == 1


@pytest.mark.parametrize("versions", [1, 2000])
def test_dedup_does_not_shuffle_hot_key_to_single_task(
    spark, tmp_path, shuffles, versions
):
    rows = [make_paper_row(str(n)) for n in range(1000)]
    rows += [make_paper_row("hot", citations=str(n % versions)) for n in range(2000)]
    assert_versions_are_counted(spark, tmp_path, rows)
    assert sum(row_count for row_count, _ in shuffles) < 1100 + versions
    non_skewed_df, _ = relational.split_skewed_keys(
        make_input_df(spark, "paper_rows", rows), ["batch", "paper_id"]
    )
    assert non_skewed_df.filter("paper_id = 'hot'").isEmpty()


@pytest.mark.parametrize("replays", [1, 5])
def test_dedup_counts_edge_case_versions_with_few_and_many_duplicates(
    spark, tmp_path, replays
):
    keys = [("2020", "a"), ("2020", None), (None, "a"), (None, None), ("", "")]
    rows = [
        (paper_id, batch, None, weight, None, citations, None, None)
        for batch, paper_id in keys
        for weight, citations in [
            ("-0", "7"),
            ("0.0", "007"),
            (None, None),
            ("x", "n/a"),
        ]
    ]
    rows += [("signed", "2020", None, "-0", None, None, None, "[]")]
    rows += [make_paper_row(str(n)) for n in range(2000)]
    data_dir = write_tables(tmp_path, paper_rows=rows * replays)
    result_df = materialize(QUERIES["dedup_papers"](spark, data_dir))
    expected = [(*key, None, 0.0, None, 7, None, None, 4 * replays, 2) for key in keys]
    expected += [("2020", "signed", None, 0.0, None, None, None, [""], replays, 1)]
    assert_rows_equal(result_df.filter("public_date IS NULL"), expected)
    assert str(result_df.filter("paper_id = 'signed'").head().source_weight) == "0.0"


@pytest.mark.usefixtures("small_workers")
def test_catalog_parses_references_in_small_batches(spark, tmp_path):
    html = pad_html(
        samples.make_article_html("Ebb").replace("et al", "Spring tides (2019)")
    )
    tables = {
        "record_files": [
            make_record_on_day(
                0, "2020/x/1", cites=[samples.make_reference("Spring tides")]
            )
        ],
        "article_pages": [
            samples.make_article_fetch(n, str(n), html) for n in range(12)
        ],
    }
    result_df = QUERIES["cited_works_catalog"](
        new_session(spark, {}), write_tables(tmp_path, **tables)
    )
    assert_rows_equal(result_df, [("springtides", 2019, 1, 0, 12)])


@pytest.mark.usefixtures("small_workers")
def test_catalog_uses_small_batches_despite_large_session_batch_size(spark, tmp_path):
    html = pad_html(
        samples.make_article_html("Ebb").replace("et al", "Spring tides (2019)")
    )
    tables = {
        "record_files": [
            make_record_on_day(
                0, "2020/x/1", cites=[samples.make_reference("Spring tides")]
            )
        ],
        "article_pages": [
            samples.make_article_fetch(n, str(n), html) for n in range(12)
        ],
    }
    session = new_session(spark, {ARROW_BATCH_BYTES_KEY: "64m"})
    result_df = QUERIES["cited_works_catalog"](
        session, write_tables(tmp_path, **tables)
    )
    assert_rows_equal(result_df, [("springtides", 2019, 1, 0, 12)])


@pytest.mark.parametrize(
    ("chosen", "used"),
    [
        *[
            (size, "4194304")
            for size in ("4194305", "67108864b", "5000k", " 256MB ", "1g")
        ],
        *[(size, size) for size in ("100b", "512KB", "4m")],
    ],
)
def test_page_parsing_caps_arrow_batch_size_but_never_increases_it(spark, chosen, used):
    session = new_session(spark, {ARROW_BATCH_BYTES_KEY: chosen})
    articles.references(make_input_df(session, "article_pages", samples.ARTICLE_PAGES))
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == used


def assert_top_overlaps(spark, sets, short_list):
    rows = [(set_id, [*members]) for set_id, members in sets.items()]
    rows = new_session(spark, NO_BROADCAST_SETTINGS).createDataFrame(
        rows, "id int, members array<int>"
    )
    result_df = overlaps.find_top_overlaps(rows, 3, short_list)
    expected = studies.top_overlaps(sets, 3)
    assert_rows_equal(
        result_df.select("id", "place", "other", "shared", "other_size"), expected
    )


@pytest.mark.parametrize("short_list", [2, 32])
def test_large_set_is_not_shuffled_with_each_pair(spark, shuffles, short_list):
    sets = {n: {n, n + 1} for n in range(1000)} | {-1: set(range(1000))}
    assert_top_overlaps(spark, sets, short_list)
    assert 0 < max(size for _, size in shuffles) < 2**20


def test_overlaps_are_exact_when_hubs_exceed_bitmask_width(spark):
    rng = random.Random(7)
    sets = {
        n: set(rng.sample(range(150), rng.choice([1, 2, 5, 12, 90]))) for n in range(30)
    }
    assert_top_overlaps(spark, sets, short_list=3)
