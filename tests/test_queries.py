"""Check each exact query against its brute-force reference implementation and its SQL version."""

import re
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import duckdb
import pytest

from pubimpact.queries.catalog import get_all_queries
from pubimpact.queries.sql import list_sql_queries, render_sql
from pubimpact.schemas import TABLE_SCHEMAS
from tests.plain import messages, pages, papers, records, series, studies
from tests.support import assert_rows_equal, load_tables, new_session

QUERIES = get_all_queries()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (papers, series, messages, records, pages, studies)
    for name in QUERIES
    if hasattr(module, name)
}

# Approximate and model-based queries (evaluated in `test_models.py`), plus the nested records.
TESTED_ELSEWHERE = {
    "abstract_topics",
    "approx_distinct_authors",
    "coauthor_communities",
    "forecast_class_scores",
    "identify_authors",
    "predict_citations",
    "predict_subject_class",
    "normalized_records",
}

# PageRank converges to within a tolerance; all other floats differ only by rounding error.
TOLERANCES = {"article_citation_rank": 1e-6}

# Results must not depend on the caller's session configuration.
SETTINGS = {
    "usual": {},
    "unusual": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.caseSensitive": "true",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "3",
    },
}
CASES = [
    *product(["odd", "empty", "scrambled", "sf0.01"], ["usual"]),
    ("odd", "unusual"),
]


def run_sql(name, data_dir):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(render_sql(name))
        return result.columns, result.fetchall()


def test_every_query_has_test_coverage():
    assert set(QUERIES) == set(REFERENCE_IMPLEMENTATIONS) | TESTED_ELSEWHERE
    assert set(list_sql_queries()) <= set(REFERENCE_IMPLEMENTATIONS)


def test_catalog_docs_match_query_docstrings():
    catalog_docs = Path(__file__).parents[1].joinpath("docs/queries.md").read_text()
    summaries = {name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()}
    assert (
        dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", catalog_docs, re.MULTILINE))
        == summaries
    )


@pytest.mark.parametrize(
    "name", ["impact_report", "daily_refresh", "stream_dead_letters"]
)
def test_results_match_reference_without_input_repartitioning(
    spark, data_dirs, monkeypatch, name
):
    monkeypatch.setattr("pubimpact.sources.tables._COSTLY_TO_PARSE", set())
    data_dir = data_dirs["odd"]
    assert_rows_equal(
        QUERIES[name](spark, data_dir),
        REFERENCE_IMPLEMENTATIONS[name](load_tables(data_dir)),
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a future of (columns, rows) per selected case. Jobs are small, so run concurrently."""

    def run_query(dataset, settings_name, query_name):
        result_df = QUERIES[query_name](
            new_session(spark, SETTINGS[settings_name]), data_dirs[dataset]
        )
        return result_df.columns, result_df.collect()

    selected_cases = [
        tuple(item.callspec.params[key] for key in ("tables", "settings", "name"))
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)
