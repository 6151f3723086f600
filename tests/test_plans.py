"""Tests for the physical plan properties that queries need to scale to large, skewed input."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    uuid,
    when,
)

from pubimpact.analytics import linkage
from pubimpact.operators import articles, citations, graphs
from pubimpact.plans import site
from pubimpact.queries.catalog import get_all_queries
from pubimpact.session import using_settings
from pubimpact.sources import tables
from pubimpact.sources.folders import materialize
from pubimpact.sources.stores import AppendOnlyTable
from tests import samples
from tests.support import make_input_df, new_session

QUERIES = get_all_queries()

# Python runs on executors only to open ZIP files and to extract elements from HTML.
PYTHON_STAGE_PATTERN = re.compile(
    r"^.*(?:EvalPython|InArrow|InPandas).*$", re.MULTILINE
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_exchange_columns(df):
    """Return the set of input columns for each shuffle or broadcast exchange."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\) (?:Broadcast)?Exchange\nInput \[\d+]: \[(.*)]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture(scope="module")
def frames_run_by(spark, data_dirs):
    """Map each query to the plan and exchange columns of every DataFrame it writes or returns.

    Input repartitioning is disabled so that the plans match those for input with many splits.
    """
    plans_by_query = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def capture_plan(df):
        query_name = df.sparkSession.conf.get("tests.query")
        plans_by_query[query_name].append(
            (get_executed_plan(df), set().union(*get_exchange_columns(df)))
        )

    def capture_plan_and_init(writer, df):
        capture_plan(df)
        original_init(writer, df)

    def run_query(name):
        settings = {"tests.query": name, "spark.sql.maxMetadataStringLength": "1000"}
        capture_plan(QUERIES[name](new_session(spark, settings), data_dirs["sf0.001"]))

    with (
        patch.object(DataFrameWriter, "__init__", capture_plan_and_init),
        patch.object(tables, "_COSTLY_TO_PARSE", set()),
        ThreadPoolExecutor(6) as pool,
    ):
        list(pool.map(run_query, QUERIES))
    return dict(plans_by_query)


@pytest.mark.parametrize("name", QUERIES)
def test_plans_have_no_scalability_antipatterns(frames_run_by, name):
    plans = frames_run_by[name]
    for plan, exchange_columns in plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert not re.search(
            r"windowspecdefinition\((?:specified|\w+#\w+ (?:ASC|DESC))", plan
        )
        assert not exchange_columns & {
            "html",
            "file_bytes",
            "zip_bytes",
            "file_text",
            "document",
        }
        assert all(
            re.search("html#|zip_bytes#", stage)
            for stage in PYTHON_STAGE_PATTERN.findall(plan)
        )
    scans = re.findall(
        r"FileScan.*record_files\.parquet", "\n".join(plan for plan, _ in plans)
    )
    if name == "daily_refresh":
        assert (
            "file_bytes" not in scans.pop()
        ), "new deliveries are told by their names alone"
    assert len(scans) <= 1, "record files are parsed once"


def test_scans_use_column_pruning_and_predicate_pushdown(frames_run_by):
    ((plan, _),) = frames_run_by["article_cited_by"]
    assert re.search(r"PushedFilters: \[.*EqualTo\(http_status,200\)", plan)
    assert len(PYTHON_STAGE_PATTERN.findall(plan)) == 1
    (plan, _), _ = frames_run_by["cumulative_yearly"]
    assert "EqualTo(feed,new)" in plan and "paper_count" not in plan


@pytest.mark.parametrize(
    "name", ["cumulative_quarterly", "filled_series", "cumulative_yearly"]
)
def test_running_totals_and_series_sort_share_one_shuffle(frames_run_by, name):
    (plan, _), _ = frames_run_by[name]
    assert re.findall(r"Exchange (\w+)partitioning", plan) == ["range", "hash"]


def test_only_smaller_author_list_is_shuffled_per_citation(spark, data_dirs):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges_df = QUERIES["resolve_references"](session, data_dirs["sf0.001"])
    edge_exchanges = [
        columns for columns in get_exchange_columns(edges_df) if "pos" in columns
    ]
    assert edge_exchanges and not any(
        {"authors", "larger_team"} & columns for columns in edge_exchanges
    )


def test_top_papers_limit_is_applied_before_shuffle(spark, data_dirs):
    plan = get_executed_plan(
        QUERIES["top_papers_per_class"](spark, data_dirs["sf0.001"])
    )
    assert re.search(
        r"Exchange hashpartitioning\(class_code.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.fixture
def tiny_skew_limits(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with using_settings(spark, settings):
        yield


def make_skewed_df(spark, key_column, hot_key):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id").cast("string"))
    return spark.range(30_000, numPartitions=8).select(
        key.alias(key_column), uuid().alias("load")
    )


def assert_skew_is_split(joined_df):
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.usefixtures("tiny_skew_limits")
@pytest.mark.parametrize("doi", ["10.1/a", None])
def test_skew_join_splits_hot_or_null_doi(spark, doi):
    counts_df = citations.get_latest_counts(
        make_input_df(spark, "citation_lookups", samples.CITATION_LOOKUPS)
    )
    assert_skew_is_split(
        citations.with_citation_counts(make_skewed_df(spark, "doi", doi), counts_df)
    )


@pytest.mark.usefixtures("tiny_skew_limits")
def test_skew_join_splits_hot_article_link(spark):
    cards_df = make_skewed_df(spark, "link", f"{samples.SITE_URL}/articles/b")
    pages_df = make_input_df(spark, "article_pages", samples.ARTICLE_PAGES)
    fetches_df = materialize(articles.fetch_details(pages_df))
    linked_df = articles.with_latest_fetch_id(cards_df, fetches_df)
    assert_skew_is_split(linked_df)
    enriched_df = articles.attach_details(materialize(linked_df), fetches_df)
    assert_skew_is_split(enriched_df.select("load", "detail.title"))


@pytest.mark.usefixtures("tiny_skew_limits")
def test_skew_join_splits_hot_reference_title(spark):
    cited_work = struct(col("cited").alias("title_key"), lit(2020).alias("year"))
    unique_title = monotonically_increasing_id().cast("string")
    records_df = make_skewed_df(spark, "cited", "1")
    records_df = records_df.select(
        "load", unique_title, cited_work["year"], array(cited_work)
    )
    records_df = materialize(records_df.toDF("record_id", "title_key", "year", "cites"))
    assert_skew_is_split(linkage.resolve_references(records_df))


@pytest.mark.usefixtures("tiny_skew_limits")
def test_skew_join_splits_hub_node_edges(spark):
    edges_df = make_skewed_df(spark, "src", "hub").select(
        "src", col("load").alias("dst")
    )
    edges_df = materialize(edges_df.withColumn("weight", lit(1.0)))
    nodes_df = edges_df.select(explode(array("src", "dst")).alias("node")).distinct()
    clusters_df = materialize(nodes_df.withColumn("cluster", nodes_df.node))
    assert_skew_is_split(graphs._contract_graph(edges_df, clusters_df))


def test_incremental_run_avoids_html_shuffle_and_pushes_down_fetch_time_filter(
    spark, data_dirs, workspace
):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    pages_df = session.read.parquet(f"{data_dirs['odd']}/article_pages.parquet")
    site.parse_new_fetches(pages_df.where("fetch_id != 3"), workspace)
    original_write_run = AppendOnlyTable.write_run
    captured_plans = []

    def capture_plan_and_write(table, df):
        captured_plans.append(
            (get_executed_plan(df), set().union(*get_exchange_columns(df)))
        )
        return original_write_run(table, df)

    with patch.object(AppendOnlyTable, "write_run", capture_plan_and_write):
        site.parse_new_fetches(pages_df, workspace)
    ((plan, exchange_columns),) = captured_plans
    assert "html" not in exchange_columns and "GreaterThanOrEqual(fetched_at" in plan
