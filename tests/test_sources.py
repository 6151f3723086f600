"""Tests for scratch directories, CSV round trips, table reads and nested records."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from pubimpact.operators.record_tables import build_flat_tables
from pubimpact.plans.impact import land_rows
from pubimpact.queries.records import normalized_records
from pubimpact.sources.csv_files import BATCH, PAPERS
from pubimpact.sources.folders import Scratch, materialize, get_shared_dir
from pubimpact.sources.tables import read_table, stream_table
from pubimpact.streaming.drain import drain_to_table
from tests import samples
from tests.plain import records
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_input_df,
    load_tables,
    new_session,
)


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(f"file://{shared_dir}/") for file in files)


def test_scratch_cleanup_removes_only_its_own_dir(spark, tmp_path):
    (tmp_path / "kept").write_text("")
    with Scratch(spark, "work", parent=str(tmp_path)) as scratch:
        assert scratch.table(spark.range(3)).count() == 3
        assert Path(scratch.folder).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_csv_round_trip_preserves_special_characters_and_nulls(spark):
    texts = [
        None,
        *("".join(t) for n in range(4) for t in product(" ,\"'\\\r\n\t#𝛼", repeat=n)),
    ]
    rows = [(text or "id", "b", text, None, "", None, text, text) for text in texts]
    input_df = make_input_df(spark, "paper_rows", rows)
    with Scratch(spark, "landed") as scratch:
        land_rows(input_df, scratch.folder)
        landed_df = PAPERS.read_partitions(spark, scratch.folder, BATCH)
        assert_rows_equal(landed_df.select(input_df.columns), rows)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_nested_records_flatten_to_all_section_tables(spark, data_dirs, tables):
    nested_df = materialize(normalized_records(spark, data_dirs[tables]))
    reference_impls = {
        "source_info": records.record_source_info,
        "coredata": records.record_coredata,
        "affiliation_stats": records.affiliation_stats,
        "authors": records.record_authors,
        "creators": records.record_creators,
        "correspondence": records.record_correspondence,
        "places": records.affiliation_hierarchy,
        "classifications": records.record_classifications,
        "subject_areas": records.record_subject_areas,
        "keywords": records.record_keywords,
        "links": records.record_links,
        "references": records.record_references,
    }
    flat_tables = build_flat_tables(nested_df)
    input_tables = load_tables(data_dirs[tables])
    assert flat_tables.keys() == reference_impls.keys()
    for name, reference_impl in reference_impls.items():
        assert_rows_equal(flat_tables[name], reference_impl(input_tables))
    ref_count_path = f"{records.TAIL_PATH}.bibliography.@refcount"
    records_with_counts = zip(
        records.records(input_tables), records.citedby_page_counts(input_tables)
    )
    assert_rows_equal(
        nested_df.select("file_path", "declared_count", "page_citations"),
        [
            (record.path, record.at(ref_count_path, "0"), page[-1])
            for record, page in records_with_counts
        ],
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_header_validation_accepts_bom_and_rejects_swapped_columns(
    spark, tmp_path, multiline
):
    swapped_header = samples.PAPER_HEADER.replace(
        "citationCount,refCount", "refCount,citationCount"
    )
    for name, header in (("marked", samples.PAPER_HEADER), ("swapped", swapped_header)):
        (tmp_path / name).write_text(
            f"{header}\n{samples.PAPER_LINES[0]}\n", "utf-8-sig"
        )

    bom_df = PAPERS.read(spark, f"{tmp_path}/marked", multiline)
    assert_rows_equal(bom_df.select("ref_count", "paper_id"), [("50", "a")])
    assert bom_df.count() == 1
    with pytest.raises(Exception, match="CSV header does not conform"):
        PAPERS.read(spark, f"{tmp_path}/swapped", multiline).collect()


@pytest.mark.parametrize(("row_groups", "shuffled"), [(1, True), (200, False)])
def test_read_table_repartitions_only_when_too_few_row_groups(
    spark, tmp_path, row_groups, shuffled
):
    arrow_table = make_arrow_table(
        "listing_files", [(str(n), str(n) * 100) for n in range(2000)]
    )
    pq.write_table(
        arrow_table, tmp_path / "listing_files.parquet", len(arrow_table) // row_groups
    )
    session = new_session(spark, {"spark.sql.files.openCostInBytes": "0"})
    df = read_table(session, str(tmp_path), "listing_files")
    assert ("Repartition" in df._jdf.queryExecution().logical().toString()) == shuffled
    num_nonempty_partitions = df.select(spark_partition_id()).distinct().count()
    assert 2 * num_nonempty_partitions > spark.sparkContext.defaultParallelism


def test_batch_and_stream_reads_support_multi_file_tables(spark, workspace, tmp_path):
    messages_df = make_input_df(spark, "paper_messages", samples.PAPER_MESSAGES)
    messages_df.repartition(2).write.parquet(f"{tmp_path}/paper_messages.parquet")
    assert_rows_equal(read_table(spark, str(tmp_path), "paper_messages"), messages_df)
    stream = stream_table(spark, str(tmp_path), "paper_messages")
    assert_rows_equal(
        drain_to_table(stream, workspace.topics, workspace.checkpoint("copy")),
        messages_df,
    )
