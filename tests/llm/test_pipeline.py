from collections import Counter
from hashlib import sha256

import corpus_pipeline
from pubimpact.sources.folders import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.llm.test_jaccard_join import brute_force_jaccard_join as similar_groups
from tests.support import assert_rows_equal


def run_stages(spark, docs_df, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs_df := materialize(stage(spark, docs_df, corpus_dir)))


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tokenizer_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *stage_dfs, tokens_df = run_stages(spark, docs_df, corpus_dir)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, exact_deduped, fuzzy_deduped, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs
    )

    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").collect()
    confusion_matrix = Counter(
        (label.quality, label.doc_id in dict(filtered)) for label in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    assert_rows_equal(
        exact_deduped,
        {text: (doc_id, text) for doc_id, text in sorted(filtered)}.values(),
    )
    representative_ids = {row[2] for row in similar_groups(exact_deduped)}
    assert_rows_equal(
        fuzzy_deduped,
        [row for row in exact_deduped if row.doc_id in representative_ids],
    )
    assert len(filtered) > len(exact_deduped) > len(fuzzy_deduped)
    assert set(mixed) < set(fuzzy_deduped) and max(Counter(mixed).values()) == 2
    expected_hashes = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in mixed
    ]
    assert_rows_equal(tokens_df.select("doc_id", "decoded_sha256"), expected_hashes)
    assert_rows_equal(corpus_pipeline.run(spark, corpus_dir), tokens_df)


def test_each_stage_handles_edge_case_rows(spark, corpus_dir, tokenizer_dir):
    docs_df = make_documents_df(
        spark, [(*row, None) for row in EDGE_CASE_ROWS], ("doc_id", "text", "source")
    )
    *stage_dfs, tokens_df = (
        materialize(stage(spark, docs_df, corpus_dir))
        for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert tokens_df.count() == len(EDGE_CASE_ROWS)


def test_handles_empty_input(spark, corpus_dir, tokenizer_dir):
    docs_df = make_documents_df(spark, [], ("doc_id", "text", "source"))
    assert [df.count() for df in run_stages(spark, docs_df, corpus_dir)] == [0] * 5
