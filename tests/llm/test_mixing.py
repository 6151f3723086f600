import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pubimpact.llm import queries
from pubimpact.llm.mixing import MixConfig, lexical_diversity, mix_sources, plan_mix
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, words
from tests.support import assert_rows_equal

COLUMNS = ("doc_id", "text", "source")
SOURCES = ["hot"] * 12 + ["", "Z", "a", "a", "Ａ", "\U0001f600", None]
ROWS = [
    (i, generate_text(i, i % 50), random.Random(i).choice(SOURCES)) for i in range(800)
]


def compute_expected_targets(source_sizes, weight_pattern=(5, 2, 1)):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda name: (name is None, name)),
            cycle(weight_pattern),
        )
    )
    capped_targets = {}
    while True:
        scale = (1.5 * sum(source_sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name, weight in weights.items()
            if scale * weight > 2 * source_sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: scale * weight for name, weight in weights.items()
            }
        capped_targets |= {
            name: 2.0 * source_sizes[name] for name in over_cap if weights.pop(name)
        }


def assert_meets_targets(plan, rows):
    plan = {row.doc_id: row for row in plan.collect()}
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    assert len(plan) == len(rows)
    assert all(plan[doc_id].size == len(words(text)) for doc_id, text, _ in rows)
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows = [plan[doc_id] for doc_id, _, name in rows if name == source]
        assert all(
            (r.source_size, r.target) == (source_sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // max(source_sizes[source], 1)
        assert all(
            r.taken in (epochs * r.size, min(epochs + 1, 2) * r.size)
            for r in source_rows
        )


def test_plan_meets_targets_regardless_of_partitioning(spark):
    rows = [*ROWS, (-1, None, "empty")]
    plan_df = plan_mix(
        make_documents_df(spark, rows, COLUMNS), queries.MIX_RECIPE, lexical_diversity()
    )
    assert_meets_targets(plan_df, rows)
    rerun_df = plan_mix(
        make_documents_df(spark, rows[::-1], COLUMNS, 7),
        queries.MIX_RECIPE,
        lexical_diversity(),
    )
    assert_rows_equal(rerun_df, plan_df)


def test_source_mix_query_meets_targets(spark, corpus_dir):
    rows = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet").select(*COLUMNS).collect()
    )
    assert_meets_targets(queries.source_mix(spark, corpus_dir), rows)


def test_sampling_probability_scales_with_quality(spark):
    docs_df = make_documents_df(
        spark, [(i, "word", "only") for i in range(9000)], COLUMNS
    )
    quality_group = col("doc_id") % 3
    plan_df = plan_mix(
        docs_df,
        MixConfig([1], volume=0.05),
        lit([4.0, 1.0, float("nan")])[quality_group],
    )
    sampled = dict(plan_df.groupBy(quality_group).agg(F.sum("taken")).collect())
    assert (
        sum(sampled.values()) == 450
        and 3 < sampled[0] / sampled[1] < 5
        and sampled[2] == 0
    )


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS]
    docs_df = make_documents_df(spark, [*rows, (1, "unwanted", "other")], COLUMNS)
    mixed_df = mix_sources(
        docs_df, MixConfig({None: 1, "absent": 3}, volume=9, max_epochs=3)
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        mixed_df.select(*COLUMNS), [row for row in rows if words(row[1])] * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    plan_df = plan_mix(
        make_documents_df(spark, rows, COLUMNS), queries.MIX_RECIPE
    ).drop("row_key")
    assert_rows_equal(plan_df, [(1, 0, 0, 0.0, 0, 0)] * len(rows))
