"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its result is written as Parquet to the shared directory and read back by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubimpact.llm import quality, queries
from pubimpact.llm.exact_dedup import drop_exact_duplicates
from pubimpact.llm.jaccard_join import drop_near_duplicates
from pubimpact.llm.mixing import lexical_diversity, mix_sources
from pubimpact.llm.stages import StageWriter
from pubimpact.sources.folders import removing_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and use it to filter `docs`."""
    labels = queries.training_labels(spark, sf_dir)
    model = quality.fit_quality_model(
        quality.compute_labelled_features(docs, labels), labels
    )
    return quality.filter_by_quality(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents according to the source weights."""
    return mix_sources(docs, queries.MIX_RECIPE, lexical_diversity())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return queries.compute_round_trip_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = queries.read_corpus_table(spark, sf_dir)
    previous_writer = None
    for name, stage in STAGES:
        writer = StageWriter(spark, name)
        with removing_scratch():
            docs = writer.table(stage(spark, docs, sf_dir))
        if previous_writer:
            previous_writer.remove()
        previous_writer = writer
    return docs
