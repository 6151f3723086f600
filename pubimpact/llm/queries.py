"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size

from pubimpact.llm import bpe, quality
from pubimpact.llm.documents import in_fold
from pubimpact.llm.embedding_dedup import find_embedding_near_duplicates
from pubimpact.llm.exact_dedup import find_exact_duplicates
from pubimpact.llm.jaccard_join import find_jaccard_components
from pubimpact.llm.lm_scoring import score_documents
from pubimpact.llm.mixing import MixConfig, lexical_diversity, plan_mix
from pubimpact.llm.sharding import assign_shards
from pubimpact.llm.suffix_dedup import remove_duplicate_substrings
from pubimpact.llm.vocabulary import get_tokenizer_path
from pubimpact.sources.folders import materialize

QUALITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
LANGUAGE_MODEL_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 8
MIX_RECIPE = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)

# DuckDB equivalent of `exact_duplicate_groups`.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the third held out to evaluate the quality classifier."""
    return read_corpus_table(spark, data_dir, "labels").filter(~in_fold(QUALITY_FOLDS))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group and mark the largest ID as kept."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir), keep="largest"
    ).drop("row_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    features_df = materialize(
        quality.compute_document_features(read_corpus_table(spark, data_dir))
    )
    model = quality.fit_quality_model(features_df, training_labels(spark, data_dir))
    return quality.score_quality(features_df, model).select(
        "doc_id",
        in_fold(QUALITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(
        read_corpus_table(spark, data_dir), MIX_RECIPE, lexical_diversity()
    ).drop("row_key")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards of nearly equal byte size."""
    return assign_shards(read_corpus_table(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return find_jaccard_components(read_corpus_table(spark, data_dir)).drop("row_key")


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity threshold of 0.9."""
    return find_embedding_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(LANGUAGE_MODEL_FOLDS)
    return score_documents(
        docs, is_held_out, get_tokenizer_path(LANGUAGE_MODEL_RANK_FILE)
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    return compute_round_trip_digests(read_corpus_table(spark, data_dir))


def compute_round_trip_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode `docs`, and report `n_tokens`, `ids_sha256` and `decoded_sha256`."""
    tokenizer = bpe.ByteBpeTokenizer.from_file(get_tokenizer_path(BPE_TOKENIZER_FILE))
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        (length("packed") / 4).cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return removal counts and a digest of the kept text."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
