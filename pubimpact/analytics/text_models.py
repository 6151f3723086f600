"""Text models over index records: subject classification and topic clustering."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    exists,
    explode,
    get,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    unwrap_udt,
    when,
)

from pubimpact.functions import record_fields as fields
from pubimpact.functions.scores import SCORE_DECIMALS, sum_scores
from pubimpact.operators.papers import with_period
from pubimpact.operators.records import build_current_papers, current_records
from pubimpact.operators.relational import broadcast_or_salted_join, top_k_per_key
from pubimpact.operators.scoring import score_papers
from pubimpact.operators.series import PERIOD
from pubimpact.schemas import UNKNOWN_CLASS
from pubimpact.sources.folders import materialize

# About twice as many topics as there are subject classes.
NUM_TOPICS = 60

# Feature hashing bounds the model size without dropping any words from the vocabulary.
_NUM_WORD_FEATURES = 2**16
_NUM_TERM_FEATURES = 2**15

_TERMS_PER_TOPIC = 8
_SEED = 7


def _tokenize(*text_cols: Column) -> Column:
    return regexp_extract_all(
        lower(concat_ws(" ", *text_cols)), lit(r"[\p{L}\p{N}]+"), 0
    )


def suggest_classes(files_df: DataFrame, learn_before: int) -> DataFrame:
    """Predict a subject class for records that are unlabeled or from `learn_before` or later.

    Trains complement naive Bayes, which handles class imbalance, on all other records. The label
    is the first subject code and the features are the title, abstract and keyword tokens. Tokens
    are deduplicated per record so that very long abstracts do not dominate their class.
    """
    text_cols = (
        fields.TITLE.text(),
        fields.ABSTRACT.text(),
        fields.KEYWORDS.leaves("$"),
    )
    records_df = materialize(
        current_records(
            files_df,
            actual_class=get(fields.subject_codes(), 0),
            words=array_distinct(_tokenize(*text_cols)),
        )
    )
    is_training = col("actual_class").isNotNull() & (col("batch_year") < learn_before)
    training_df = records_df.filter(is_training)
    inference_df = records_df.filter(~is_training)
    if training_df.isEmpty():
        predicted_class = lit(UNKNOWN_CLASS)
    else:
        stages = [
            StringIndexer(inputCol="actual_class", outputCol="label"),
            HashingTF(
                numFeatures=_NUM_WORD_FEATURES, inputCol="words", outputCol="features"
            ),
            NaiveBayes(modelType="complement", probabilityCol="", rawPredictionCol=""),
        ]
        indexer, hasher, classifier = Pipeline(stages=stages).fit(training_df).stages
        inference_df = classifier.transform(hasher.transform(inference_df))
        predicted_class = get(lit(indexer.labels), col("prediction").cast("int"))
    return inference_df.select(
        "record_id", "actual_class", predicted_class.alias("predicted_class")
    )


def with_topics(documents_df: DataFrame, topics: int = NUM_TOPICS) -> DataFrame:
    """Cluster rows by their `words` and add `topic_id` and `top_terms` columns.

    Runs k-means with cosine distance on hashed TF-IDF vectors. Stop words are removed, but there
    is no minimum document frequency. Rows with an all-zero vector get a null topic.
    `documents_df` is scanned several times, so materialize it first.
    """
    null_topic_cols = {
        "topic_id": lit(None).cast("int"),
        "top_terms": lit(None).cast("string"),
    }
    remover = StopWordsRemover(inputCol="words", outputCol="terms", locale="en_US")
    hasher = HashingTF(
        numFeatures=_NUM_TERM_FEATURES, inputCol="terms", outputCol="counts"
    )
    tf_df = hasher.transform(remover.transform(documents_df))
    if tf_df.filter(size("terms") > 0).isEmpty():
        return documents_df.withColumns(null_topic_cols)

    tfidf_df = IDF(inputCol="counts", outputCol="features").fit(tf_df).transform(tf_df)
    vectors_df = materialize(tfidf_df.drop("counts"))
    is_nonzero = exists(unwrap_udt("features")["values"], lambda weight: weight > 0)
    if vectors_df.filter(is_nonzero).isEmpty():
        return documents_df.withColumns(null_topic_cols)

    kmeans = KMeans(
        k=topics, distanceMeasure="cosine", predictionCol="topic_id", seed=_SEED
    )
    model = kmeans.fit(vectors_df.filter(is_nonzero))
    assigned_df = materialize(
        model.transform(vectors_df.filter(is_nonzero)).drop("features")
    )
    labeled_df = broadcast_or_salted_join(
        assigned_df.drop("terms"), _get_top_terms(assigned_df, topics), ["topic_id"]
    )
    unassigned_df = (
        vectors_df.filter(~is_nonzero)
        .select(documents_df.columns)
        .withColumns(null_topic_cols)
    )
    return unassigned_df.unionByName(labeled_df)


def _get_top_terms(assigned_df: DataFrame, topics: int) -> DataFrame:
    """Return each topic's top terms, favoring those frequent in it and rare in other topics."""
    terms_df = assigned_df.select(
        "topic_id", explode(array_distinct("terms")).alias("term")
    )
    # After aggregation a term has at most one row per topic, so common terms cause no window skew.
    topic_share = col("count") / F.sum("count").over(Window.partitionBy("term"))
    weight = col("count") * log(topics * topic_share)
    weighted_df = (
        terms_df.groupBy("topic_id", "term").count().withColumn("weight", weight)
    )
    top_terms_df = top_k_per_key(
        weighted_df, ["topic_id"], [desc("weight"), asc("term")], _TERMS_PER_TOPIC
    )
    ranked_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms_df.groupBy("topic_id").agg(
        array_join(ranked_terms, " ").alias("top_terms")
    )


def compute_topic_impact(
    files_df: DataFrame, citation_counts_df: DataFrame, topics: int = NUM_TOPICS
) -> DataFrame:
    """Aggregate paper count, total score and cumulative score by topic and quarter.

    Each current accepted record is counted once. Papers with no informative terms get a null
    topic. Undated papers get a null quarter and are excluded from the cumulative score.
    """
    words = _tokenize(fields.TITLE.text(), fields.ABSTRACT.text())
    papers_df = materialize(
        build_current_papers(files_df, citation_counts_df, words=words)
    )
    scored_df = with_period(score_papers(papers_df, scope=["batch_year"]))
    totals_df = (
        with_topics(scored_df.select(*PERIOD, "score", "words"), topics)
        .groupBy("topic_id", "top_terms", *PERIOD)
        .agg(count("*").alias("paper_count"), sum_scores("score").alias("total_score"))
    )
    dated_score = when(col("pub_year").isNotNull(), coalesce("total_score", lit(0.0)))
    running_total = F.sum(dated_score).over(
        Window.partitionBy("topic_id").orderBy(*PERIOD)
    )
    return totals_df.withColumn(
        "cumulative_score", F.round(running_total, SCORE_DECIMALS)
    )
