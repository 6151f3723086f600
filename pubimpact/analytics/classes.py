"""Rankings and comparisons of subject classes, based on their papers and score series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    col,
    count_if,
    desc,
    lag,
    try_divide,
    when,
)

from pubimpact.functions.periods import quarter_index
from pubimpact.functions.scores import SCORE_DECIMALS
from pubimpact.operators.pairs import count_code_pairs
from pubimpact.operators.papers import PAPER_KEY, explode_distinct_classes, with_period
from pubimpact.operators.relational import (
    broadcast_or_salted_join,
    top_k_per_key,
    value_at_rank,
    build_value_histogram,
)
from pubimpact.operators.series import PERIOD
from pubimpact.sources.folders import materialize

# Papers are compared with those of the same class and year.
PEER_GROUP_COLUMNS = ("class_code", "pub_year")

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _explode_peer_groups(papers: DataFrame, value_col: str) -> DataFrame:
    return explode_distinct_classes(
        with_period(papers.dropna(subset=["public_date", value_col]))
    )


def get_top_papers(scored_papers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` papers by score per class and year, breaking ties by smallest id."""
    sort_order = [desc("score"), asc("paper_id"), asc("batch")]
    top_papers = top_k_per_key(
        _explode_peer_groups(scored_papers, "score"), PEER_GROUP_COLUMNS, sort_order, k
    )
    return top_papers.select(
        *PEER_GROUP_COLUMNS, "place", *PAPER_KEY, "score", "citation_count"
    )


def compute_citation_percentiles(papers: DataFrame) -> DataFrame:
    """Compute the citation percentile rank and ratio to the peer mean, per paper and class.

    The percentile rank is the fraction of the peer group with strictly fewer citations.
    """
    join_keys = [*PEER_GROUP_COLUMNS, "citation_count"]
    paper_classes = materialize(
        _explode_peer_groups(papers, "citation_count").select(*PAPER_KEY, *join_keys)
    )
    citations = col("citation_count")
    peer_mean = F.sum(citations * col("frequency")).over(
        Window.partitionBy(*PEER_GROUP_COLUMNS)
    ) / col("total")
    percentiles = build_value_histogram(
        paper_classes, PEER_GROUP_COLUMNS, "citation_count"
    ).select(
        *join_keys,
        (col("below") / col("total")).alias("share_below"),
        try_divide(citations, peer_mean).alias("relative_citations"),
    )
    joined = broadcast_or_salted_join(paper_classes, percentiles, join_keys)
    return joined.select(*paper_classes.columns, "share_below", "relative_citations")


def compute_citation_quantiles(
    papers: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Compute exact citation quantiles per class and year.

    Citation counts have low cardinality, so an exact histogram is as compact as a quantile sketch.
    """
    histogram = build_value_histogram(
        _explode_peer_groups(papers, "citation_count"),
        PEER_GROUP_COLUMNS,
        "citation_count",
    )
    return histogram.groupBy(*PEER_GROUP_COLUMNS).agg(
        F.sum("frequency").alias("paper_count"),
        *[
            value_at_rank("citation_count", probability * col("total")).alias(name)
            for name, probability in quantiles.items()
        ],
    )


def compute_class_overlaps(scored_papers: DataFrame) -> DataFrame:
    """Compute shared paper count, shared score and Jaccard similarity for co-occurring classes."""
    pairs = count_code_pairs(
        scored_papers.select(array_distinct("classes").alias("codes"), "score"), "score"
    )
    union_size = col("rows_a") + col("rows_b") - col("shared")
    return pairs.select(
        col("code_a").alias("class_a"),
        col("code_b").alias("class_b"),
        col("shared").alias("shared_papers"),
        F.round("score", SCORE_DECIMALS).alias("shared_score"),
        (col("shared") / union_size).alias("overlap"),
    )


def get_top_classes(dense_series: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` classes by cumulative score per quarter, with their previous rank.

    Avoids ranking all classes: a top class's previous rank is one plus the number of classes that
    outranked it in the previous quarter, which takes `k` comparisons per row of the dense series.
    """
    score = F.round("cumulative_score", SCORE_DECIMALS)
    quarterly_scores = dense_series.select(
        "class_code",
        *PERIOD,
        quarter_index(*map(col, PERIOD)).alias("quarter"),
        score.alias("cumulative_score"),
        lag(score)
        .over(Window.partitionBy("class_code").orderBy(*PERIOD))
        .alias("score_before"),
    )
    sort_order = [desc("cumulative_score"), asc("class_code")]
    top_classes = materialize(top_k_per_key(quarterly_scores, PERIOD, sort_order, k))
    previous_scores = quarterly_scores.select(
        (col("quarter") + 1).alias("quarter"),
        col("class_code").alias("rival"),
        col("cumulative_score").alias("rival_score"),
    )
    score_diff = col("rival_score") - col("score_before")
    ranks_higher = (score_diff > 0) | (
        (score_diff == 0) & (col("rival") < col("class_code"))
    )
    # Safe to broadcast: `top_classes` has at most k rows per quarter in the series' range.
    previous_ranks = (
        previous_scores.join(broadcast(top_classes), "quarter")
        .groupBy("quarter", "place")
        .agg((count_if(ranks_higher) + 1).alias("previous_place"))
    )
    return top_classes.join(previous_ranks, ["quarter", "place"], "left").select(
        *PERIOD, "place", "class_code", "cumulative_score", "previous_place"
    )


def compute_yearly_growth(yearly_scores: DataFrame) -> DataFrame:
    """Compute each class's share of the yearly total score and its year-over-year growth."""
    class_window = Window.partitionBy("class_code").orderBy("pub_year")
    is_consecutive_year = lag("pub_year").over(class_window) + 1 == col("pub_year")
    previous_score = when(is_consecutive_year, lag("total_score").over(class_window))
    lagged_scores = materialize(
        yearly_scores.withColumn("previous_score", previous_score)
    )
    year_totals = lagged_scores.groupBy("pub_year").agg(
        F.sum("total_score").alias("year_total")
    )
    return broadcast_or_salted_join(lagged_scores, year_totals, ["pub_year"]).select(
        *yearly_scores.columns,
        try_divide("total_score", "year_total").alias("year_share"),
        "previous_score",
        try_divide("total_score", "previous_score").alias("growth_factor"),
    )
