"""Column expressions for computing and aggregating paper impact scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide

SCORE_DECIMALS = 4

# Maps each count column used in the score to the maximum column that normalizes it.
MAX_COLUMN_BY_COUNT = {
    "citation_count": "max_citations",
    "ref_count": "max_refs",
    "author_count": "max_authors",
}


@dataclass(frozen=True)
class Weights:
    """Impact score weights, applied after each count is normalized to 0..10 by its maximum."""

    citations: float = 0.4
    references: float = 0.2
    authors: float = 0.1


DEFAULT_WEIGHTS = Weights()


def impact_score(weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Compute a paper's impact score from its normalized counts and source weight.

    Returns null if any input is null or any maximum is 0.
    """

    def normalize(count_col: str) -> Column:
        return try_divide(count_col, MAX_COLUMN_BY_COUNT[count_col]) * 10

    weighted_sum = (
        weights.citations * normalize("citation_count")
        + weights.references * normalize("ref_count")
        + weights.authors * normalize("author_count")
    )
    return F.round(col("source_weight") * weighted_sum, SCORE_DECIMALS)


def sum_scores(score_col: str) -> Column:
    """Sum 4-decimal scores in fixed point so the result does not depend on row order."""
    scale = 10**SCORE_DECIMALS
    return F.sum(rint(col(score_col) * scale)) / scale
