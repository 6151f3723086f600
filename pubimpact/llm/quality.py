"""Quality classifier using kernel ridge regression on text statistics and isotonic calibration.

Random Fourier features approximate a Gaussian kernel, so fitting only needs the normal equations,
which each partition accumulates over its own labelled rows. All labelled rows are used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, stddev_pop

from pubimpact.llm.batches import list_array
from pubimpact.llm.documents import text_or_empty
from pubimpact.llm.sums import sum_partitions
from pubimpact.llm.text_statistics import STATISTICS, compute_text_statistics
from pubimpact.operators.relational import broadcast_if_small
from pubimpact.sources.folders import Scratch

# Ridge scores are binned on this grid for calibration; out-of-range scores go to the end bins.
_CALIBRATION_GRID = np.linspace(-0.5, 1.5, 2001)

# Floor on the standard deviation, so standardization does not blow up near-constant features.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map that approximates a Gaussian kernel, plus an intercept term."""

    center: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.center) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and a monotonic calibration curve from score `knots` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of text statistics."""
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )


def compute_document_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `statistics` of the full text for each row."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return list_array(
            compute_text_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        )

    return docs.select("doc_id", extract_features(text_or_empty()).alias("statistics"))


def compute_labelled_features(docs: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute training features, skipping unlabelled documents if the labels can be broadcast."""
    labelled_ids_df = broadcast_if_small(labels_df.select("doc_id"))
    return compute_document_features(
        docs
        if labelled_ids_df is None
        else docs.join(labelled_ids_df, "doc_id", "left_semi")
    )


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    num_frequencies: int = 128,
    bandwidth: float = 4.0,
    ridge_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the documents in `features_df` whose `quality` in `labels_df` is 0 or 1.

    `bandwidth` is the kernel width in feature standard deviations. Other label values and null IDs
    are ignored, and multiple labels for one ID are averaged. With only one class the model always
    predicts that class, and with no labels it always predicts 0.5.
    """
    valid_labels_df = labels_df.filter(col("quality").isin(0, 1))
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
        avg("quality").alias("label")
    )
    with Scratch(features_df.sparkSession, "quality") as scratch:
        train_df = scratch.table(
            features_df.join(mean_labels_df, "doc_id").select("statistics", "label")
        )
        mean, stddev = _compute_mean_and_stddev(train_df)
        directions = np.random.default_rng(seed).normal(
            size=(len(STATISTICS), num_frequencies)
        )
        feature_map = FourierFeatures(mean, directions / (bandwidth * stddev[:, None]))
        num_features = 2 * num_frequencies + 1

        def compute_normal_equations(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for statistics, labels in _to_training_arrays(batches):
                features = feature_map(statistics)
                yield features.T @ np.column_stack([features, labels])

        equations = sum_partitions(
            train_df, compute_normal_equations, (num_features, num_features + 1)
        )
        # Avoid `inv`: its multithreaded LU can deadlock after a fork, such as when launching Spark.
        inverse = np.linalg.pinv(
            equations[:, :-1] + ridge_penalty * np.eye(num_features), hermitian=True
        )
        weights = inverse @ equations[:, -1]

        def compute_calibration_histograms(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for statistics, labels in _to_training_arrays(batches):
                # Calibrate on leave-one-out scores, which behave like scores of unseen texts.
                features = feature_map(statistics)
                leverage = np.einsum("ij,ij->i", features @ inverse, features)
                loo_scores = (features @ weights - leverage * labels) / (1 - leverage)
                bins = np.searchsorted(_CALIBRATION_GRID[:-1], loo_scores)
                yield np.stack(
                    [
                        np.bincount(bins, row_weights, len(_CALIBRATION_GRID))
                        for row_weights in (None, labels)
                    ]
                )

        counts, positives = sum_partitions(
            train_df, compute_calibration_histograms, (2, len(_CALIBRATION_GRID))
        )
    return QualityModel(
        feature_map, weights, *fit_isotonic_curve(_CALIBRATION_GRID, counts, positives)
    )


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] for each row, including duplicates and empty texts."""

    @arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(statistics)))

    return features_df.select("doc_id", score("statistics").alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the full rows whose text scores at least `threshold`, without a shuffle."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(compute_text_statistics(texts)))

    return docs.filter(score(text_or_empty()) >= threshold)


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators; return each pool's mean score and positive rate, both rising."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, positives, scores * counts])[counts > 0]:
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    if not pools:
        return np.zeros(1), np.full(1, 0.5)
    counts, positives, score_sums = np.transpose(pools)
    return score_sums / counts, positives / counts


def _compute_mean_and_stddev(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    feature_cols = [col("statistics")[index] for index in range(len(STATISTICS))]
    moments_df = train_df.agg(
        array(*map(avg, feature_cols)), array(*map(stddev_pop, feature_cols))
    )
    mean, stddev = np.nan_to_num(np.array(moments_df.head(), float))
    return mean, np.maximum(stddev, _MIN_STDDEV)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _to_training_arrays(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        (_to_feature_matrix(batch["statistics"]), batch["label"].to_numpy())
        for batch in batches
    )
