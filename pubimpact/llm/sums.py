"""Element-wise summation of NumPy arrays computed per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_partitions(
    df: DataFrame,
    compute_terms: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: int | tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of `shape` that `compute_terms` yields for each partition's batches.

    Each task computes a partial sum and Spark aggregates these element-wise, so the driver
    collects a single array regardless of the number of partitions.
    """

    def compute_partial_sum(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = sum(compute_terms(batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(values)
        yield pa.record_batch({"place": indices, "value": values[indices]})

    partial_sums = df.mapInArrow(compute_partial_sum, "place long, value double")
    summed = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[summed["place"].to_numpy()] = summed["value"].to_numpy()
    return total
