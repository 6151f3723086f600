"""Helpers for locating tokenizer files and splitting off frequent words for broadcast joins."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length

# Only words up to this length count as frequent, which bounds the broadcast size.
MAX_FREQUENT_WORD_BYTES = 32


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of the file `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def split_by_frequency(
    words: DataFrame, max_frequent: int
) -> tuple[DataFrame, DataFrame]:
    """Split `words` into at most `max_frequent` short words with the highest `count`, and the rest.

    The first DataFrame holds the hot keys of any join on `word` and is meant to be broadcast.
    """
    is_short = octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    cumulative_words = (
        F.sum(count("*")).over(Window.orderBy(desc("count"))).alias("as_frequent")
    )
    cumulative_histogram = words.filter(is_short).groupBy("count").agg(cumulative_words)
    count_cutoff = (
        cumulative_histogram.filter(col("as_frequent") > max_frequent)
        .agg(F.max("count"))
        .head()[0]
        or 0
    )
    is_frequent = is_short & (col("count") > count_cutoff)
    return words.filter(is_frequent), words.filter(~is_frequent)
