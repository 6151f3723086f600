"""Mix sources to target weights using Efraimidis-Spirakis weighted sampling.

Each source first contributes as many full epochs as fit in its target. For the remainder, its
documents get exponential sampling keys scaled by quality and are selected in key order until the
word budget is reached. Running totals are computed over range partitions, so a source with most of
the rows does not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    log,
    log1p,
    nanvl,
    regexp_extract_all,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from pubimpact.llm.documents import WORD_PATTERN, row_key, replicate_rows, text_or_empty
from pubimpact.llm.ordering import with_running_totals
from pubimpact.operators.relational import broadcast_or_salted_join
from pubimpact.sources.folders import Scratch, materialize

# Null-safe join and sort key for a source: orders by code point, with the null source last.
_SOURCE_KEY_COLUMNS = ["unnamed", "name"]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weights` is either a mapping from source to weight (0 for unlisted sources) or a sequence that
    is cycled over the sorted sources. The total word budget is `volume` times the corpus's word
    count. Each source is capped at `max_epochs` times its own word count, and any shortfall is
    redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its amounts may be negative"
            )


def lexical_diversity() -> Column:
    """Return a cheap quality weight of at most 1: log1p(distinct words) / log1p(total words)."""

    def log_type_token_ratio(words: Column) -> Column:
        return try_divide(log1p(F.size(array_distinct(words))), log1p(F.size(words)))

    return log_type_token_ratio(
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)
    )


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `row_key` for each row.
    Sizes are word counts, and `taken` is `copies` times `size`. Documents are never split: one that
    crosses a target is included if at least half of it fits. A higher `quality` makes a document
    more likely to be in the final partial epoch; a null, NaN or non-positive value ranks it last.

    A null source is treated as its own source. Documents with no words are never selected, and
    duplicate rows are counted separately. The result is deterministic for the same rows and config.
    Empty input yields empty output.
    """
    weight = lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
    uniform = (
        shiftrightunsigned(xxhash64("row_key", lit(config.seed)), 12) + 0.5
    ) / 2**52
    sampling_key = when(col("quality") > 0, -log(uniform) / col("quality")).otherwise(
        float("inf")
    )
    doc_stats_df = docs.select(
        "doc_id",
        col("source").isNull().alias("unnamed"),
        coalesce("source", lit("")).alias("name"),
        F.size(regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0))
        .cast("long")
        .alias("size"),
        weight.alias("quality"),
        row_key("source"),
    )
    with Scratch(docs.sparkSession, "mix") as scratch:
        keyed_df = scratch.table(doc_stats_df.withColumn("draw", sampling_key))
        cumulative_df = with_running_totals(
            keyed_df,
            [*_SOURCE_KEY_COLUMNS, "draw", "row_key"],
            scratch,
            end=col("size"),
        )
        size = col("size")
        target = col("target")
        source_size = col("source_size")
        full_epochs = floor(try_divide(target, source_size))
        in_partial_epoch = (
            col("end") - col("source_start") - size / 2
            <= target - full_epochs * source_size
        )
        copies = when(size > 0, full_epochs + in_partial_epoch.cast("long")).otherwise(
            0
        )
        return materialize(
            broadcast_or_salted_join(
                cumulative_df,
                _compute_source_targets(keyed_df, config, scratch),
                _SOURCE_KEY_COLUMNS,
            )
            .withColumns({"taken": copies * size, "copies": copies})
            .select(
                "doc_id", "size", "source_size", "target", "taken", "copies", "row_key"
            )
        )


def mix_sources(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return full rows of `docs`, each replicated by its copy count from `plan_mix`."""
    plan_df = plan_mix(docs, config, quality)
    return replicate_rows(
        docs, plan_df.groupBy("row_key").agg(F.sum("copies").alias("copies")), "source"
    )


def _compute_source_targets(
    doc_stats_df: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Return each source's `source_size`, `target` and cumulative word offset `source_start`."""
    size = col("source_size")
    sources_df = scratch.table(
        doc_stats_df.groupBy(*_SOURCE_KEY_COLUMNS).agg(
            F.sum("size").alias("source_size")
        )
    )
    sources_df = with_running_totals(
        sources_df, _SOURCE_KEY_COLUMNS, scratch, number=lit(1), end=size
    )
    sources_df = scratch.table(sources_df.withColumn("weight", _source_weight(config)))
    max_words = size * float(config.max_epochs)

    # Water-filling: each source that hits its cap raises the words per unit weight for the others.
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = max_words <= words_per_weight * col("weight")
        remaining_words = F.sum(size) * config.volume - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_rate_col = try_divide(remaining_words, uncapped_weight)
        num_capped, next_rate = sources_df.agg(
            count_if(is_capped), next_rate_col
        ).head()
        if next_rate is None or num_capped == prev_num_capped:
            break
        words_per_weight = max(words_per_weight, next_rate)
        prev_num_capped = num_capped
    target = least(max_words, words_per_weight * col("weight")).alias("target")
    return sources_df.select(
        *_SOURCE_KEY_COLUMNS, size, target, (col("end") - size).alias("source_start")
    )


def _source_weight(config: MixConfig) -> Column:
    if not isinstance(config.weights, Mapping):
        weight_cycle = [float(weight) for weight in config.weights]
        return lit(weight_cycle)[(col("number") - 1) % len(weight_cycle)]
    source = when(~col("unnamed"), col("name"))
    weight_cases = [
        when(source.eqNullSafe(name), weight) for name, weight in config.weights.items()
    ]
    return coalesce(*weight_cases, lit(0.0))
