"""Incremental processing: track parsed input and up-to-date output so reruns can skip them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    col,
    expr,
    getbit,
    isnull,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from pubimpact.operators.relational import broadcast_or_salted_join
from pubimpact.sources.folders import Scratch, materialize
from pubimpact.sources.stores import AppendOnlyTable

# Number of 64-bit words in the Bloom filter of new input keys; this caps its broadcast size.
_BITMAP_WORDS = 2**20


def parse_incrementally(
    inputs: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    store_path: str,
    key_cols: Sequence[str],
    watermark_cols: Sequence[str],
    before_commit: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Return the result of `parse(inputs)`, parsing only rows not yet recorded in `store_path`.

    `key_cols` identify an input row without its payload, and `parse` must preserve them.
    `watermark_cols` are the key columns that tend to increase in later input, which lets the scan
    skip old files. `before_commit` is called with the newly parsed rows and their run ID before
    the run is committed.
    """
    spark = inputs.sparkSession
    key_struct = struct(*key_cols).alias("identity")
    parsed = parse(inputs)
    input_keys = inputs.select(key_struct)
    schema_ddl = ", ".join(map(" ".join, parsed.dtypes))
    store = AppendOnlyTable(spark, store_path, f"{schema_ddl}, part string", ["part"])

    def read_partition(
        partition: str, run_ids: Sequence[int] | None = None
    ) -> DataFrame:
        return (
            store.read(run_ids).filter(col("part") == partition).select(parsed.columns)
        )

    def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_struct)
            .join(keys_df, "identity", "semi")
            .drop("identity")
        )

    def commit_run(df: DataFrame, keys_df: DataFrame) -> None:
        # An input may parse to zero rows, so store the input keys alongside the parsed rows.
        seen_keys = keys_df.select("identity.*", lit("seen").alias("part"))
        combined = df.withColumn("part", lit("parsed")).unionByName(
            seen_keys, allowMissingColumns=True
        )
        run_id = store.write_run(combined)
        if before_commit:
            before_commit(read_partition("parsed", [run_id]), run_id)
        store.complete(run_id)

    if not store.runs():
        commit_run(parsed, input_keys)
        return read_partition("parsed")
    with Scratch(spark, "unseen") as scratch:
        new_keys = scratch.table(
            input_keys.join(
                read_partition("seen").select(key_struct), "identity", "anti"
            )
        )
        if not new_keys.isEmpty():
            commit_run(
                filter_by_keys(
                    parse(
                        _prefilter_inputs(inputs, key_struct, new_keys, watermark_cols)
                    ),
                    new_keys,
                ),
                new_keys,
            )
    return filter_by_keys(read_partition("parsed"), input_keys)


def _prefilter_inputs(
    inputs: DataFrame,
    key_struct: Column,
    keys_df: DataFrame,
    watermark_cols: Sequence[str],
) -> DataFrame:
    """Filter `inputs` to the keys in `keys_df` without shuffling it; may keep rare false positives."""
    # Collect as strings so that timezone-naive timestamps round-trip in any session time zone.
    lower_bounds = (
        keys_df.select("identity.*")
        .agg(*[F.min(name).cast("string") for name in watermark_cols])
        .first()
    )
    dtypes = dict(inputs.dtypes)
    predicates = [
        col(name) >= lit(bound).cast(dtypes[name])
        for name, bound in zip(watermark_cols, lower_bounds)
    ]
    predicates.append(reduce(and_, map(isnull, watermark_cols)))

    def hash_to_bit_position(value: Column) -> dict[str, Column]:
        hashed = xxhash64(value)
        return {
            "word": pmod(shiftright(hashed, 6), _BITMAP_WORDS),
            "bit": pmod(hashed, 64),
        }

    keys_by_word = keys_df.withColumns(hash_to_bit_position(col("identity"))).groupBy(
        "word"
    )
    bitmap = keys_by_word.agg(bit_or(expr("shiftleft(1L, int(bit))")).alias("bits"))
    candidates = inputs.filter(reduce(or_, predicates)).withColumns(
        hash_to_bit_position(key_struct)
    )
    matched = candidates.join(broadcast(bitmap), "word").filter(
        getbit("bits", "bit") == 1
    )
    return matched.select(inputs.columns)


class ProgressTracker:
    """Track which units of work in `output_path`, such as years, are incomplete or stale.

    `inputs` must have distinct rows containing `unit_cols` and the columns that identify an input.
    A unit is checkpointed, with a fingerprint of those rows, only after it has been written. It is
    therefore rewritten after an interrupted run, and whenever inputs are added or removed, even if
    none remain.
    """

    def __init__(
        self, output_path: str, inputs: DataFrame, unit_cols: Sequence[str]
    ) -> None:
        fingerprint = bit_xor(xxhash64(*inputs.columns)).alias("fingerprint")
        pending_df = inputs.groupBy(*unit_cols).agg(fingerprint)
        self._written = AppendOnlyTable(
            pending_df.sparkSession, f"{output_path}_written", pending_df.schema.toDDL()
        )
        self._first_run = not self._written.runs()
        if not self._first_run:
            latest_fingerprint = max_by("fingerprint", "run").alias("written")
            joined = pending_df.join(
                self._written.read().groupBy(*unit_cols).agg(latest_fingerprint),
                list(unit_cols),
                "full",
            )
            pending_df = joined.filter(
                ~col("fingerprint").eqNullSafe(col("written"))
            ).drop("written")
        self._due = materialize(pending_df)
        self.pending_units = self._due.select(*unit_cols)

    def is_complete(self) -> bool:
        """Return whether a previous run exists and no units are pending."""
        return not self._first_run and self._due.isEmpty()

    def pending(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows that belong to pending units."""
        if self._first_run:
            return df
        units = self.pending_units
        return broadcast_or_salted_join(df, units, units.columns).select(df.columns)

    def record(self) -> None:
        """Checkpoint all pending units as written."""
        self._written.append(self._due)
