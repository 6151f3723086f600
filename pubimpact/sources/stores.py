"""Incremental Parquet tables with atomic commits, so interrupted runs expose no partial writes.

Each table supports a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from pubimpact.operators.relational import bloom_filter_join
from pubimpact.sources.folders import list_child_names, create_marker
from pubimpact.sources.tables import create_empty_df, get_partition_values

# Commit marker suffix for a full snapshot, which supersedes all earlier runs.
_COMMIT_MARKER = ".whole"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table in which a run's rows become visible only after the run is committed."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def runs(self) -> list[int]:
        """Return the sorted numbers of the committed runs, starting at the latest snapshot."""
        markers = list_child_names(self.spark, f"{self.path}/_completed")
        is_snapshot = {
            int(name.removesuffix(_COMMIT_MARKER)): name.endswith(_COMMIT_MARKER)
            for name in markers
        }
        base_run = max((run for run in is_snapshot if is_snapshot[run]), default=0)
        return sorted(run for run in is_snapshot if run >= base_run)

    def read(self, runs: Sequence[int] | None = None) -> DataFrame:
        """Read `runs` (default: all active runs), with the run number in the `run` column."""
        schema = f"{self.schema}, run int"
        run_dirs = [
            f"{self.path}/run={run}" for run in (self.runs() if runs is None else runs)
        ]
        if not run_dirs:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*run_dirs)
        )

    def append(self, df: DataFrame, whole: bool = False) -> None:
        """Write and commit a run. If `whole`, it is a snapshot that supersedes earlier runs."""
        self.complete(self.write_run(df), whole)

    def write_run(self, df: DataFrame) -> int:
        """Write the next run, overwriting any uncommitted attempt, and return its number."""
        run = max(self.runs(), default=-1) + 1
        df.write.parquet(f"{self.path}/run={run}", "overwrite", list(self.partition_by))
        return run

    def complete(self, run: int, whole: bool = False) -> None:
        """Commit a written run, making it visible to readers."""
        create_marker(
            self.spark, f"{self.path}/_completed/{run}{_COMMIT_MARKER * whole}"
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key: the base run of `log` plus later upserts.

    A merge writes only the incoming rows, once. Read cost grows with the accumulated changes until
    `compact` merges them into a new snapshot.
    """

    log: AppendOnlyTable
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame if nothing has been written."""
        runs, keys = self.log.runs(), list(self.keys)
        base_df = self.log.read(runs[:1]).drop("run")
        if len(runs) <= 1:
            return base_df
        changes_df = latest_df = self.log.read(runs[1:])
        if len(runs) > 2:
            latest_values = max_by(struct(*base_df.drop(*keys).columns), "run").alias(
                "values"
            )
            latest_df = (
                changes_df.groupBy(*keys).agg(latest_values).select(*keys, "values.*")
            )
        unchanged_df = bloom_filter_join(base_df, changes_df, keys, "left_anti")
        return unchanged_df.unionByName(latest_df.drop("run")).select(base_df.columns)

    def load(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in `df`, which must have one row per key."""
        if self.log.runs() and self.log.partition_by:
            partition_column = self.log.partition_by[0]
            retained_df = self.read().filter(
                ~col(partition_column).isin(get_partition_values(df, partition_column))
            )
            df = retained_df.unionByName(df)
        self.log.append(df, whole=True)

    def merge(self, df: DataFrame) -> None:
        """Atomically upsert `df`, which must have one row per key."""
        self.log.append(df)

    def compact(self) -> None:
        """Rewrite the current rows as one snapshot. Earlier run directories can then be expired."""
        if len(self.log.runs()) > 1:
            self.log.append(self.read(), whole=True)
