"""Quarantine unreadable files and summarize the input rejected by a workspace's jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, explode, lit

from pubimpact.sources.folders import exists
from pubimpact.sources.raw_files import find_skipped_files
from pubimpact.sources.tables import create_empty_df
from pubimpact.workspace import Workspace

logger = logging.getLogger(__name__)

# Quarantine file format for each kind of input.
_FORMAT_BY_KIND = {
    "files": "parquet",
    "records": "parquet",
    "deliveries": "parquet",
    "cards": "json",
    "articles": "parquet",
    "listings": "parquet",
    "messages": "parquet",
}

# Message rows have one reason per dead letter in `letters`; other rows have a single `reason`.
_REASONS_SCHEMA = "reason string, letters array<struct<reason: string>>"


def quarantine_unreadable_files(
    spark: SparkSession, input_dir: str, table_name: str, workspace: Workspace
) -> None:
    """Record paths in `input_dir` unreadable as `table_name` in the quarantine, and warn if any."""
    path = f"{workspace.quarantine('files')}/input={table_name}"
    find_skipped_files(spark, input_dir, table_name).write.parquet(path, "overwrite")
    if count := spark.read.parquet(path).count():
        logger.warning(
            "%d files or folders in %s are not read; see %s", count, input_dir, path
        )


def summarize(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Return the `count` of quarantined items by input `kind` and `reason`."""
    items = create_empty_df(spark, "kind string, reason string")
    for kind, file_format in _FORMAT_BY_KIND.items():
        if exists(spark, path := workspace.quarantine(kind)):
            quarantined = spark.read.load(path, file_format, _REASONS_SCHEMA)
            reasons = explode(coalesce("letters.reason", array("reason")))
            items = items.union(quarantined.select(lit(kind), reasons))
    return items.groupBy("kind", "reason").count()
