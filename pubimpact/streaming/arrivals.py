"""Incremental ingestion of record files into a store holding the latest version of each record.

Each micro-batch only appends one deduplicated row per record to an arrival log. The log is merged
into the store after the stream is drained, so processing a large backlog adds a single run to the
store, and no streaming state grows with the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from pubimpact.functions import record_fields as fields
from pubimpact.operators.records import VERSION_ORDER, extract_record_versions
from pubimpact.operators.relational import deduplicate_by_key
from pubimpact.sources.folders import list_partition_dirs
from pubimpact.sources.stores import AppendOnlyTable, KeyedTable
from pubimpact.streaming.drain import drain_foreach_batch, write_epoch
from pubimpact.workspace import Workspace

# In the store, `epoch` is the last micro-batch that delivered the record.
_ARRIVAL_SCHEMA = (
    "record_id string, file_path string, batch_year int, modified_at timestamp_ntz, "
    "doi string, title string, deliveries bigint, epoch bigint"
)


def get_record_store(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Return the table of current records, keyed by `record_id`."""
    return KeyedTable(
        AppendOnlyTable(spark, workspace.current_records, _ARRIVAL_SCHEMA),
        ["record_id"],
    )


def track_records(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert a stream of record files into the store and return all current records.

    A late-arriving older version does not overwrite the record, but still counts in `deliveries`.
    """
    spark = files.sparkSession

    def append_to_log(versions: DataFrame, epoch: int) -> None:
        latest_versions = deduplicate_by_key(
            versions, ["record_id"], VERSION_ORDER, deliveries=count("*")
        )
        write_epoch(latest_versions, epoch, workspace.record_arrivals)

    versions = extract_record_versions(
        files, doi=fields.DOI.text(), title=fields.TITLE.text()
    )
    drain_foreach_batch(
        versions, append_to_log, workspace.checkpoint("current_records")
    )
    store = get_record_store(spark, workspace)
    _merge_log(store, workspace.record_arrivals)
    return store.read().drop("epoch")


def _merge_log(store: KeyedTable, log_path: str) -> None:
    # Merges are atomic, so the highest epoch in the store's last run is the last one merged.
    spark = store.log.spark
    last_run = store.log.read(store.log.runs()[-1:])
    last_merged_epoch = last_run.agg(coalesce(F.max("epoch"), lit(-1))).first()[0]
    epoch_dirs = list_partition_dirs(spark, log_path, "epoch")
    pending_dirs = [
        path for epoch, path in epoch_dirs.items() if int(epoch) > last_merged_epoch
    ]
    if not pending_dirs:
        return
    arrivals = (
        spark.read.schema(_ARRIVAL_SCHEMA)
        .option("basePath", log_path)
        .parquet(*pending_dirs)
    )
    if arrivals.isEmpty():
        return
    combined = arrivals.unionByName(
        store.read().join(arrivals, "record_id", "left_semi")
    )
    aggregations = {"deliveries": F.sum("deliveries"), "epoch": F.max("epoch")}
    store.merge(
        deduplicate_by_key(combined, ["record_id"], VERSION_ORDER, **aggregations)
    )
