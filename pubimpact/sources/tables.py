"""Read the Parquet input tables and overwrite partitions of output tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from pubimpact.schemas import TABLE_SCHEMAS
from pubimpact.sources.folders import list_child_names, exists, list_partition_dirs

# A stream processes its backlog in micro-batches of this size, each committed separately.
BYTES_PER_TRIGGER = 256 * 2**30

# Spark's directory name for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Tables whose rows are much more expensive to parse than to shuffle.
_COSTLY_TO_PARSE = set(TABLE_SCHEMAS) - {"series_rows", "subject_classes"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or directory, with its declared schema."""
    df = _scan_table(spark, data_dir, name)
    return _repartition_if_small(df, name, scan=df)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream `<data_dir>/<name>.parquet`, starting with the oldest file."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    # File streams require a directory or a glob; the braces turn a single file name into a glob.
    df = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return _repartition_if_small(df, name, scan=_scan_table(spark, data_dir, name))


def _scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _repartition_if_small(df: DataFrame, name: str, scan: DataFrame) -> DataFrame:
    """Repartition a small table evenly if most cores would otherwise be idle during parsing."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        name not in _COSTLY_TO_PARSE
        or 2 * _estimate_scan_tasks(scan, num_cores) > num_cores
    ):
        return df
    indexed_df = df.withColumn("_row", col("_metadata.row_index"))
    return indexed_df.repartition(num_cores, "_row").drop("_row")


def _estimate_scan_tasks(scan: DataFrame, num_cores: int) -> int:
    num_splits = scan.rdd.getNumPartitions()
    if num_cores / 2 < num_splits <= 2 * num_cores:
        # Each row group is read by one split, so a file with few row groups leaves splits empty.
        return scan.select(spark_partition_id()).distinct().count()
    return num_splits


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with `schema`. `limit(0)` tells the planner that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_table_or_empty(template_df: DataFrame, table_path: str) -> DataFrame:
    """Read a Parquet table with `template_df`'s schema. The result is empty if it is missing."""
    spark = template_df.sparkSession
    if not exists(spark, table_path):
        return create_empty_df(spark, template_df.schema)
    return (
        spark.read.schema(template_df.schema)
        .parquet(table_path)
        .select(template_df.columns)
    )


def get_partition_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a partition column in `df`."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def create_partition_writer(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """Create a dynamic partition overwrite writer, which commits once all rows are computed."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*columns)


def replace_partitions(
    df: DataFrame,
    table_path: str,
    column: str,
    values: Collection[object] | None = None,
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Overwrite the partitions in `values` (default: all) with `df`, keeping the others.

    Target partitions that receive no rows are truncated, so they do not retain stale data.
    """
    target_values = None if values is None else {str(value) for value in values}
    existing_dirs = list_partition_dirs(df.sparkSession, table_path, column)
    stale_dirs = [
        directory
        for value, directory in existing_dirs.items()
        if target_values is None or value in target_values
    ]
    overwrite_partitions(df, table_path, [column], stale_dirs, file_format, **options)


def overwrite_partitions(
    df: DataFrame,
    table_path: str,
    columns: Sequence[str],
    stale_dirs: Sequence[str],
    file_format: str,
    **options: object,
) -> None:
    """Overwrite the partitions present in `df` and truncate the remaining `stale_dirs`."""
    spark = df.sparkSession
    files_before = {
        directory: list_child_names(spark, directory) for directory in stale_dirs
    }
    create_partition_writer(df, columns).save(table_path, file_format, **options)
    for directory, files in files_before.items():
        if files and list_child_names(spark, directory) == files:
            df.drop(*columns).limit(0).write.save(
                directory, file_format, "overwrite", **options
            )
