"""Read directories of raw input files as tables with one row per file.

Spark ignores files and directories whose names start with a dot or an underscore, and records and
archives require a batch year. `find_skipped_files` reports the files that a reader skips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, regexp_replace, substr

from pubimpact.functions.periods import to_utc_ntz
from pubimpact.functions.text import file_name, is_macos_metadata_path, percent_decode
from pubimpact.session import get_unset_settings, using_settings
from pubimpact.sources.folders import get_absolute_path, list_hidden_paths
from pubimpact.sources.tables import BYTES_PER_TRIGGER

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under `<folder>/<year>/` with the `record_files` schema."""
    return _to_record_files(_read_recursive(spark, folder, "binaryFile"), folder)


def stream_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files under `<folder>/<year>/`, ingesting each file once."""
    reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return _to_record_files(files, folder)


def read_record_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read ZIP files under `folder` with a year in their name, in the `record_archives` schema."""
    path = _relative_path(spark, folder)
    archives = _read_recursive(spark, folder, "binaryFile").select(
        path.alias("archive_name"),
        _extract_archive_year(path).alias("batch_year"),
        col("content").alias("zip_bytes"),
    )
    return archives.dropna(subset=["batch_year"])


def read_listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full text of each file under `folder` with the `listing_files` schema."""
    files = _read_recursive(spark, folder, "text", wholetext=True)
    return files.select(_relative_path(spark, folder), "value").toDF(
        "file_path", "file_text"
    )


def find_skipped_files(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Return `file_path` and `reason` for paths skipped when reading `folder` as `table_name`.

    macOS metadata files are not reported.
    """
    path = col("file_path")
    year_by_table = {
        "record_files": _extract_folder_year(path),
        "record_archives": _extract_archive_year(path),
    }
    visible_df = _read_recursive(spark, folder, "binaryFile").select(
        _relative_path(spark, folder).alias("file_path"),
        lit("no_batch_year").alias("reason"),
    )
    hidden_rows = [(name, "hidden_name") for name in list_hidden_paths(spark, folder)]
    missing_year_df = visible_df.filter(
        year_by_table[table_name].isNull()
        if table_name in year_by_table
        else lit(False)
    )
    return missing_year_df.union(
        spark.createDataFrame(hidden_rows, visible_df.schema)
    ).filter(~is_macos_metadata_path(path))


def _extract_folder_year(path: Column) -> Column:
    return regexp_extract(path, r"\A([0-9]+)/", 1).try_cast("int")


def _extract_archive_year(path: Column) -> Column:
    return regexp_extract(file_name(path), r"(?is)([0-9]{4}).*\.zip\z", 1).try_cast(
        "int"
    )


def _read_recursive(
    spark: SparkSession, folder: str, file_format: str, **options: object
) -> DataFrame:
    # Cap file listing parallelism; otherwise Spark launches one task per subdirectory.
    listing_settings = {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
    }
    with using_settings(spark, get_unset_settings(spark, listing_settings)):
        return spark.read.load(folder, file_format, recursiveFileLookup=True, **options)


def _to_record_files(files: DataFrame, folder: str) -> DataFrame:
    path = _relative_path(files.sparkSession, folder)
    return files.select(
        path.alias("file_path"),
        _extract_folder_year(path).alias("batch_year"),
        to_utc_ntz(col("modificationTime")).alias("modified_at"),
        col("content").alias("file_bytes"),
    ).dropna(subset=["batch_year"])


def _relative_path(spark: SparkSession, folder: str) -> Column:
    path = percent_decode(
        regexp_replace("_metadata.file_path", r"\A[^:/]+:(?://[^/]*)?", "")
    )
    return substr(path, lit(len(get_absolute_path(spark, folder).rstrip("/")) + 2))
