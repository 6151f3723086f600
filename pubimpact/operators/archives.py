"""Extract ZIP archives into one row per member."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, length, lit, sha2

from pubimpact.functions.text import file_name, is_junk_file

UNPACKED_SCHEMA = "archive_name string, batch_year int, member_path string, member_bytes binary, error string"
_ARROW_SCHEMA = pa.schema(
    {
        "archive_name": pa.string(),
        "batch_year": pa.int32(),
        "member_path": pa.string(),
        "member_bytes": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 16 * 2**20

# Exceptions raised by `zipfile` and its decompressors on corrupt, encrypted or unsupported input.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _iter_archive_rows(data: bytes) -> Iterator[dict]:
    """Yield a status row for the archive, then one row per file if the whole archive is readable.

    The validation pass caches up to `_BATCH_BYTES` of members, so only the rest are read twice.
    """
    cache, total_bytes = {}, 0
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
        for member in archive.infolist():
            content = archive.read(member)
            if (total_bytes := total_bytes + len(content)) <= _BATCH_BYTES:
                cache[member] = content
    except _ZIP_ERRORS as error:
        yield {"error": repr(error)}
        return
    yield {}
    for member in archive.infolist():
        if not member.is_dir():
            content = cache.pop(member) if member in cache else archive.read(member)
            yield {"member_path": member.filename, "member_bytes": content}


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for row_index in range(len(batch)):
            (archive,) = batch.slice(row_index, 1).to_pylist()
            for row in _iter_archive_rows(archive.pop("zip_bytes")):
                rows.append(archive | row)
                buffered_bytes += len(row.get("member_bytes", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def unpack(archives: DataFrame) -> DataFrame:
    """Extract archive members in size-bounded batches, skipping directories and junk files.

    Each archive also gets a status row with a null `member_path`, which records that it was opened
    and holds the `error` if it cannot be read in full. An unreadable archive yields no members.
    """
    unpacked = archives.select("archive_name", "batch_year", "zip_bytes").mapInArrow(
        _unpack_batches, UNPACKED_SCHEMA
    )
    path = col("member_path")
    return unpacked.filter(path.isNull() | ~is_junk_file(path, col("member_bytes")))


def list_opened_archives(unpacked: DataFrame) -> DataFrame:
    """Return the name and batch year of every opened archive, readable or not."""
    return unpacked.filter(col("member_path").isNull()).select(
        "archive_name", "batch_year"
    )


def member_files(unpacked: DataFrame, *kept: Column) -> DataFrame:
    """Return the members as record files with a `file_path` of `<archive_name>/<member_path>`."""
    return unpacked.filter(col("member_path").isNotNull()).select(
        concat_ws("/", "archive_name", "member_path").alias("file_path"),
        "batch_year",
        col("member_bytes").alias("file_bytes"),
        *kept,
    )


def unreadable_archives(unpacked: DataFrame, *kept: Column) -> DataFrame:
    """Return the unreadable archives as rows for the record file quarantine."""
    return unpacked.filter(col("error").isNotNull()).select(
        col("archive_name").alias("file_path"),
        "batch_year",
        lit("bad_archive").alias("reason"),
        *kept,
    )


def build_inventory(unpacked: DataFrame) -> DataFrame:
    """Return each member's size and checksum, plus one row per unreadable archive."""
    return unpacked.filter(
        col("member_path").isNotNull() | col("error").isNotNull()
    ).select(
        "archive_name",
        "member_path",
        "batch_year",
        col("error").isNull().alias("readable"),
        file_name(col("member_path")).alias("record_id"),
        length("member_bytes").cast("bigint").alias("byte_count"),
        sha2("member_bytes", 256).alias("sha256"),
    )
