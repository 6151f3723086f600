"""Test helpers for reading and writing tables without Spark and for comparing results."""

import math
import uuid
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from pubimpact.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name, rows):
    """Build the named input table as an Arrow table from tuples in schema column order."""
    columns = dict(column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def new_session(spark, settings):
    """Create a session that shares the SparkContext but has its own isolated configuration."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def tables_to_dicts(**tables):
    """Return all input tables as lists of dicts for the brute-force reference implementations.

    Omitted tables are empty.
    """
    return {
        name: make_arrow_table(name, tables.get(name, ())).to_pylist()
        for name in TABLE_SCHEMAS
    }


def write_tables(folder, **tables):
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), f"{folder}/{name}.parquet"
        )
    return str(folder)


@cache
def load_tables(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def list_data_files(folder):
    """List the part files under `folder`, excluding Spark's marker and checksum files."""
    return sorted(Path(folder).rglob("part-*"))


def read_text_lines(folder):
    """Read the lines of all part files under `folder`, in file path order."""
    return [
        line
        for file in list_data_files(folder)
        for line in file.read_text().splitlines()
    ]


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage the block ran."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(job_tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, stage_ids))


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at(module, function):
    """Simulate a crash on the first call to `function` and assert that it aborts the block."""
    with patch.object(module, function, side_effect=Stopped), pytest.raises(Stopped):
        yield


def _to_tuples(value):
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def _order(row):
    def sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return [sort_key(value) for value in row]


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order and comparing floats with a relative tolerance."""
    actual, expected = (
        sorted(
            _to_tuples(rows.collect() if isinstance(rows, DataFrame) else list(rows)),
            key=_order,
        )
        for rows in (actual, expected)
    )

    def values_equal(a, b):
        if isinstance(a, float) and isinstance(b, (int, float)):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
        return a == b

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
