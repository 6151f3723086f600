"""Read and write papers, reports and score series as CSV files with a header row."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pubimpact.schemas import PAPER_FIELDS
from pubimpact.sources.folders import exists
from pubimpact.sources.tables import create_partition_writer, replace_partitions

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_READ_OPTIONS = {
    # Columns are read by position, so fail on a header mismatch rather than silently swap them.
    "enforceSchema": False,
    # By default Spark reads both a blank cell and "" as null. With a sentinel that no file contains,
    # a blank cell still reads as null while "" stays the empty string, which is a valid class.
    "nullValue": "\x00null\x00",
}

# Row limit per output file. Reports are exempt because each must be a single file.
_FILE_LIMIT_OPTIONS = {"maxRecordsPerFile": 2_000_000}


class Field(NamedTuple):
    """A DataFrame column name with its CSV header and data type."""

    column: str
    header: str
    data_type: str


@dataclass(frozen=True)
class CsvLayout:
    """The schema of one kind of CSV file, with fields in file order."""

    fields: tuple[Field, ...]

    def read(
        self, spark: SparkSession, path: str | list[str], multiline: bool = True
    ) -> DataFrame:
        """Read CSV files or directories, renaming headers to column names.

        Fails on a missing path or a header mismatch. With `multiline`, values may contain line
        breaks, but files are not splittable. That is fine for the files written here, whose size
        is bounded. Jobs disable it for other input.
        """
        schema = ", ".join(
            f"`{field.header}` {field.data_type}" for field in self.fields
        )
        df = spark.read.csv(
            path, schema, multiLine=multiline, **_CSV_OPTIONS, **_READ_OPTIONS
        )
        return df.selectExpr(
            *[f"`{field.header}` AS {field.column}" for field in self.fields]
        )

    def read_by_header(
        self, spark: SparkSession, path: str, multiline: bool = True
    ) -> DataFrame:
        """Read CSV files, matching fields by header in any order and ignoring extra columns."""
        headers = spark.read.csv(path, multiLine=multiline, **_CSV_OPTIONS).columns
        fields_by_header = {field.header: field for field in self.fields}
        if missing := fields_by_header.keys() - set(headers):
            raise ValueError(f"{path} lacks the columns {sorted(missing)}")
        file_fields = [
            fields_by_header.get(name, Field(f"_{i}", name, "string"))
            for i, name in enumerate(headers)
        ]
        df = CsvLayout(tuple(file_fields)).read(spark, path, multiline)
        return df.select([field.column for field in self.fields])

    def read_partitions(
        self, spark: SparkSession, path: str, by: Field, multiline: bool = True
    ) -> DataFrame:
        """Read all `<path>/<by>=<value>/` partitions. The result is empty if there are none."""
        input_paths = path if exists(spark, path) else []
        return CsvLayout((*self.fields, by)).read(spark, input_paths, multiline)

    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite `path` with `df`. Sort order is preserved across output files."""
        self._with_headers(df).write.save(
            path, "csv", "overwrite", **_CSV_OPTIONS, **_FILE_LIMIT_OPTIONS
        )

    def write_partitions(
        self, df: DataFrame, path: str, columns: Sequence[str]
    ) -> None:
        """Write `df` partitioned by `columns`, overwriting only the partitions present in `df`."""
        writer = create_partition_writer(self._with_headers(df, *columns), columns)
        writer.save(path, "csv", **_CSV_OPTIONS, **_FILE_LIMIT_OPTIONS)

    def replace_partitions(
        self, df: DataFrame, path: str, column: str, values: Collection[object] | None
    ) -> None:
        """Overwrite the partitions in `values` (all if None), truncating any absent from `df`."""
        renamed_df = self._with_headers(df, column)
        replace_partitions(renamed_df, path, column, values, "csv", **_CSV_OPTIONS)

    def _with_headers(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.select(
            *[col(f.column).alias(f.header) for f in self.fields], *extra_columns
        )


BATCH = Field("batch", "batch", "string")
BATCH_YEAR = Field("batch_year", "batch_year", "int")
EPOCH = Field("epoch", "epoch", "bigint")

_CLASS = Field("class_code", "Class", "string")
_YEAR = Field("pub_year", "Year", "int")
_QUARTER = Field("pub_quarter", "Quarter", "int")
_SCORE = Field("total_score", "Total Score", "double")
_COUNT = Field("paper_count", "Paper Count", "bigint")
_PERIOD_LABEL = Field("period_label", "Year.Quarter", "string")
_SORT_KEY = Field("period_key", "Year_Quarter_Sortable", "int")
_CUMULATIVE_QUARTERLY_SCORE = Field(
    "cumulative_score", "Cumulative_Total_Score", "double"
)
_CUMULATIVE_YEARLY_SCORE = Field("cumulative_score", "Cumulative Score", "double")

PAPERS = CsvLayout(
    tuple(Field(name, header, "string") for name, header in PAPER_FIELDS.items())
)
QUARTERLY = CsvLayout((_CLASS, _YEAR, _QUARTER, _SCORE, _COUNT))
CONCATENATED = CsvLayout((*QUARTERLY.fields, Field("batch", "Batch", "string")))
CUMULATIVE = CsvLayout(
    (_CLASS, _SCORE, _COUNT, _PERIOD_LABEL, _SORT_KEY, _CUMULATIVE_QUARTERLY_SCORE)
)
LABELLED = CsvLayout(
    (_CLASS, _PERIOD_LABEL, _SCORE, _COUNT, _CUMULATIVE_QUARTERLY_SCORE)
)
YEARLY = CsvLayout((_CLASS, _YEAR, _SCORE))
CUMULATIVE_YEARLY = CsvLayout((_CLASS, _YEAR, _SCORE, _CUMULATIVE_YEARLY_SCORE))

_REPORT_SORT_COLUMNS = ("class_code", "pub_year", "pub_quarter")


def write_report(report: DataFrame, path: str) -> None:
    """Overwrite `path` with a single file. Reports are small: one row per class and quarter."""
    QUARTERLY.write(
        report.repartition(1).sortWithinPartitions(*_REPORT_SORT_COLUMNS), path
    )


def write_batch_reports(
    reports: DataFrame,
    path: str,
    batches: Collection[object] | None = None,
    by: Field = BATCH,
) -> None:
    """Overwrite the reports for `batches` (default: all), writing one file per batch."""
    sorted_df = reports.repartition(by.column).sortWithinPartitions(
        by.column, *_REPORT_SORT_COLUMNS
    )
    QUARTERLY.replace_partitions(sorted_df, path, by.column, batches)


def read_batch_reports(spark: SparkSession, path: str, by: Field = BATCH) -> DataFrame:
    """Read the reports written by `write_batch_reports`, with the partition column first."""
    reports = QUARTERLY.read_partitions(spark, path, by)
    return reports.select(by.column, *[field.column for field in QUARTERLY.fields])
