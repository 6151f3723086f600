"""Helpers for calendar quarters (ranges, labels and sort keys) and TIMESTAMP_NTZ conversion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    sequence,
    struct,
    substring_index,
    timestamp_add,
    transform,
    unix_micros,
    when,
)

from pubimpact.schemas import COVERED_YEARS


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def ntz_to_epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to exact decimal seconds since the Unix epoch."""
    return (timestamp_ntz - _epoch()).cast("decimal(19,6)")


def quarter_index(year: Column | int, quarter: Column | int) -> Column | int:
    """Return the number of quarters since year 0, so consecutive quarters differ by one."""
    return year * 4 + quarter - 1


def period_label(year: Column, quarter: Column) -> Column:
    """Format a quarter as a label such as `2020.1`."""
    return concat(year.cast("string"), lit("."), quarter.cast("string"))


def parse_period_label(label: Column) -> Column:
    """Parse a label such as `2020.1` into a struct of `pub_year` and `pub_quarter`."""
    year, quarter = (
        substring_index(label, ".", side).try_cast("int") for side in (1, -1)
    )
    period = struct(year.alias("pub_year"), quarter.alias("pub_quarter"))
    return when(label.rlike(r"\A-?[0-9]+\.-?[0-9]+\z"), period)


def period_key(year: Column, quarter: Column) -> Column:
    """Return a chronological sort key for a quarter, such as 20201."""
    return year * 10 + quarter


@dataclass(frozen=True)
class QuarterRange:
    """An inclusive range of quarters from `first` to `last`, each given as (year, quarter)."""

    first: tuple[int, int]
    last: tuple[int, int]

    def __post_init__(self) -> None:
        if self.first > self.last or not {self.first[1], self.last[1]} <= {1, 2, 3, 4}:
            raise ValueError(f"{self.first} to {self.last} is no range of quarters")

    def contains(self, year: Column, quarter: Column) -> Column:
        """Return whether `year` and `quarter` form a valid quarter within the range."""
        index = quarter_index(year.cast("bigint"), quarter)
        in_range = index.between(quarter_index(*self.first), quarter_index(*self.last))
        return quarter.between(1, 4) & in_range

    def periods(self) -> Column:
        """Return the range as an array of structs with `pub_year` and `pub_quarter`."""
        indices = sequence(
            lit(quarter_index(*self.first)), lit(quarter_index(*self.last))
        )
        return transform(
            indices,
            lambda index: struct(
                floor(index / 4).cast("int").alias("pub_year"),
                (index % 4 + 1).alias("pub_quarter"),
            ),
        )


COVERED_QUARTERS = QuarterRange((COVERED_YEARS[0], 1), (COVERED_YEARS[-1], 4))
