"""Parse and format a paper's string fields. Malformed input yields null instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    concat,
    concat_ws,
    date_format,
    format_string,
    lit,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    translate,
    url_decode,
    url_encode,
    when,
)

_COUNT_PATTERN = r"\A *[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
_DAY_FIRST_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SITE_ID_PATTERN = r"\AN[0-9]+\z"


def read_count(text: Column) -> Column:
    """Parse ASCII digits as an int, allowing surrounding spaces. Returns null on overflow."""
    return when(text.rlike(_COUNT_PATTERN), text.try_cast("int"))


def read_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double. Unlike a cast, this rejects `NaN`, `1e3` and `1d`."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def read_date(text: Column) -> Column:
    """Parse a valid day/month/year date, with or without zero padding."""
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    return when(
        text.rlike(_DAY_FIRST_DATE_PATTERN),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_date(date: Column) -> Column:
    """Format a date as dd/MM/yyyy, the inverse of `read_date`."""
    return date_format(date, "dd/MM/yyyy")


def parse_class_list(text: Column) -> Column:
    """The cell `['MEDI', 'COMP']` as the bare list `MEDI,COMP`. A bare code stays as it is."""
    return regexp_replace(translate(text, "[]'\"", ""), r"(?U),\s+", ",")


def split_class_list(class_list: Column) -> Column:
    """Split comma-separated class codes into an array. An empty string yields `[""]`."""
    return split(class_list, ",")


def parse_classes(text: Column) -> Column:
    """Parse a class list into an array of codes, preserving order and duplicates."""
    return split_class_list(parse_class_list(text))


def format_classes(classes: Column) -> Column:
    """An array of codes as the cell `['MEDI', 'COMP']`. Nulls in it are left out."""
    formatted = concat(lit("['"), array_join(classes, "', '"), lit("']"))
    has_code = array_max(classes).isNotNull()
    return when(has_code, formatted).when(classes.isNotNull(), "[]")


def escape_classes(classes: Column) -> Column:
    """URL-encode codes so they round-trip as a list. Letters, digits and `-` are unchanged."""
    return transform(classes, url_encode)


def unescape_classes(classes: Column) -> Column:
    """URL-decode codes, the inverse of `escape_classes`."""
    return transform(classes, url_decode)


def parse_site_number(paper_id: Column) -> Column:
    """Extract the number from a site paper ID such as `N0042`. Returns null for other IDs."""
    return when(
        paper_id.rlike(_SITE_ID_PATTERN), substr(paper_id, lit(2)).try_cast("bigint")
    )


def format_site_id(number: Column) -> Column:
    """Format a site paper ID as `N` plus the number, zero-padded to at least four digits."""
    return format_string("N%04d", number)


def list_size(items: Column) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(items), lit(0))
