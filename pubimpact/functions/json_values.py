"""Strict JSON parsing and accessors for values whose schema varies between documents."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    is_variant_null,
    lit,
    regexp_replace,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_END_SENTINEL = "end of the parsed text"

# Casting to this type succeeds for all objects and only for objects, and copies no content.
_ANY_OBJECT_SCHEMA = "struct<_: string>"

# Group 1 consumes string literals and non-numeric text; group 2 captures a number that is not a key.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def parse_with_sentinel(text: Column) -> Column:
    """Parse `text` as the first element of a JSON array whose second element is a sentinel.

    Spark's parser stops after one value and ignores trailing content. The sentinel only ends up
    at index 1 if the entire text is a single JSON value, which `reached_sentinel` checks.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def reached_sentinel(parsed: Column) -> Column:
    """Return whether the entire text passed to `parse_with_sentinel` was valid JSON."""
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in a JSON string so that parsing preserves literals such as `12.0`."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


@dataclass(frozen=True, eq=False)
class JsonValue:
    """A JSON path into a VARIANT column. JSON null is treated as missing unless noted otherwise."""

    variant: Column | str
    path: str = "$"

    @classmethod
    def parsed(cls, column: str) -> JsonValue:
        """Return the root value of a column produced by `parse_with_sentinel`."""
        return cls(column, "$[0]")

    def __getitem__(self, key_path: str) -> JsonValue:
        """Return the nested value at a key or dot-separated key path."""
        return JsonValue(self.variant, f"{self.path}.{key_path}")

    def cast(self, data_type: str) -> Column:
        """Cast the value to a Spark type. Any part that cannot be cast becomes null."""
        return try_variant_get(self.variant, self.path, data_type)

    def text(self, default: str | None = None) -> Column:
        """Return a leaf value as a string, or `default` if it is missing."""
        value = self.cast("string")
        return value if default is None else coalesce(value, lit(default))

    def is_object(self) -> Column:
        """Return whether the value is an object, including an empty one."""
        return self.cast(_ANY_OBJECT_SCHEMA).isNotNull()

    def is_array(self) -> Column:
        """Return whether the value is an array of any element type."""
        return self.cast(f"array<{_ANY_OBJECT_SCHEMA}>").isNotNull()

    def is_present(self) -> Column:
        """Return whether the value exists, even if it is empty."""
        return self.is_object() | self.is_array() | self.text().isNotNull()

    def shape(self) -> Column:
        """Classify the value as 'array', 'single', 'null' (JSON null) or 'absent' (missing key)."""
        return (
            when(self.is_array(), "array")
            .when(self.is_present(), "single")
            .when(self.cast("variant").isNotNull(), "null")
            .otherwise("absent")
        )

    def elements(self) -> Column:
        """Normalize a repeated field (missing, single value or array) to an array without nulls."""
        items = coalesce(self.cast("array<variant>"), array(self.cast("variant")))
        return F.filter(items, lambda item: item.isNotNull() & ~is_variant_null(item))

    def map(self, func: Callable[[JsonValue], Column]) -> Column:
        """Apply `func` to each element of a repeated field and return an array of the results."""
        return transform(self.elements(), lambda item: func(JsonValue(item)))

    def map_objects(self, func: Callable[[JsonValue], Column]) -> Column:
        """Like `map`, but skip elements that are not objects."""
        objects = F.filter(self.elements(), lambda item: JsonValue(item).is_object())
        return transform(objects, lambda item: func(JsonValue(item)))

    def flat_map(self, func: Callable[[JsonValue], Column]) -> Column:
        """Apply `func` to each element and flatten the resulting arrays."""
        return flatten(self.map(func))

    def leaves(self, key_path: str, default: str | None = None) -> Column:
        """Return an array of the string at `key_path` in each element."""
        return self.map(lambda item: item[key_path].text(default))

    def texts(self, **paths: str) -> list[Column]:
        """Return one aliased string column per path, defaulting missing values to ""."""
        return [self[path].text("").alias(name) for name, path in paths.items()]
