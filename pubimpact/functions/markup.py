"""Lenient HTML extraction, needed because Spark's XML functions reject malformed markup.

An `Extractor` defines what to extract from an element, and extractors can be nested:

    select_all(
        Selector("li", "result"),
        fields(title=first(Selector("h3")), link=first(Selector("a"), HREF)),
    )

`extract_from_html` applies an extractor to a column of pages. It only locates text and attributes;
validation and further processing are left to column expressions.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape
from html.entities import html5
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?!(?:script|style)[\s/>]) (/?) ([a-z][^\s/>]*+)
            ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) >?
      | !--.*?(?:-->|\Z)
      | script.*?(?:</script[^>]*>|\Z)
      | style.*?(?:</style[^>]*>|\Z)
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(#\w+;?|\w+[;=]?)", re.ASCII)
_LONG_NUMERIC_ENTITY_PATTERN = re.compile(r"&#([0-9]{9,})")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SELF_CLOSING_SUFFIXES = ('"/', "'/", " /")


@dataclass(frozen=True, eq=False)
class Selector:
    """Matches elements by tag name and optionally by CSS class, exact attributes and ancestor."""

    name: str
    has_class: str | None = None
    attributes: dict[str, str] = field(default_factory=dict)
    inside: Selector | None = None

    def needed_text(self) -> str:
        """Return a substring that a match's raw attributes must contain, unless entity-encoded."""
        return self.has_class or next(iter(self.attributes.values()), "")


class HtmlPage:
    """A tokenized HTML page. Elements are identified by their start tag index; the root is -1."""

    def __init__(self, html: str) -> None:
        tokens = _MARKUP_PATTERN.split(
            _LONG_NUMERIC_ENTITY_PATTERN.sub(_truncate_numeric_entity, html)
        )
        self._texts = tokens[0::4]
        self._raw_attributes = tokens[3::4]
        self._ends = [len(self._raw_attributes)] * len(self._texts)
        self._by_name: dict[str, list[int]] = defaultdict(list)
        self._by_tag: dict[Selector, list[int]] = {}
        self._pair_tags(closings=tokens[1::4], names=tokens[2::4])

    def _pair_tags(self, closings: list[str], names: list[str | None]) -> None:
        """Record each element's end index. An end tag also closes any unclosed descendants."""
        open_elements: list[tuple[str, int]] = []
        open_counts: dict[str, int] = defaultdict(int)
        for index, (closing, name) in enumerate(zip(closings, names)):
            if name is None:
                continue
            name = name.lower()
            if not closing:
                self._by_name[name].append(index)
                raw_attrs = self._raw_attributes[index]
                if (
                    name in _VOID_TAGS
                    or raw_attrs == "/"
                    or raw_attrs.endswith(_SELF_CLOSING_SUFFIXES)
                ):
                    self._ends[index] = index
                else:
                    open_elements.append((name, index))
                    open_counts[name] += 1
            elif open_counts[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, start = open_elements.pop()
                    open_counts[closed_name] -= 1
                    self._ends[start] = index

    def find(self, selector: Selector, parent: int) -> list[int]:
        """Return the descendants of `parent` that match `selector`, in document order."""
        if selector not in self._by_tag:
            matches = self._matching(selector)
            if selector.inside:
                ancestors = self.find(selector.inside, -1)
                matches = [
                    i
                    for i in matches
                    if any(start < i < self._ends[start] for start in ancestors)
                ]
            self._by_tag[selector] = matches
        matches = self._by_tag[selector]
        return matches[
            bisect_right(matches, parent) : bisect_left(matches, self._ends[parent])
        ]

    def text_nodes(self, element: int) -> list[str]:
        """Return the unescaped text nodes inside an element."""
        return [
            unescape(text)
            for text in self._texts[element + 1 : self._ends[element] + 1]
        ]

    def attribute(self, element: int, name: str) -> str | None:
        """Return the unescaped value of an element's attribute, or None if it is missing."""
        return _get_attribute(self._raw_attributes[element], name)

    def _matching(self, selector: Selector) -> list[int]:
        # List items often have identical attributes, so check each distinct string only once.
        candidates = self._by_name[selector.name]
        raw_attrs = self._raw_attributes
        substring = selector.needed_text()
        distinct_attrs = {
            raw_attrs[i]
            for i in candidates
            if substring in raw_attrs[i] or "&" in raw_attrs[i]
        }
        matching_attrs = {
            attrs for attrs in distinct_attrs if _has_attributes(attrs, selector)
        }
        return [i for i in candidates if raw_attrs[i] in matching_attrs]


def _truncate_numeric_entity(entity: re.Match[str]) -> str:
    # Python rejects very long integer strings. Eight digits already exceed the maximum code point.
    return f"&#0{entity[1].lstrip('0')[:8]}"


def _has_attributes(raw_attrs: str, selector: Selector) -> bool:
    if (
        selector.has_class
        and selector.has_class not in (_get_attribute(raw_attrs, "class") or "").split()
    ):
        return False
    return all(
        _get_attribute(raw_attrs, key) == value
        for key, value in selector.attributes.items()
    )


def _get_attribute(raw_attrs: str, name: str) -> str | None:
    for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs):
        if key.lower() == name:
            return _ENTITY_PATTERN.sub(_decode_attribute_entity, "".join(value))
    return None


def _decode_attribute_entity(entity: re.Match[str]) -> str:
    # Unlike in text nodes, `&copy=1` in a URL is a query parameter, not an entity.
    return (
        unescape(entity[0]) if entity[1][0] == "#" or entity[1] in html5 else entity[0]
    )


@dataclass(frozen=True)
class Extractor:
    """A function that extracts a value from an HTML element, paired with its Arrow return type."""

    data_type: pa.DataType
    take: Callable[[HtmlPage, int], Any]


def attribute(name: str) -> Extractor:
    """Extract an attribute's value, or null if it is missing."""
    return Extractor(pa.string(), lambda page, element: page.attribute(element, name))


# Text extractors. TEXT trims after joining the text nodes, STRIPPED_TEXT trims each node before
# joining, and SPACED_TEXT joins them with spaces.
TEXT = Extractor(
    pa.string(), lambda page, element: "".join(page.text_nodes(element)).strip()
)
STRIPPED_TEXT = Extractor(
    pa.string(), lambda page, element: "".join(map(str.strip, page.text_nodes(element)))
)
SPACED_TEXT = Extractor(
    pa.string(), lambda page, element: " ".join(page.text_nodes(element))
)
HREF = attribute("href")


def select_nth(
    position: int, selector: Selector, extractor: Extractor = TEXT
) -> Extractor:
    """Apply `extractor` to the match at the 1-based `position`, yielding null if there is none."""

    def extract(page: HtmlPage, parent: int) -> Any:
        matches = page.find(selector, parent)
        return (
            extractor.take(page, matches[position - 1])
            if len(matches) >= position
            else None
        )

    return Extractor(extractor.data_type, extract)


def first(selector: Selector, extractor: Extractor = TEXT) -> Extractor:
    """Apply `extractor` to the first matching element, yielding null if there is none."""
    return select_nth(1, selector, extractor)


def select_all(selector: Selector, extractor: Extractor = TEXT) -> Extractor:
    """Apply `extractor` to every matching element, yielding an array."""
    return Extractor(
        pa.list_(extractor.data_type),
        lambda page, parent: [
            extractor.take(page, element) for element in page.find(selector, parent)
        ],
    )


def count(selector: Selector) -> Extractor:
    """Count the matching elements."""
    return Extractor(pa.int32(), lambda page, parent: len(page.find(selector, parent)))


def fields(**extractors: Extractor) -> Extractor:
    """Apply several extractors to the same element, yielding a struct."""
    return Extractor(
        pa.struct(
            {name: extractor.data_type for name, extractor in extractors.items()}
        ),
        lambda page, element: {
            name: extractor.take(page, element)
            for name, extractor in extractors.items()
        },
    )


def extract_from_html(html: Column, extractor: Extractor) -> Column:
    """Apply `extractor` to the root of each page using an Arrow UDF. Null pages yield null."""

    def read_page(text: str | None) -> Any:
        return None if text is None else extractor.take(HtmlPage(text), -1)

    def read_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [read_page(page.as_py()) for page in pages], extractor.data_type
        )

    return arrow_udf(read_pages, from_arrow_type(extractor.data_type))(html)
