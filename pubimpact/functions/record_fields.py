"""Field paths of an index record, and derived column expressions shared by several jobs.

All expressions read the parsed `document` column that `operators.records` provides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    concat,
    get,
    lit,
    when,
)

from pubimpact.functions.cells import read_count
from pubimpact.functions.json_values import JsonValue

DOCUMENT = "document"

RECORD = JsonValue.parsed(DOCUMENT)["abstracts-retrieval-response"]
BIBRECORD = RECORD["item.bibrecord"]
HEAD = BIBRECORD["head"]
ITEM_INFO = BIBRECORD["item-info"]
TAIL = BIBRECORD["tail"]
COREDATA = RECORD["coredata"]

TITLE = HEAD["citation-title"]
ABSTRACT = HEAD["abstracts"]
PUBLICATION_DATE = HEAD["source.publicationdate"]
ITEM_IDS = ITEM_INFO["itemidlist"]
DOI = ITEM_IDS["ce:doi"]
DECLARED_REFERENCES = TAIL["bibliography.@refcount"]

# Repeated fields: each may be missing, a single value or an array.
AFFILIATIONS = RECORD["affiliation"]
AUTHOR_GROUPS = HEAD["author-group"]
CORRESPONDENCE = HEAD["correspondence"]
CLASSIFICATION_SCHEMES = HEAD["enhancement.classificationgroup.classifications"]
WEBSITES = HEAD["source.website"]
REFERENCES = TAIL["bibliography.reference"]
CREATORS = COREDATA["dc:creator.author"]
LINKS = COREDATA["link"]
KEYWORDS = RECORD["authkeywords.author-keyword"]
SUBJECT_AREAS = RECORD["subject-areas.subject-area"]

# Paths relative to an element of REFERENCES.
CITED_YEAR = "ref-info.ref-publicationyear.@first"
CITED_TITLE = "ref-info.ref-title.ref-titletext"
CITED_SOURCE = "ref-info.ref-sourcetitle"

# The type of the classification scheme that holds subject codes.
SUBJECT_SCHEME = "SUBJABBR"

# Placeholders for missing values where an empty string is not suitable.
UNKNOWN_COUNTRY = "Unknown Country"
UNKNOWN_CITY = "Unknown City"
UNKNOWN_TITLE = "Title Not Available"
UNKNOWN_JOURNAL = "Publication Name Not Available"


def distinct_texts(texts: Column) -> Column:
    """Deduplicate a string array, dropping nulls and empty strings."""
    return array_except(texts, array(lit(""), lit(None).cast("string")))


def journal() -> Column:
    """Return the raw journal name, or `UNKNOWN_JOURNAL` if it is missing."""
    return COREDATA["prism:publicationName"].text(UNKNOWN_JOURNAL)


def publication_year() -> Column:
    """Return the publication year, which is available even in the many records with no day."""
    return read_count(PUBLICATION_DATE["year"].text())


def publication_date_text() -> Column:
    """Join the raw date parts as day/month/year, or return null if any part is missing."""
    day, month, year = (
        PUBLICATION_DATE[part].text() for part in ("day", "month", "year")
    )
    return concat(day, lit("/"), month, lit("/"), year)


def ref_count_text() -> Column:
    """Return the declared reference count as a string.

    Defaults to "" if `tail` is missing or empty, and to "0" if `tail` has no count.
    """
    is_tail_empty = TAIL.text("").isin("", "{}", "[]")
    return coalesce(DECLARED_REFERENCES.text(), when(is_tail_empty, "").otherwise("0"))


def scheme_values(scheme: JsonValue) -> Column:
    """Extract a classification scheme's values from plain strings and objects' `$` fields."""

    def extract_value(item: JsonValue) -> Column:
        return when(item.is_object(), item["$"].text()).otherwise(item.text())

    return array_compact(scheme["classification"].map(extract_value))


def subject_codes() -> Column:
    """Return the values of all subject schemes, preserving order and duplicates."""

    def extract_codes(scheme: JsonValue) -> Column:
        is_subject = scheme["@type"].text() == SUBJECT_SCHEME
        return when(is_subject, scheme_values(scheme)).otherwise(array())

    return CLASSIFICATION_SCHEMES.flat_map(extract_codes)


def author_field_values(key: str) -> Column:
    """Extract the `key` field of every author across all groups, with null where it is missing."""
    return AUTHOR_GROUPS.flat_map(lambda group: group["author"].leaves(key))


def author_ids() -> Column:
    """Return the record's author IDs, deduplicated across author groups."""
    return distinct_texts(author_field_values("@auid"))


def link_href(relation: str) -> Column:
    """Return the URL of the record's first link whose `@rel` equals `relation`."""
    links = F.filter(
        LINKS.elements(), lambda link: JsonValue(link)["@rel"].text() == relation
    )
    return JsonValue(get(links, 0))["@href"].text()
