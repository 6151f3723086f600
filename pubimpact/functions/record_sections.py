"""Extract the sections of an index record as typed structs and arrays of structs.

Single values are wrapped in arrays and missing leaf fields default to "", so all records share
the same schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    array_size,
    flatten,
    get,
    struct,
    transform,
    zip_with,
)

from pubimpact.functions import record_fields as fields
from pubimpact.functions.json_values import JsonValue

_NAME_PARTS = {
    "given_name": "ce:given-name",
    "initials": "ce:initials",
    "surname": "ce:surname",
    "indexed_name": "ce:indexed-name",
}


def _organizations(parent: JsonValue) -> Column:
    return parent["affiliation.organization"].leaves("$", "").alias("organizations")


def author_groups() -> Column:
    """Return each group's `authors` and their shared affiliation."""

    def parse_author(author: JsonValue) -> Column:
        return struct(
            *author.texts(
                indexed_name="preferred-name.ce:indexed-name", seq="@seq", auid="@auid"
            )
        )

    def parse_group(group: JsonValue) -> Column:
        affiliation = group["affiliation"]
        return struct(
            group["author"].map(parse_author).alias("authors"),
            *affiliation.texts(
                affiliation_id="@afid", dpt_id="@dptid", country="country"
            ),
            _organizations(group),
        )

    return fields.AUTHOR_GROUPS.map(parse_group)


def authors() -> Column:
    """Return each author with their group's affiliation. An author in two groups appears twice."""

    def flatten_group(group: Column) -> Column:
        affiliation_fields = ("affiliation_id", "dpt_id", "country", "organizations")
        return transform(
            group["authors"],
            lambda author: struct(
                *[author[name].alias(name) for name in ("indexed_name", "seq", "auid")],
                *[group[name].alias(name) for name in affiliation_fields],
            ),
        )

    return flatten(transform(author_groups(), flatten_group))


def classifications() -> Column:
    """Return each classification scheme's type and values."""
    return fields.CLASSIFICATION_SCHEMES.map(
        lambda scheme: struct(
            scheme["@type"].text().alias("scheme_type"),
            fields.scheme_values(scheme).alias("scheme_values"),
        )
    )


def correspondence() -> Column:
    """Return each corresponding author's name and organizations."""
    return fields.CORRESPONDENCE.map_objects(
        lambda contact: struct(
            *contact["person"].texts(**_NAME_PARTS), _organizations(contact)
        )
    )


def source_info() -> Column:
    """Return the title, abstract, source details, publication date and indexing date."""
    first_website = JsonValue(get(fields.WEBSITES.elements(), 0))
    return struct(
        fields.TITLE.text("").alias("citation_title"),
        fields.ABSTRACT.text("").alias("abstracts"),
        *first_website.texts(website_address="ce:e-address.$"),
        *fields.HEAD.texts(publisher_name="source.publisher.publishername"),
        *fields.PUBLICATION_DATE.texts(
            day_text="day", month_text="month", year_text="year"
        ),
        *fields.ITEM_INFO.texts(external_source="external-source"),
        *fields.ITEM_INFO["history.date-created"].texts(
            created_day="@day",
            created_month="@month",
            created_year="@year",
            created_timestamp="@timestamp",
        ),
    )


def references() -> Column:
    """Return each cited work along with the bibliography's declared reference count."""

    def parse_reference(element: Column, declared_count: Column) -> Column:
        reference = JsonValue(element)
        ref_authors = reference["ref-info.ref-authors"]
        return struct(
            declared_count.alias("declared_count"),
            *reference.texts(
                ref_id="@id",
                ref_fulltext="ref-fulltext",
                ref_text="ce:source-text",
                ref_year=fields.CITED_YEAR,
            ),
            reference[fields.CITED_TITLE].text(fields.UNKNOWN_TITLE).alias("ref_title"),
            *reference.texts(ref_source=fields.CITED_SOURCE),
            ref_authors["author"].leaves("ce:indexed-name", "").alias("ref_authors"),
            array_size(ref_authors["author"].elements()).alias("ref_author_count"),
            ref_authors["collaboration"].leaves("ce:text", "").alias("collaborations"),
        )

    # Every access to the document copies it, so read the count once rather than per reference.
    elements = fields.REFERENCES.elements()
    declared_counts = array_repeat(
        fields.DECLARED_REFERENCES.text("0"), array_size(elements)
    )
    return zip_with(elements, declared_counts, parse_reference)


def coredata() -> Column:
    """Return the nine descriptive metadata fields of the `coredata` section."""
    return struct(
        *fields.COREDATA.texts(
            srctype="srctype",
            description="dc:description",
            aggregation_type="prism:aggregationType",
            url="prism:url",
            title="dc:title",
            article_number="article-number",
        ),
        fields.journal().alias("publication_name"),
        *fields.COREDATA.texts(dc_identifier="dc:identifier", publisher="dc:publisher"),
    )


def creators() -> Column:
    """Return each creator's name, author ID and profile URL."""
    return fields.CREATORS.map(
        lambda creator: struct(
            *creator["preferred-name"].texts(**_NAME_PARTS),
            *creator.texts(auid="@auid", author_url="author-url"),
        )
    )


def links() -> Column:
    """Return each link's relation type and URL."""
    return fields.LINKS.map(lambda link: struct(*link.texts(rel="@rel", href="@href")))


def keywords() -> Column:
    """Return the author keywords without normalization."""
    return fields.KEYWORDS.map(lambda keyword: struct(*keyword.texts(keyword="$")))


def subject_areas() -> Column:
    """Return each subject area's name, code and abbreviation."""
    return fields.SUBJECT_AREAS.map(
        lambda area: struct(
            *area.texts(area_name="$", area_code="@code", abbrev="@abbrev")
        )
    )


def affiliations() -> Column:
    """Return each institution's `place` (country and city), name and URL."""

    def parse_affiliation(affiliation: JsonValue) -> Column:
        location = struct(
            affiliation["affiliation-country"]
            .text(fields.UNKNOWN_COUNTRY)
            .alias("country"),
            affiliation["affiliation-city"].text(fields.UNKNOWN_CITY).alias("city"),
        )
        return struct(
            location.alias("place"), *affiliation.texts(name="affilname", href="@href")
        )

    return fields.AFFILIATIONS.map_objects(parse_affiliation)


def group_institutions_by_location(institutions: Column) -> Column:
    """Group an `affiliations()` array by country and city, in order of first appearance."""

    def build_group(location: Column) -> Column:
        matches = F.filter(
            institutions, lambda institution: institution["place"] == location
        )
        return struct(
            location["country"].alias("country"),
            location["city"].alias("city"),
            matches["name"].alias("affil_names"),
            matches["href"].alias("hrefs"),
        )

    return transform(array_distinct(institutions["place"]), build_group)


def institution_counts(institutions: Column) -> Column:
    """Count the entries and distinct universities, countries and cities in `affiliations()`."""
    universities = F.filter(
        institutions["name"], lambda name: name.contains("University")
    )
    return struct(
        array_size(institutions).alias("num_affiliations"),
        array_size(array_distinct(universities)).alias("num_university"),
        array_size(array_distinct(institutions["place"]["country"])).alias(
            "num_country"
        ),
        array_size(array_distinct(institutions["place"])).alias("num_city"),
    )
