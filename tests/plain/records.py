"""Plain-Python reference implementations of the archive, record file and citation count queries."""

import hashlib
import io
import json
import re
import zipfile
import zlib
from collections import Counter

from tests.plain import pages, papers
from tests.plain.common import (
    INVALID,
    at,
    count,
    date,
    each,
    group_by,
    drop_nulls,
    load_json,
)

HEAD_PATH = "item.bibrecord.head"
ITEM_INFO_PATH = "item.bibrecord.item-info"
TAIL_PATH = "item.bibrecord.tail"
AUTHOR_GROUPS_PATH = f"{HEAD_PATH}.author-group"
CLASSIFICATIONS_PATH = f"{HEAD_PATH}.enhancement.classificationgroup.classifications"
DATE_PATH = f"{HEAD_PATH}.source.publicationdate"
TITLE_PATH = f"{HEAD_PATH}.citation-title"
DOI_PATH = f"{ITEM_INFO_PATH}.itemidlist.ce:doi"
REFERENCES = f"{TAIL_PATH}.bibliography.reference"
KEYWORDS_PATH = "authkeywords.author-keyword"
NAME = ("ce:given-name", "ce:initials", "ce:surname", "ce:indexed-name")
BOM_ENCODINGS = {
    b"\xef\xbb\xbf": "utf-8-bom",
    b"\xff\xfe": "utf-16-le",
    b"\xfe\xff": "utf-16-be",
}


def is_junk(path, data):
    *folders, name = path.split("/")
    return not data or name == ".DS_Store" or "__MACOSX" in folders


def decode(data):
    for bom, encoding in BOM_ENCODINGS.items():
        if data.startswith(bom):
            return encoding, data[len(bom) :].decode(
                encoding.removesuffix("-bom"), "replace"
            )
    try:
        return "utf-8", data.decode()
    except UnicodeDecodeError:
        return "latin-1", data.decode("latin-1")


def texts(value, *paths):
    return [at(value, path, "") for path in paths]


def get_classification_values(scheme):
    return drop_nulls(
        v.get("$") if isinstance(v, dict) else v for v in each(scheme, "classification")
    )


def organizations(parent):
    return [at(o, "$", "") for o in each(parent, "affiliation.organization")]


class RecordFile:
    def __init__(self, file_path, batch_year, file_bytes, modified_at=None):
        self.path = file_path
        self.year = batch_year
        self.modified = modified_at
        self.id = file_path.split("/")[-1]
        self.encoding, self.text = decode(file_bytes)
        self.json = load_json(self.text)
        self.record = at(self.json, "abstracts-retrieval-response")
        self.is_record = isinstance(self.record, dict)
        self.authors = [
            a for g in self.each(AUTHOR_GROUPS_PATH) for a in each(g, "author")
        ]
        self.team = sorted({at(a, "@auid", "") for a in self.authors} - {""})
        self.pub_year = count(self.at(f"{DATE_PATH}.year"))
        subjects = [
            s for s in self.each(CLASSIFICATIONS_PATH) if at(s, "@type") == "SUBJABBR"
        ]
        self.codes = [
            code for scheme in subjects for code in get_classification_values(scheme)
        ]

    def at(self, path, default=None):
        return at(self.record, path, default)

    def each(self, path):
        return each(self.record, path)

    def date_parts(self):
        return [self.at(f"{DATE_PATH}.{part}") for part in ("day", "month", "year")]

    def reason(self):
        org_names = [
            at(o, "$")
            for g in self.each(AUTHOR_GROUPS_PATH)
            for o in each(g, "affiliation.organization")
        ]
        checks = {
            "bad_json": self.json is INVALID,
            "missing_path": None
            in map(
                self.at, (AUTHOR_GROUPS_PATH, DATE_PATH, f"{ITEM_INFO_PATH}.itemidlist")
            ),
            "bad_organization": None in org_names,
            "bad_classification": any(
                at(s, "@type") is None for s in self.each(CLASSIFICATIONS_PATH)
            ),
            "bad_date": self.date_parts()[0] is not None and None in self.date_parts(),
            "bad_seq": any(count(at(a, "@seq")) is None for a in self.authors),
        }
        return next((name for name, failed in checks.items() if failed), None)

    def message(self, citations):
        citation_count = citations.get(self.at(DOI_PATH))
        date_parts = self.date_parts()
        return {
            "id": self.id,
            "publicDate": None if date_parts[0] is None else "/".join(date_parts),
            "source": 1,
            "coAuthorship": max((count(a["@seq"]) for a in self.authors), default=0),
            "citationCount": None if citation_count is None else str(citation_count),
            "refCount": (
                self.at(f"{TAIL_PATH}.bibliography.@refcount", "0")
                if self.at(TAIL_PATH)
                else ""
            ),
            "Class": self.codes,
        }

    def paper(self, citations):
        message = self.message(citations)
        counts = (
            message["coAuthorship"],
            count(message["citationCount"]),
            count(message["refCount"]),
        )
        return papers.Paper(
            self.year, self.id, date(message["publicDate"]), 1.0, *counts, self.codes
        )

    def institutions(self):
        return [
            (
                at(a, "affiliation-country", "Unknown Country"),
                at(a, "affiliation-city", "Unknown City"),
                *texts(a, "affilname", "@href"),
            )
            for a in self.each("affiliation")
            if isinstance(a, dict)
        ]


def files(tables):
    rows = tables["record_files"]
    return [
        RecordFile(**row)
        for row in rows
        if not is_junk(row["file_path"], row["file_bytes"])
    ]


def records(tables):
    return [f for f in files(tables) if f.is_record]


def get_accepted_files(tables):
    return [f for f in files(tables) if not f.reason()]


def get_latest_records(tables):
    versions = group_by(records(tables), lambda f: f.id).values()
    return [max(group, key=lambda f: (f.modified, f.path)) for group in versions]


def citations(tables):
    return {row[0]: row[1] for row in latest_citation_counts(tables)}


def members(archive):
    """Return (path, bytes) for each non-junk file in the archive, or None if it is unreadable."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"]))
        entries = [(name, zip_file.read(name)) for name in zip_file.namelist()]
    except (zipfile.BadZipFile, zlib.error):
        return None
    return [member for member in entries if not is_junk(*member)]


def listed(tables, path, extract_fields):
    return [
        (f.path, pos, *extract_fields(element))
        for f in records(tables)
        for pos, element in enumerate(f.each(path), 1)
    ]


def unpack_archives(tables):
    rows = []
    for archive in tables["record_archives"]:
        name = archive["archive_name"]
        year = archive["batch_year"]
        entries = members(archive)
        if entries is None:
            rows.append((name, None, year, False, None, None, None))
        for path, data in entries or ():
            digest = hashlib.sha256(data).hexdigest()
            rows.append(
                (name, path, year, True, path.split("/")[-1], len(data), digest)
            )
    return rows


def decode_record_files(tables):
    return [
        (
            f.path,
            f.year,
            f.id,
            f.encoding,
            len(f.text),
            hashlib.sha256(f.text.encode()).hexdigest(),
        )
        + (f.json is not INVALID, f.is_record)
        for f in files(tables)
    ]


def quarantine_records(tables):
    return [(f.path, f.year, f.reason()) for f in files(tables) if f.reason()]


def parse_lookup_response(lookup):
    entries = at(load_json(lookup["response_body"]), "search-results.entry")
    if lookup["http_status"] == 200 and isinstance(entries, list) and entries:
        return count(at(entries[0], "citedby-count"))
    return None


def citation_count_history(tables):
    successes = [
        lookup
        for lookup in tables["citation_lookups"]
        if parse_lookup_response(lookup) is not None
    ]
    successes.sort(key=lambda lookup: (lookup["fetched_at"], lookup["lookup_id"]))
    rows = []
    for doi, lookups in group_by(successes, lambda lookup: lookup["doi"]).items():
        interval = None
        for day, cited_by in {
            lookup["fetched_at"].date(): parse_lookup_response(lookup)
            for lookup in lookups
        }.items():
            if interval is None:
                rows.append(interval := [doi, day, None, cited_by, None])
            elif cited_by != interval[3]:
                interval[2] = day
                rows.append(
                    interval := [doi, day, None, cited_by, cited_by - interval[3]]
                )
    return rows


def latest_citation_counts(tables):
    rows = []
    for doi, lookups in group_by(
        tables["citation_lookups"], lambda row: row["doi"]
    ).items():
        if successes := [
            row for row in lookups if parse_lookup_response(row) is not None
        ]:
            latest = max(
                successes, key=lambda row: (row["fetched_at"], row["lookup_id"])
            )
            failure_count = len(lookups) - len(successes)
            rows.append(
                (
                    doi,
                    parse_lookup_response(latest),
                    latest["fetched_at"],
                    len(lookups),
                    failure_count,
                )
            )
    return rows


def citedby_page_counts(tables):
    html_by_url = {page["url"]: page["html"] for page in tables["citedby_pages"]}
    rows = []
    for f in records(tables):
        links = [
            link for link in f.each("coredata.link") if at(link, "@rel") == "citedby"
        ]
        url = at(links[0], "@href") if links else None
        citation_count = None
        if html_by_url.get(url) is not None:
            header = pages.get_stripped_text(
                pages.HtmlTreeParser(html_by_url[url]).root.one(
                    "span[id=pageTitleHeader]"
                )
            )
            citation_count = int([*re.findall("[0-9]+", header or ""), 0][0])
        rows.append((f.path, url, citation_count))
    return rows


def papers_from_records(tables):
    citation_counts = citations(tables)
    return [
        (f.path, f.year, f.at(DOI_PATH), *f.paper(citation_counts)[1:])
        for f in get_accepted_files(tables)
    ]


def publish_record_papers(tables):
    citation_counts = citations(tables)
    encoder = json.JSONEncoder(ensure_ascii=False, separators=",:")
    return [
        (f.path, f"papers-{f.year}", encoder.encode(f.message(citation_counts)))
        for f in get_accepted_files(tables)
    ]


def records_to_report(tables):
    archived_files = [
        RecordFile(path, archive["batch_year"], data)
        for archive in tables["record_archives"]
        for path, data in members(archive) or ()
    ]
    citation_counts = citations(tables)
    valid_papers = [
        f.paper(citation_counts)
        for f in files(tables) + archived_files
        if not f.reason()
    ]
    return papers.report(
        papers.best(p._replace(classes=p.classes or [""]) for p in valid_papers)
    )


def daily_refresh(tables):
    record_rows = [(str(row[0]), *row[1:]) for row in records_to_report(tables)]
    return record_rows + [("articles", *row) for row in pages.pages_to_report(tables)]


def report_history(tables):
    timestamp_cols = dict.fromkeys(
        ("citation_lookups", "search_pages", "article_pages"), "fetched_at"
    )
    timestamp_cols["record_files"] = "modified_at"

    def get_snapshot(day):
        return {
            name: [row for row in tables[name] if row[col].date() <= day]
            for name, col in timestamp_cols.items()
        }

    days = {
        row[col].date() for name, col in timestamp_cols.items() for row in tables[name]
    }
    return [
        (day, *row) for day in days for row in daily_refresh(tables | get_snapshot(day))
    ]


def stream_record_arrivals(tables):
    delivery_counts = Counter(f.id for f in records(tables))
    return [
        (
            f.id,
            f.path,
            f.year,
            f.modified,
            f.at(DOI_PATH),
            f.at(TITLE_PATH),
            delivery_counts[f.id],
        )
        for f in get_latest_records(tables)
    ]


def profile_sections(tables):
    rows = []
    for year, group in group_by(records(tables), lambda f: f.year).items():
        parents = {
            "root": "",
            "item": "item",
            "bibrecord": "item.bibrecord",
            "head": HEAD_PATH,
        }
        for parent, path in parents.items():
            objects = [f.at(path) if path else f.record for f in group]
            entries = [
                item for o in objects if isinstance(o, dict) for item in o.items()
            ]
            for key, occurrences in group_by(entries, lambda item: item[0]).items():
                null_count = sum(value is None for _, value in occurrences)
                rows.append(
                    (
                        year,
                        parent,
                        key,
                        len(occurrences),
                        null_count,
                        len(group) - len(occurrences),
                    )
                )
    return rows


def profile_field_shapes(tables):
    def get_field_shape(f, path):
        parent_path, _, key = path.rpartition(".")
        parent = f.at(parent_path) if parent_path else f.record
        if not isinstance(parent, dict) or key not in parent:
            return key, "absent"
        return key, {type(None): "null", list: "array"}.get(type(parent[key]), "single")

    array_paths = (AUTHOR_GROUPS_PATH, CLASSIFICATIONS_PATH, REFERENCES, KEYWORDS_PATH)
    paths = (
        "affiliation",
        f"{HEAD_PATH}.correspondence",
        "coredata.link",
        *array_paths,
    )
    shape_sizes = [
        (get_field_shape(f, path), len(f.each(path)))
        for f in records(tables)
        for path in paths
    ]
    return [
        (*key, len(group), sum(n for _, n in group), max(n for _, n in group))
        for key, group in group_by(shape_sizes, lambda entry: entry[0]).items()
    ]


def affiliation_hierarchy(tables):
    return [
        (f.path, pos, *location, [a[2] for a in group], [a[3] for a in group])
        for f in records(tables)
        for pos, (location, group) in enumerate(
            group_by(f.institutions(), lambda a: a[:2]).items(), 1
        )
    ]


def affiliation_stats(tables):
    rows = []
    for f in records(tables):
        institutions = f.institutions()
        universities = {a[2] for a in institutions if "University" in a[2]}
        dimensions = (
            institutions,
            universities,
            {a[0] for a in institutions},
            {a[:2] for a in institutions},
        )
        rows.append((f.path, *map(len, dimensions)))
    return rows


def record_authors(tables):
    rows = []
    for f in records(tables):
        authors = [
            (author, group)
            for group in f.each(AUTHOR_GROUPS_PATH)
            for author in each(group, "author")
        ]
        for pos, (author, group) in enumerate(authors, 1):
            author_fields = texts(
                author, "preferred-name.ce:indexed-name", "@seq", "@auid"
            )
            affiliation_fields = texts(
                at(group, "affiliation"), "@afid", "@dptid", "country"
            )
            rows.append(
                (f.path, pos, *author_fields, *affiliation_fields, organizations(group))
            )
    return rows


def record_classifications(tables):
    return listed(
        tables,
        CLASSIFICATIONS_PATH,
        lambda scheme: (at(scheme, "@type"), get_classification_values(scheme)),
    )


def record_correspondence(tables):
    def extract_fields(contact):
        return *texts(at(contact, "person"), *NAME), organizations(contact)

    return listed(tables, f"{HEAD_PATH}.correspondence", extract_fields)


def record_source_info(tables):
    return [
        (
            f.path,
            *texts(f.at(HEAD_PATH), "citation-title", "abstracts"),
            at([*f.each(f"{HEAD_PATH}.source.website"), None][0], "ce:e-address.$", ""),
            f.at(f"{HEAD_PATH}.source.publisher.publishername", ""),
            *texts(f.at(DATE_PATH), "day", "month", "year"),
            f.at(f"{ITEM_INFO_PATH}.external-source", ""),
            *texts(
                f.at(f"{ITEM_INFO_PATH}.history.date-created"),
                "@day",
                "@month",
                "@year",
                "@timestamp",
            ),
        )
        for f in records(tables)
    ]


def record_references(tables):
    def extract_fields(ref):
        info = at(ref, "ref-info")
        authors = [
            at(a, "ce:indexed-name", "") for a in each(info, "ref-authors.author")
        ]
        return (
            *texts(ref, "@id", "ref-fulltext", "ce:source-text"),
            at(info, "ref-publicationyear.@first", ""),
            at(info, "ref-title.ref-titletext", "Title Not Available"),
            at(info, "ref-sourcetitle", ""),
            authors,
            len(authors),
            [at(c, "ce:text", "") for c in each(info, "ref-authors.collaboration")],
        )

    declared_counts = {
        f.path: f.at(f"{TAIL_PATH}.bibliography.@refcount", "0")
        for f in records(tables)
    }
    return [
        (*r[:2], declared_counts[r[0]], *r[2:])
        for r in listed(tables, REFERENCES, extract_fields)
    ]


def record_coredata(tables):
    fields = (
        "srctype",
        "dc:description",
        "prism:aggregationType",
        "prism:url",
        "dc:title",
    )
    return [
        (
            f.path,
            *texts(f.at("coredata"), *fields, "article-number"),
            f.at("coredata.prism:publicationName", "Publication Name Not Available"),
            *texts(f.at("coredata"), "dc:identifier", "dc:publisher"),
        )
        for f in records(tables)
    ]


def record_creators(tables):
    def extract_fields(creator):
        return texts(at(creator, "preferred-name"), *NAME) + texts(
            creator, "@auid", "author-url"
        )

    return listed(tables, "coredata.dc:creator.author", extract_fields)


def record_links(tables):
    return listed(tables, "coredata.link", lambda link: texts(link, "@rel", "@href"))


def record_keywords(tables):
    return listed(tables, KEYWORDS_PATH, lambda keyword: texts(keyword, "$"))


def record_subject_areas(tables):
    return listed(
        tables,
        "subject-areas.subject-area",
        lambda a: texts(a, "$", "@code", "@abbrev"),
    )
