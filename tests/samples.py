"""Small sample tables covering edge cases.

All records, pages, people and messages here are synthetic test data, and many are intentionally
malformed.
"""

import copy
import io
import json
import zipfile
from datetime import datetime, timedelta

SITE_URL = "https://journals.example"
HEAD_PATH = "item.bibrecord.head"
MISSING = object()


def make_timestamp(seconds=0):
    return datetime(2024, 6, 1) + timedelta(seconds=seconds)


def make_reference(title, year="2019", source="Acta Probe"):
    ref_info = {
        "ref-title": {"ref-titletext": title},
        "ref-publicationyear": {"@first": year},
        "ref-sourcetitle": source,
        "ref-authors": {
            "author": {"ce:indexed-name": "Vek O."},
            "collaboration": [{}, None],
        },
    }
    return {"@id": "1", "ref-fulltext": f"{title}, {year}", "ref-info": ref_info}


def record(
    title="On tides",
    authors="ab",
    codes=("MEDI",),
    doi="10.1/a",
    cites=(),
    changes=None,
):
    """Build a record as a JSON string.

    `changes` maps dotted field paths to override values. Use MISSING to delete a field.
    """
    author_entries = [
        {"@seq": str(seq), "@auid": auid} for seq, auid in enumerate(authors, 1)
    ]
    affiliation = {
        "@afid": "60",
        "country": "Norland",
        "organization": {"$": "Tide University"},
    }
    scheme = {"@type": "SUBJABBR", "classification": list(codes)}
    head = {
        "citation-title": title,
        "abstracts": f"A study: {title}",
        "author-group": {"affiliation": affiliation, "author": author_entries},
        "correspondence": {
            "person": {"ce:surname": "Ødegård"},
            "affiliation": affiliation,
        },
        "enhancement": {"classificationgroup": {"classifications": scheme}},
        "source": {
            "publicationdate": {"year": "2020", "month": "2", "day": "29"},
            "website": [None, {"ce:e-address": {"$": "https://press.example"}}],
        },
    }
    item_info = {
        "itemidlist": {"ce:doi": doi},
        "history": {"date-created": {"@day": "01"}},
    }
    tail = {"bibliography": {"@refcount": "12", "reference": list(cites)}}
    link = {"@rel": "citedby", "@href": f"cited/{doi}"}
    body = {
        "item": {"bibrecord": {"head": head, "item-info": item_info, "tail": tail}},
        "coredata": {"prism:publicationName": "Acta Probe", "link": link},
        "affiliation": {
            "affilname": "Tide University",
            "affiliation-country": "Norland",
        },
        "authkeywords": {"author-keyword": {"$": "Sea  Level"}},
        "subject-areas": {"subject-area": {"$": "Medicine", "@abbrev": "MEDI"}},
    }
    for path, value in (changes or {}).items():
        *parents, key = path.split(".")
        target = body
        for parent in parents:
            target = target[parent]
        if value is MISSING:
            del target[key]
        else:
            target[key] = copy.deepcopy(value)
    return json.dumps({"abstracts-retrieval-response": body}, ensure_ascii=False)


def make_record_file(path, content, seconds=0):
    data = content.encode() if isinstance(content, str) else content
    return path, int(path[:4]), make_timestamp(seconds), data


def make_archive(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for path, content in members.items():
            zip_file.writestr(path, content)
    return buffer.getvalue()


def make_lookup_response(count):
    return json.dumps({"search-results": {"entry": [{"citedby-count": count}]}})


def paper(paper_id, citations=5, classes=("MEDI",), **overrides):
    defaults = {
        "publicDate": "1/2/2020",
        "source": 1,
        "coAuthorship": 2,
        "refCount": "10",
    }
    return {
        "id": paper_id,
        **defaults,
        "citationCount": citations,
        "Class": classes,
        **overrides,
    }


def message(batch, offset, payload, seconds=None):
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return (
        f"papers-{batch}",
        offset,
        make_timestamp(offset if seconds is None else seconds),
        text,
    )


def card(name, without=None):
    meta_class = "c-meta__item c-meta__item--block-at-lg"
    parts = {
        "title": f'<H3 class="c-card__title x">&nbsp;About <i>{name}</i> &amp; more </H3>',
        "link": f"<a href='/articles/{name}' class='c-card__link u-link-inherit'>read</a>",
        "summary": "<div class=c-card__summary><div><p>One\n two</div><p>1 < 2</div>",
        "authors": '<ul class="c-author-list c-author-list--compact c-author-list--truncated">'
        '<li><span itemprop="name"> Ana <span>Vek</span></span><li><span>et al.</span></ul>',
        "type": '<span class="c-meta__type">Research</span>',
        "date": '<time itemprop="datePublished">1 Feb 2020</time>',
        "journal": f'<div class="{meta_class} u-text-bold">Acta Probe</div>',
        "volume": f'<div class="{meta_class}">Volume: 3</div>',
    }
    body = "".join(html for part, html in parts.items() if part != without)
    return f'<li><article title="a > b" class="u-full-height c-card c-card--flush">{body}</article>'


def make_article_html(
    title,
    published_date="2020-02-01",
    authors=2,
    num_references=2,
    citing=(),
    metrics=None,
):
    authors_html = '<a data-test="author-name">Ana <!-- 1 -->Vek</a>' * authors
    metrics_html = "".join(
        f'<p class="c-article-metrics-bar__count">{metric}</p>'
        for metric in (
            ("12k&nbsp;Accesses", "4<b>Citations</b>") if metrics is None else metrics
        )
    )
    references_html = (
        '<li class="c-article-references__item"><p class="c-article-references__text">Vek <i>et al'
        '</i></p><ul><li><a href="old">Article</a><li><a href="a?x=1&amp;y=2">CAS Article'
        '</a></ul><a href="g">Google Scholar</a><a href="no">cas</a></li>'
    ) * num_references
    cited_by_html = "".join(
        '<li class="c-article-further-reading__item"><h3 class="c-article-further-reading__title">'
        + (
            f'<a href="{SITE_URL}/articles/{name}">By <i>{name}</i></a>'
            if name
            else "No link"
        )
        + '</h3><ul class="c-author-list"><li>Bo Lind</li></ul></li>'
        for name in citing
    )
    format_history_item = (
        '<li class="c-bibliographic-information__list-item">{}</li>'.format
    )
    return (
        "<script>let s = '<header>';</script><!-- <header></header> --><header><img></header>"
        f'<HEADER><h1 class="c-article-title">{title}</h1>{authors_html}{metrics_html}'
        '<b data-test="journal-volume"><span>volume</span>&nbsp;7</b></HEADER>'
        '<div class="c-article-section__content">No abstract</div>'
        '<section aria-labelledby="Abs1"><div class="c-article-section__content"><p> A <br> b</div>'
        f'</section><section aria-labelledby="Bib1"><ol>{references_html}</ol></section>'
        '<li class="c-article-references__item">Outside the list</li>'
        '<section aria-labelledby="inline-recommendations">'
        '<article class="c-article-recommendations-card"></article></section>'
        + format_history_item('Published <time datetime="1999-01-01">early</time>')
        + format_history_item(
            f'Published <time datetime="{published_date}">then</time>'
        )
        + format_history_item(
            'published <time datetime="1998-01-01">in lower case</time>'
        )
        + format_history_item("Published without a time")
        + f'<div id="further-reading-section"><div>Cited by</div><ul>{cited_by_html}</ul></div>'
    )


def make_search_page(page_id, subject, year, html):
    return (
        page_id,
        subject,
        year,
        f"{SITE_URL}/search/{page_id}",
        make_timestamp(),
        html,
    )


def make_article_fetch(fetch_id, name, html, status=200, seconds=0):
    return (
        fetch_id,
        f"{SITE_URL}/articles/{name}",
        make_timestamp(seconds),
        status,
        html,
    )


def make_listing(published_date, **overrides):
    detail = {
        "Published Date": published_date,
        "Authors List": ["A", None],
        "Cited": [{}],
        **overrides,
    }
    return {"Title": "T", "Authors": [""], "Detail": detail}


# The maximum values in this batch are 100 citations, 50 references and 10 authors.
PAPER_HEADER = "id,publicDate,source,coAuthorship,citationCount,refCount,Class"
PAPER_LINES = [
    "a,15/01/2020,1,10,100,50,\"['MEDI', 'COMP']\"",
    "a,15/01/2020,1,10,100,50,\"['MEDI', 'COMP']\"",
    "b,31/03/2020,1.5,5,50,25,MEDI",
    "c,01/02/2020,1,2,,10,['MEDI']",
    "d,01/07/2020,1,1,10,5,['COMP']",
    "e,01/10/2020,1,4,20,,['PHYS']",
    "f,,1,2,20,10,['COMP']",
]

PAPER_ROWS = [
    ("a", "2020", "15/01/2020", "1", "10", "100", "50", "['MEDI', 'COMP']"),
    ("a", "2020", "15/01/2020", "1", "10", "100", "50", "['MEDI', 'COMP']"),
    ("a", "2020", "15/1/2020", "1.0", " 10 ", "0100", "50", '["MEDI","COMP"]'),
    ("a", "2020", "15/01/2020", "1", "999", "99", "999", "['PHYS']"),
    ("a", "2021", "15/01/2020", "1", "3", "7", "2", "['MEDI', 'MEDI', 'medi']"),
    ("b", "2020", "31/02/2020", "1", "2", "20", "10", "[]"),
    ("b", "2021", None, "1", "2", "20", "10", "[]"),
    ("c", "2020", "2020-03-01", "NaN", "3.7", "12.0", "1,204", "MEDI"),
    ("d", "2020", "1/1/20201", "1e1", "+3", "-1", "2147483648", None),
    ("e", "2020", "01/07/2020 ", "1d", "\t3", "٣", "n/a", "['COMP',\n 'PHYS']"),
    ("f", "2020", "01/10/2020", "1", "40", None, "70", "['PHYS']"),
    ("g", "2020", "01/10/2020", "1", "1", "1", "1", "['A', 'C']"),
    ("g", "2020", "01/10/2020", "1", "1", "1", "1", "['A B']"),
    (' h,"\\ ', "2021", "29/02/2020", "1", "1", "0", "0", "['MEDI', '']"),
    ("#10", "2021", "01/01/0000", None, "5\n", "n/a", "n/a", "['COMP']"),
    ("i0", "007", "01/04/2019", "1", "1", "0", "3", "['ZERO']"),
    ("j", "a/b: c", "01/04/2019", "1", "1", "3", "3", "['MEDI']"),
    ("k", "unclassed", "01/04/2019", "1", None, None, None, None),
    ("N9990", "articles", "31/03/2019", "1.5", "5", "50", "25", "MEDI"),
    ("N0007", "articles", "31/03/2017", "1.5", "4", "3", "2", "UNKNOWN"),
    ("N99999x", "articles", "30/06/2021", "1.5", "4", None, "2", "MEDI"),
    *[
        (f"t{n}", "2022", "05/05/2022", "1", "2", str(n % 3), "4", "['TIES']")
        for n in range(14)
    ],
]

SERIES_ROWS = [
    ("existing", "A", 2017, 4, 9.0, 1),
    ("existing", "A", 2018, 2, 2.0, 1),
    ("existing", "A", 2018, 2, 2.0, 1),
    ("existing", "A", 2018, 4, None, 3),
    ("existing", "A", 2020, 1, 0.0, None),
    ("existing", "OUTSIDE", 2024, 1, 1.5, 1),
    ("existing", "", 2023, 4, 0.1234, 2),
    ("new", "A", 2018, 1, 5.0, 2),
    ("new", "A", 2018, 3, None, None),
    ("new", "A", 2018, 4, 1.0, 1),
    ("new", "A", 2025, 1, 12345678.0001, 1),
    ("new", 'b, "é"', 2016, 1, None, 4),
    ("new", 'b, "é"', 2019, 1, 0.3, 4),
    ("new", None, 2019, 1, 1.0, 1),
    ("new", "A", None, 1, 1.0, 1),
    ("new", "A", 2019, None, 1.0, 1),
    ("other", "A", 2019, 1, 100.0, 1),
    *[("new", f"T{n:02d}", 2019, 1 + n % 2, 0.1 * (n // 3), 1) for n in range(14)],
    *[("new", "RISER", 2020 + n // 4, 1 + n % 4, 2.0**n, 1) for n in range(14)],
]

PAPER_MESSAGES = [
    message(2020, 0, paper("a", classes=["MEDI", "COMP"]), seconds=0),
    message(2020, 1, paper("a", "5", ["MEDI", "COMP"], note="é 12"), seconds=40),
    message(2020, 2, paper("a", 4, ["COMP", "MEDI"]), seconds=60.000001),
    message(
        2020,
        5,
        [paper("b", 9, []), 7, None, {"id": ""}, [paper("x")], paper("b", 9, [])],
        20,
    ),
    message(
        2020,
        6,
        '{"id": 12, "source": 1.50, "coAuthorship": 12.0, "refCount": 1e2}',
        -86400,
    ),
    message(2020, 7, '{"id": "c", "id": "d", "citationCount": -0, "Class": ""}', 90000),
    message(
        2020, 8, paper(' e,"\\\n7 ', " 9 ", "MEDI", publicDate=None, refCount=""), 90020
    ),
    message(2021, 0, paper("a", None, publicDate="31/02/2020")),
    message(2021, 1, None),
    message(2021, 2, json.dumps([paper("f"), paper("g")])[:-9]),
    message(2021, 3, json.dumps(paper("h")) + " trailing"),
    message(2021, 4, "{'id': 'quotes'}"),
    message(2021, 5, '{"id": "n", "source": NaN}'),
    message(2021, 6, '{"id": "z", "source": 01}'),
    message(2021, 7, '{"id": "k", 12: 3}'),
    message(2021, 8, '{"id": "p"}, {"id": "q"}'),
    message(2022, 0, "[]"),
    message(2022, 1, "null"),
    message(2022, 2, "17"),
    message(2022, 3, ""),
    message(2030, 0, {"id": "bare"}),
    message(
        "articles", 3, [paper("N0007", 8, "MEDI", source=1.5), paper("N2", 8, "COMP")]
    ),
    message("articles", 9, [paper("N0007", 1, "MEDI", source=1.5)]),
]

_COMMON_REFERENCES = [
    make_reference("Old  Waves!"),
    make_reference("ÉBB and flow"),
    make_reference("old waves", "n/a"),
]
_AFFILIATIONS = [
    {
        "affilname": "Tide University",
        "affiliation-country": "Norland",
        "affiliation-city": "Vik",
    },
    "stray",
    {
        "affilname": "tide university",
        "affiliation-country": "Sudia",
        "affiliation-city": "Vik",
    },
    None,
    {
        "affilname": None,
        "affiliation-country": "Norland",
        "affiliation-city": "Vik",
        "@href": "h",
    },
    {"affiliation-country": ""},
    {},
]
_AUTHOR_GROUPS = [
    {"author": {"@seq": " 7 ", "@auid": "a"}, "affiliation": None},
    None,
    {
        "author": [
            {"@seq": "1", "@auid": "a"},
            None,
            {"@seq": "2", "@auid": ""},
            {"@seq": "3"},
        ]
    },
    {
        "affiliation": {
            "@afid": "61",
            "organization": [{"$": "One"}, None, {"$": "Two"}],
        }
    },
]
_CLASSIFICATION_SCHEMES = [
    {"@type": "AREA", "classification": "27"},
    {
        "@type": "SUBJABBR",
        "classification": [{"$": "COMP"}, "MEDI", {"x": "y"}, None, "COMP"],
    },
    {"@type": "SUBJABBR", "classification": {"$": "PHYS"}},
    {"@type": "SUBJABBR"},
]
_GROUP = f"{HEAD_PATH}.author-group"
_DATE = f"{HEAD_PATH}.source.publicationdate"
_SCHEME = f"{HEAD_PATH}.enhancement.classificationgroup.classifications"
_TAIL = "item.bibrecord.tail"
_EDGE_CASE_OVERRIDES = [
    {_GROUP: None},
    {_GROUP: []},
    {
        _GROUP: _AUTHOR_GROUPS,
        "affiliation": _AFFILIATIONS,
        _SCHEME: _CLASSIFICATION_SCHEMES,
    },
    {f"{_GROUP}.affiliation.organization": [{"x": "y"}], f"{_SCHEME}.@type": MISSING},
    {f"{_SCHEME}.@type": None, f"{_DATE}.month": MISSING},
    {f"{_DATE}.year": None, f"{_GROUP}.author": {"@seq": "x"}},
    {f"{_GROUP}.author": [{"@seq": "1.0", "@auid": "solo"}]},
    {_DATE: {}, _TAIL: {}, "authkeywords": None, "affiliation": None},
    {
        f"{_DATE}.day": "30",
        _TAIL: None,
        f"{HEAD_PATH}.enhancement": MISSING,
        "coredata": MISSING,
    },
    {
        f"{_TAIL}.bibliography.@refcount": None,
        "item.bibrecord.item-info.itemidlist": {},
    },
    {f"{_TAIL}.bibliography": {"@refcount": "many", "reference": {"ref-info": None}}},
    {
        "coredata.link": [
            {"@rel": "self", "@href": "s"},
            {"@rel": "citedby"},
            {"@rel": "citedby"},
        ]
    },
    {
        "authkeywords.author-keyword": [
            {"$": " sea level"},
            "bare",
            None,
            {"$": "SÉA"},
            {},
        ]
    },
    {
        "coredata.dc:creator": {
            "author": [{"preferred-name": {"ce:surname": "A"}}, {"@auid": "b"}]
        }
    },
    {"item": MISSING},
]
RECORD_FILES = [
    make_record_file("2020/x/1", record(cites=_COMMON_REFERENCES)),
    make_record_file(
        "2020/y/1", record("On tides, again", "abc", cites=_COMMON_REFERENCES)
    ),
    make_record_file("2019/z/1", record("Older", "az"), seconds=-5),
    make_record_file(
        "2020/x/2", record("Café", "bc", cites=_COMMON_REFERENCES).encode("latin-1")
    ),
    make_record_file(
        "2021/x/3",
        record("𝛼 rays", "abd", ["PHYS"], "10.1/b", _COMMON_REFERENCES).encode(
            "utf-16"
        ),
    ),
    make_record_file(
        "2021/x/4", b"\xfe\xff" + record("Ebb", "ef", doi="10.1/c").encode("utf-16-be")
    ),
    make_record_file(
        "2021/x/5", record("Flow", "fg", [], "10.1/d").encode("utf-8-sig")
    ),
    make_record_file(
        "2023/x/6",
        record(
            "Overview",
            "ch",
            doi="10.1/e",
            cites=[
                make_reference(title, "2020")
                for title in ("CAFÉ!", "cafe", "Overview", "On tides", "ebb", "?")
            ],
        ),
    ),
    *[
        make_record_file(
            f"2022/x/later{year}",
            record(
                f"Looking back from {year}",
                "ij",
                cites=[make_reference("Café", "2020"), make_reference("café", "2020")],
                changes={
                    f"{_DATE}.year": year,
                    "coredata.prism:publicationName": journal,
                },
            ),
        )
        for year, journal in (
            ("2021", "Acta Probe"),
            ("2022", None),
            ("2147483647", "Far Out"),
        )
    ],
    *[
        make_record_file(f"2022/x/flaw{n}", record(changes=overrides))
        for n, overrides in enumerate(_EDGE_CASE_OVERRIDES)
    ],
    make_record_file("2020/bad/2", record()[:-1], seconds=9),
    make_record_file("2020/bad/trailing", record() + "}"),
    make_record_file("2020/bad/cut-pair", b"\xff\xfe" + '"𝛼'.encode("utf-16-le")[:-2]),
    make_record_file("2020/bad/cut-unit", b"\xfe\xff" + '"ab'.encode("utf-16-be")[:-1]),
    make_record_file("2020/bad/cut-utf-8", '"é'.encode("utf-8-sig")[:-1]),
    make_record_file("2020/bad/only-a-mark", b"\xef\xbb\xbf"),
    make_record_file("2020/bad/null", "null"),
    make_record_file("2020/bad/array", '{"abstracts-retrieval-response": [{}]}'),
    make_record_file("2020/bad/twice", '{"failure": 1, "failure": 2}'),
    make_record_file("2020/bad/__MACOSX", "{}"),
    make_record_file("2020/x/empty", b""),
    make_record_file("2020/x/.DS_Store", record()),
    make_record_file("2020/__MACOSX/x/7", record()),
]

_UNCOMPRESSED_ARCHIVE = make_archive(
    {"2020/ok": record(), "2020/harmed": "intact"}, zipfile.ZIP_STORED
)
RECORD_ARCHIVES = [
    (
        "a.zip",
        2020,
        make_archive({"2020/": "", "2020/1": record(authors="abcde"), "2020/z": "{"}),
    ),
    (
        "b.zip",
        2018,
        make_archive(
            {"2018/z": record(), "2018/.DS_Store": "x", "__MACOSX/2018/z": "x"}
        ),
    ),
    ("junk.zip", 2019, make_archive({"2019/empty": ""})),
    ("bare.zip", 2019, make_archive({})),
    ("cut.zip", 2020, _UNCOMPRESSED_ARCHIVE[:100]),
    ("flipped.zip", 2020, _UNCOMPRESSED_ARCHIVE.replace(b"intact", b"broken")),
    ("nothing.zip", 2021, b""),
]

CITATION_LOOKUPS = [
    (1, "10.1/a", make_timestamp(0), 200, make_lookup_response("30")),
    (3, "10.1/a", make_timestamp(5), 200, make_lookup_response(" 20 ")),
    (2, "10.1/a", make_timestamp(5), 200, make_lookup_response("25")),
    (4, "10.1/a", make_timestamp(9), 500, make_lookup_response("99")),
    (5, "10.1/a", make_timestamp(9), 200, make_lookup_response("98")[:-1]),
    (6, "10.1/a", make_timestamp(9), 200, make_lookup_response("97") + "]"),
    (7, "10.1/a", make_timestamp(9), None, None),
    (8, "10.1/A", make_timestamp(0), 200, make_lookup_response("1")),
    (9, "10.1/b", make_timestamp(0), 200, make_lookup_response("0")),
    (10, "10.1/c", make_timestamp(0), 200, make_lookup_response("n/a")),
    (
        11,
        "10.1/c",
        make_timestamp(0),
        200,
        '{"search-results": {"entry": {"citedby-count": "3"}}}',
    ),
    (12, "10.1/d", make_timestamp(0), 200, make_lookup_response("4")),
    (13, "10.1/e", make_timestamp(0), 200, make_lookup_response("0")),
]

CITEDBY_PAGES = [
    (
        "cited/10.1/a",
        make_timestamp(),
        "<!--<span id=pageTitleHeader>8--><SPAN id='pageTitleHeader'>1,204",
    ),
    (
        "cited/10.1/b",
        make_timestamp(),
        '<span id="pageTitleHeader">&#160;<span x="5">1 </span> 2</span>3',
    ),
    ("cited/10.1/c", make_timestamp(), ""),
    ("cited/10.1/d", make_timestamp(), None),
    (
        "cited/10.1/e",
        make_timestamp(),
        '<span id="pageTitleHeader">No</span><span id="pageTitleHeader">7',
    ),
]

_CARD_PARTS = (
    "title",
    "link",
    "summary",
    "authors",
    "type",
    "date",
    "journal",
    "volume",
)
SEARCH_PAGES = [
    make_search_page(
        1,
        "cancer",
        2020,
        "".join(card("a", part) for part in _CARD_PARTS + (None,) * 3),
    ),
    make_search_page(2, "cancer", 2020, "".join(map(card, "bcdefgg"))),
    make_search_page(
        3, "Cancer", 2019, f"<!--{card('a')}--><script>{card('a')}</script>{card('b')}"
    ),
    make_search_page(
        4, "sea life/é*~", 2018, card("h") + card("a").replace("flush", "flush promo")
    ),
    make_search_page(5, "chemistry", 2021, None),
    make_search_page(6, "chemistry", 2022, ""),
    make_search_page(7, "", 2022, card("a")),
]

ARTICLE_PAGES = [
    make_article_fetch(1, "a", make_article_html("Stale")),
    make_article_fetch(
        3,
        "a",
        make_article_html("ON <i>tides</i>", citing=["b", "b", "a", None, "out"]),
        seconds=5,
    ),
    make_article_fetch(2, "a", make_article_html("Same time"), seconds=5),
    make_article_fetch(4, "a", make_article_html("Failed"), status=503, seconds=9),
    make_article_fetch(5, "a", "", seconds=9),
    make_article_fetch(
        6, "b", make_article_html("café", "2021-12-31", 0, 0, ["a", "h"], metrics=[" "])
    ),
    make_article_fetch(7, "c", make_article_html("Was an article")),
    make_article_fetch(8, "c", "<header>Sign in</header>", seconds=1),
    make_article_fetch(9, "d", make_article_html("Ebb", "2020-02-30")),
    make_article_fetch(10, "e", make_article_html("Ebb", "2020-2-1", metrics=[])),
    make_article_fetch(11, "f", None, status=404),
    make_article_fetch(12, "f", None, status=None),
    make_article_fetch(13, "h", make_article_html("Flow", "2018-07-01", 5, 1, ["b"])),
]

_MIXED_LISTINGS = [
    make_listing("2020-02-29", References="References section not found"),
    {"Detail": None},
    None,
    make_listing("2021-02-29"),
    make_listing(None),
    make_listing("2019-01-05", References=[{}, {}, {}], Cited=None),
]
LISTING_FILES = [
    (
        "extracts/run_2/data_research_cancer_2020.json",
        json.dumps(_MIXED_LISTINGS, indent=4),
    ),
    (
        "extracts/run_10/data_research_Cancer_2020.json",
        json.dumps([make_listing("2020-01-01")] * 101),
    ),
    (
        "extracts/run_3/data_research_a b+c%_2020.json",
        json.dumps([make_listing("2020-01-01")]),
    ),
    ("extracts/run_3/short.json", json.dumps([make_listing("2020-01-01")])),
    ("extracts/run_3/data_research_cancer_2019.json.bak", json.dumps(_MIXED_LISTINGS)),
    ("extracts/run_3/data_research_cancer_2018.json", json.dumps(_MIXED_LISTINGS)[:-1]),
    (
        "extracts/run_3/data_research_cancer_2021.json",
        json.dumps(make_listing("2020-01-01")),
    ),
    ("extracts/run_3/data_research_cancer_2022.json", "[]"),
    ("extracts/run_3/data_research_cancer_2023.json", ""),
]

SUBJECT_CLASSES = [
    ("cancer", "MEDI", True),
    ("chemistry", "CHEM", True),
    ("sea life/é*~", "BIOC", True),
    ("optics", "PHYS", False),
]

EDGE_CASE_TABLES = {
    "paper_rows": PAPER_ROWS,
    "paper_messages": PAPER_MESSAGES,
    "series_rows": SERIES_ROWS,
    "record_files": RECORD_FILES,
    "record_archives": RECORD_ARCHIVES,
    "citation_lookups": CITATION_LOOKUPS,
    "citedby_pages": CITEDBY_PAGES,
    "search_pages": SEARCH_PAGES,
    "article_pages": ARTICLE_PAGES,
    "listing_files": LISTING_FILES,
    "subject_classes": SUBJECT_CLASSES,
}
