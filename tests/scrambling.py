"""Fuzz well-formed tables with nulls, duplicates, hot keys, JSON shape changes and truncated text.

The mutations are synthetic and exercise combinations that the handwritten sample rows don't cover.
"""

import json
import random
import re

from tests.plain.common import INVALID, load_json
from tests.plain.records import decode

REPEATABLE_FIELDS = {
    *("author-group", "author", "organization", "correspondence", "classifications"),
    *(
        "classification",
        "website",
        "reference",
        "collaboration",
        "link",
        "author-keyword",
    ),
    "subject-area",
}
FUZZ_CELL_VALUES = [
    None,
    "0",
    " 7",
    "007",
    "1.0",
    "x",
    "1/1/2020",
    "30/02/2021",
    "[]",
    "['A',  'A' ,B]",
]
FUZZ_MARKUP = [
    "<!-- </li></div> -->",
    "<br>",
    "&nbsp;",
    " <em>é",
    "<script>'</h3>'</script>",
]


def fuzz_tables(tables, seed):
    """Return each table's rows as tuples, with random mutations suited to its kind of data."""
    rng = random.Random(seed)

    def with_probability(probability):
        return rng.random() < probability

    def fuzz_json_value(value, key=None):
        if with_probability(0.01):
            return rng.choice([None, None, type(value)()])
        if isinstance(value, list):
            items = [
                fuzz_json_value(item)
                for item in value
                for _ in range(1 + with_probability(0.1))
            ]
            return (
                items[0]
                if key in REPEATABLE_FIELDS and items and with_probability(0.1)
                else items
            )
        if isinstance(value, dict):
            value = {
                k: fuzz_json_value(item, k)
                for k, item in value.items()
                if not with_probability(0.004)
            }
        return (
            [None, value]
            if key in REPEATABLE_FIELDS and with_probability(0.2)
            else value
        )

    def fuzz_json_text(text):
        if load_json(text) is INVALID:
            return text
        text = json.dumps(
            fuzz_json_value(json.loads(text)), ensure_ascii=with_probability(0.5)
        )
        return text[: rng.randrange(len(text))] if with_probability(0.03) else text

    def fuzz_record_bytes(data):
        text = fuzz_json_text(decode(data)[1])
        return data and text.encode(rng.choice(["utf-8", "utf-8-sig", "utf-16"]))

    def fuzz_html(text):
        def inject_markup(end_tag_match):
            return end_tag_match[0] + rng.choice(FUZZ_MARKUP) * with_probability(0.1)

        if text is None or with_probability(0.03):
            return None
        head, main_tag, body = text.partition("<main>")
        body = re.sub(
            "class=",
            lambda match: "lost=" if with_probability(0.02) else match[0],
            body,
        )
        return head + main_tag + re.sub(r"</\w+>", inject_markup, body)

    def skew_to(hot_key):
        return lambda value: hot_key if with_probability(1 / 3) else value

    def inject_null(value):
        return None if with_probability(0.05) else value

    def fuzz_cell(value):
        return rng.choice(FUZZ_CELL_VALUES) if with_probability(0.1) else value

    mutators = {
        "paper_rows": dict.fromkeys(tables["paper_rows"][0], fuzz_cell)
        | {"paper_id": skew_to("70"), "batch": skew_to("2020")},
        "paper_messages": {"payload": fuzz_json_text},
        "series_rows": dict.fromkeys(
            ["pub_year", "pub_quarter", "total_score"], inject_null
        )
        | {"class_code": skew_to("HOT")},
        "record_files": {
            "file_bytes": fuzz_record_bytes,
            "file_path": lambda path: path + skew_to("/7")(""),
        },
        "citation_lookups": {
            "response_body": fuzz_json_text,
            "http_status": inject_null,
        },
        "citedby_pages": {"html": fuzz_html},
        "search_pages": {"html": fuzz_html, "subject": skew_to("cancer")},
        "article_pages": {
            "html": fuzz_html,
            "url": skew_to(tables["article_pages"][0]["url"]),
        },
        "listing_files": {"file_text": fuzz_json_text},
    }
    return {
        name: [
            tuple(
                mutators.get(name, {}).get(column, lambda x: x)(row[column])
                for column in row
            )
            for row in rows
        ]
        for name, rows in tables.items()
    }
