"""Reference implementations of the streaming queries over the paper message topics."""

from collections import Counter

from tests.plain import papers
from tests.plain.common import INVALID, group_by, drop_nulls, load_json

MESSAGE_FIELDS = {
    "paper_id": "id",
    "public_date": "publicDate",
    "source_weight": "source",
    "author_count": "coAuthorship",
    "citation_count": "citationCount",
    "ref_count": "refCount",
    "class_list": "Class",
}


def cell(value):
    if isinstance(value, list):
        return "[" + ", ".join(f"'{code}'" for code in drop_nulls(value)) + "]"
    return value or None


def elements(message):
    """Yield (pos, rejection reason, element) per payload element. Valid papers have reason None."""
    payload = load_json(message["payload"])
    if payload is INVALID:
        yield 0, "no_payload" if message["payload"] is None else "bad_json", None
        return
    for pos, element in enumerate(
        payload if isinstance(payload, list) else [payload], 1
    ):
        if not isinstance(element, dict):
            yield pos, "not_object", None
        else:
            yield pos, None if element.get("id") else "no_id", element


def sent(tables):
    return [
        {
            "batch": message["topic"].removeprefix("papers-"),
            "offset": message["msg_offset"],
            "pos": pos,
        }
        | {name: cell(element.get(key)) for name, key in MESSAGE_FIELDS.items()}
        for message in tables["paper_messages"]
        for pos, reason, element in elements(message)
        if reason is None
    ]


def land_paper_stream(tables):
    return [
        (row["batch"], *(row[name] for name in MESSAGE_FIELDS)) for row in sent(tables)
    ]


def stream_to_report(tables):
    return papers.report(papers.best(map(papers.typed, sent(tables))))


def resume_article_stream(tables):
    rows = [row for row in sent(tables) if row["batch"] == "articles"]
    return [(row["offset"], row["pos"], *papers.typed(row)[1:]) for row in rows]


def merge_year_topics(tables):
    rows_by_batch = group_by(sent(tables), lambda row: row["batch"])
    rows_by_year = {
        year: rows_by_batch.get(str(year), []) for year in range(2018, 2024)
    }
    topic_counts = Counter(
        paper_id
        for rows in rows_by_year.values()
        for paper_id in {row["paper_id"] for row in rows}
    )
    result = []
    for year, rows in rows_by_year.items():
        paper_ids, offsets = {row["paper_id"] for row in rows}, [
            row["offset"] for row in rows
        ]
        offset_range = min(offsets, default=None), max(offsets, default=None)
        multi_topic_count = sum(topic_counts[paper_id] > 1 for paper_id in paper_ids)
        result.append(
            (
                f"papers-{year}",
                len(rows),
                len(paper_ids),
                multi_topic_count,
                *offset_range,
            )
        )
    return result


def year_topics_to_report(tables):
    years = {str(year) for year in range(2018, 2024)}
    rows = [row for row in sent(tables) if row["batch"] in years]
    return papers.impact_report_complete({"paper_rows": rows})


def stream_dead_letters(tables):
    return [
        (message["topic"], message["msg_offset"], pos, reason)
        for message in tables["paper_messages"]
        for pos, reason, _ in elements(message)
        if reason
    ]


def stream_dedup_papers(tables):
    return list(set(map(papers.typed, sent(tables))))


def stream_running_maxima(tables):
    result = []
    for batch, rows in group_by(sent(tables), lambda row: row["batch"]).items():
        parsed_papers = [papers.typed(row) for row in rows]
        max_counts = papers.maxima(parsed_papers)
        first_offsets_at_max = [
            min(
                row["offset"]
                for row, p in zip(rows, parsed_papers)
                if getattr(p, name) == max_count
            )
            for name, max_count in zip(("citations", "refs", "authors"), max_counts)
            if max_count is not None
        ]
        result.append(
            (batch, len(rows), *max_counts, max(first_offsets_at_max, default=None))
        )
    return result


def stream_producer_runs(tables):
    sessions = []
    for message in sorted(
        tables["paper_messages"], key=lambda m: (m["topic"], m["sent_at"])
    ):
        same_topic = sessions and sessions[-1][0] == message["topic"]
        if (
            not same_topic
            or (message["sent_at"] - sessions[-1][2]).total_seconds() > 20
        ):
            sessions.append([message["topic"], message["sent_at"], None, 0, 0])
        sessions[-1][2] = message["sent_at"]
        sessions[-1][3] += 1
        sessions[-1][4] += sum(reason is None for _, reason, _ in elements(message))
    return sessions


def upsert_papers(tables):
    existing = {p[:2]: p for p in papers.kept(tables)}
    ordered_updates = sorted(sent(tables), key=lambda row: (row["offset"], row["pos"]))
    merged = existing | {p[:2]: p for p in map(papers.typed, ordered_updates)}
    return [
        (
            *p,
            (
                "inserted"
                if key not in existing
                else "unchanged" if existing[key] == p else "updated"
            ),
        )
        for key, p in merged.items()
    ]


def refresh_changed_reports(tables):
    merged = [papers.Paper(*row[:-1]) for row in upsert_papers(tables)]
    old_report = {row[:4]: row[4:] for row in papers.impact_report(tables)}
    new_report = {row[:4]: row[4:] for row in papers.report(merged)}
    joined = [
        (key, old_report.get(key, (None, 0)), new_report.get(key, (None, 0)))
        for key in old_report | new_report
    ]
    return [
        (*key, old[0], new[0], old[1], new[1]) for key, old, new in joined if old != new
    ]
