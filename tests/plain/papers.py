"""Reference implementations of the queries over raw ingested paper rows."""

import math
import re
from collections import Counter, namedtuple
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

from tests.plain import series
from tests.plain.common import count, date, group_by, drop_nulls, safe_divide, total

Paper = namedtuple("Paper", "batch id date weight authors citations refs classes")


def weight(text):
    return float(text) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text or "") else None


FIELD_PARSERS = {
    "public_date": date,
    "source_weight": weight,
    "author_count": count,
    "citation_count": count,
    "ref_count": count,
}


def typed(row):
    classes = row["class_list"]
    if classes is not None:
        classes = tuple(
            re.split(r",\s*", "".join(c for c in classes if c not in "[]'\""))
        )
    values = (parse(row[name]) for name, parse in FIELD_PARSERS.items())
    return Paper(row["batch"], row["paper_id"], *values, classes)


def preference(p):
    classes = None if p.classes is None else ",".join(p.classes)
    return [
        (v is not None, v)
        for v in (p.citations, p.refs, p.authors, p.date, p.weight, classes)
    ]


def best(papers):
    return [
        max(versions, key=preference)
        for versions in group_by(papers, lambda p: p[:2]).values()
    ]


def kept(tables):
    return best(map(typed, tables["paper_rows"]))


def maxima(papers):
    count_fields = ("citations", "refs", "authors")
    return tuple(
        max(drop_nulls(getattr(p, name) for p in papers), default=None)
        for name in count_fields
    )


def score(p, max_counts):
    if None in (p.weight, p.citations, p.refs, p.authors) or not all(max_counts):
        return None
    raw_score = p.weight * (
        0.4 * (p.citations / max_counts[0] * 10)
        + 0.2 * (p.refs / max_counts[1] * 10)
        + 0.1 * (p.authors / max_counts[2] * 10)
    )
    return float(Decimal(repr(raw_score)).quantize(Decimal("0.0001"), ROUND_HALF_UP))


def compute_paper_scores(papers):
    maxima_by_batch = {
        batch: maxima(group)
        for batch, group in group_by(papers, lambda p: p.batch).items()
    }
    return [(p, score(p, maxima_by_batch[p.batch])) for p in papers]


def get_year_quarter(day):
    return (day.year, (day.month + 2) // 3) if day else (None, None)


def report(papers):
    entries = [
        ((p.batch, code, *get_year_quarter(p.date)), s)
        for p, s in compute_paper_scores(papers)
        for code in p.classes or ()
    ]
    rows = []
    for key, group in group_by(entries, lambda entry: entry[0]).items():
        total_score = total(s for _, s in group)
        rows.append((*key, total_score and round(total_score, 4), len(group)))
    return rows


def build_corpus(tables):
    """Deduplicate papers by ID across all batches and return (paper, is_complete) pairs."""
    rows = [
        (typed(row)._replace(batch=""), row["public_date"] is not None)
        for row in tables["paper_rows"]
    ]
    version_groups = group_by(rows, lambda row: row[0].id).values()
    deduped = [
        max(versions, key=lambda row: (preference(row[0]), row[1]))
        for versions in version_groups
    ]
    return [(p, has_date and None not in p[3:]) for p, has_date in deduped]


def build_peer_groups(paper_values):
    entries = [
        (code, p.date.year, p, value)
        for p, value in paper_values
        if p.date and value is not None
        for code in set(p.classes or ())
    ]
    return {
        key: [e[2:] for e in group]
        for key, group in group_by(entries, lambda e: e[:2]).items()
    }


def impact_report(tables):
    return report(kept(tables))


def impact_report_complete(tables):
    papers = [
        p if is_complete else p._replace(classes=None)
        for p, is_complete in build_corpus(tables)
    ]
    return [row[1:] for row in report(papers)]


def papers_to_trends(tables):
    rows = impact_report(tables)
    existing = series.forward_fill(row[1:] for row in rows if row[0] == "articles")
    new = series.sum_by_quarter(row[1:] for row in rows if row[0] != "articles")
    return series.accumulate_yearly_scores(series.sum_by_year(existing, new))


def typed_papers(tables):
    return [(*p, *get_year_quarter(p.date)) for p in map(typed, tables["paper_rows"])]


def dedup_papers(tables):
    version_groups = group_by(
        map(typed, tables["paper_rows"]), lambda p: p[:2]
    ).values()
    return [
        (*max(versions, key=preference), len(versions), len(set(versions)))
        for versions in version_groups
    ]


def paper_scores(tables):
    rows = []
    for papers in group_by(kept(tables), lambda p: p.batch).values():
        max_counts = maxima(papers)
        rows += [(p.batch, p.id, *max_counts, score(p, max_counts)) for p in papers]
    return rows


def class_frequencies(tables):
    entries = [
        (code, p.id) for p, _ in build_corpus(tables) for code in p.classes or ()
    ]
    return [
        (code, len(group), len(set(group)))
        for code, group in group_by(entries, lambda e: e[0]).items()
    ]


def corpus_counts(tables):
    papers = build_corpus(tables)
    classes = {code for p, _ in papers for code in p.classes or ()}
    class_entry_count = sum(len(p.classes) for p, is_complete in papers if is_complete)
    max_counts = maxima([p for p, _ in papers])
    return [
        (
            len(tables["paper_rows"]),
            len(papers),
            len(classes),
            class_entry_count,
            *max_counts,
        )
    ]


def paper_quality_audit(tables):
    rows = []
    for batch, group in group_by(
        tables["paper_rows"], lambda row: row["batch"]
    ).items():
        for name, parse in FIELD_PARSERS.items():
            invalid_rows = [row for row in group if parse(row[name]) is None]
            malformed_values = drop_nulls(row[name] for row in invalid_rows)
            most_common = min(
                malformed_values,
                key=lambda text: (-malformed_values.count(text), text),
                default=None,
            )
            paper_count = len({row["paper_id"] for row in invalid_rows})
            null_count = len(invalid_rows) - len(malformed_values)
            rows.append(
                (
                    batch,
                    name,
                    len(group),
                    null_count,
                    len(malformed_values),
                    paper_count,
                    most_common,
                )
            )
    return rows


def top_papers_per_class(tables):
    rows = []
    for key, group in build_peer_groups(compute_paper_scores(kept(tables))).items():
        ranked = sorted(group, key=lambda pair: (-pair[1], pair[0].id, pair[0].batch))[
            :10
        ]
        rows += [
            (*key, rank, p.batch, p.id, s, p.citations)
            for rank, (p, s) in enumerate(ranked, 1)
        ]
    return rows


def class_citation_percentiles(tables):
    rows = []
    for key, group in build_peer_groups((p, p.citations) for p in kept(tables)).items():
        counts = sorted(citations for _, citations in group)
        mean = sum(counts) / len(group)
        rows += [
            (p.batch, p.id, *key, c, counts.index(c) / len(group), safe_divide(c, mean))
            for p, c in group
        ]
    return rows


def approx_citation_quantiles(tables):
    rows = []
    for key, group in build_peer_groups((p, p.citations) for p in kept(tables)).items():
        counts = sorted(citations for _, citations in group)
        quantiles = (counts[math.ceil(q * len(group)) - 1] for q in (0.5, 0.9, 0.99))
        rows.append((*key, len(group), *quantiles))
    return rows


def class_cooccurrence(tables):
    papers = [
        (sorted(set(p.classes or ())), s) for p, s in compute_paper_scores(kept(tables))
    ]
    class_counts = Counter(code for codes, _ in papers for code in codes)
    pairs = [(pair, s) for codes, s in papers for pair in combinations(codes, 2)]
    return [
        (
            a,
            b,
            len(group),
            total(s for _, s in group),
            len(group) / (class_counts[a] + class_counts[b] - len(group)),
        )
        for (a, b), group in group_by(pairs, lambda entry: entry[0]).items()
    ]
