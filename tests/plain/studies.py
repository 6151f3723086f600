"""The profiles, networks and linkage queries, with every pair spelled out."""

import math
import re
import statistics
from collections import Counter
from itertools import combinations

import numpy as np

from tests.plain import pages, papers, records
from tests.plain.common import (
    at,
    count,
    group_by,
    parse_iso_date,
    drop_nulls,
    safe_divide,
    title_key,
    total,
)
from tests.plain.records import (
    DOI_PATH,
    AUTHOR_GROUPS_PATH,
    KEYWORDS_PATH,
    REFERENCES,
    TAIL_PATH,
    TITLE_PATH,
    citations,
    get_latest_records,
)

CITED_TITLE_PATH = "ref-info.ref-title.ref-titletext"
CITED_YEAR_PATH = "ref-info.ref-publicationyear.@first"


def collect(pairs):
    return {
        key: [value for _, value in g]
        for key, g in group_by(pairs, lambda pair: pair[0]).items()
    }


def find_connected_components(groups):
    """Each member's set of members that it is connected to."""
    reach = {}
    for members in groups:
        merged = set(members).union(*(reach.get(member, ()) for member in members))
        reach.update(dict.fromkeys(merged, merged))
    return reach


def compute_pagerank(nodes, edges):
    """The ranks as the solution of their linear system."""
    if not nodes:
        return {}
    index = {node: i for i, node in enumerate(nodes)}
    size = len(nodes)
    moves = np.zeros((size, size))
    for source, target in edges:
        moves[index[target], index[source]] = 1
    moves[:, moves.sum(axis=0) == 0] = 1
    moves /= moves.sum(axis=0)
    ranks = np.full(size, 1 / size)
    for _ in range(250):
        ranks = 0.15 / size + 0.85 * (moves @ ranks)
    return dict(zip(nodes, ranks.tolist()))


def author_impact(tables):
    cited, rows = citations(tables), []
    for auid, own in collect(
        (a, f) for f in get_latest_records(tables) for a in f.team
    ).items():
        counts = sorted((cited.get(f.at(DOI_PATH), 0) for f in own), reverse=True)
        entries = [[records.texts(a, "@auid", "@seq") for a in f.authors] for f in own]
        led = sum([auid, "1"] in of_record for of_record in entries)
        h_index = sum(n >= place for place, n in enumerate(counts, 1))
        rows.append(
            (
                auid,
                len(own),
                led,
                sum(1 / len(f.team) for f in own),
                sum(counts),
                h_index,
            )
        )
    return rows


def institution_impact(tables):
    cited = citations(tables)
    valid = [f for f in get_latest_records(tables) if not f.reason()]
    credits = []
    for f, (paper, score) in zip(
        valid, papers.compute_paper_scores([f.paper(cited) for f in valid])
    ):
        ids = {at(g, "affiliation.@afid", "") for g in f.each(AUTHOR_GROUPS_PATH)} - {
            ""
        }
        year = paper.date and paper.date.year
        credits += [
            ((afid, year), (score, safe_divide(score, len(ids)))) for afid in ids
        ]
    return [(*key, len(g), *map(total, zip(*g))) for key, g in collect(credits).items()]


def journal(file):
    return file.at("coredata.prism:publicationName", "Publication Name Not Available")


def journal_impact(tables):
    cited = citations(tables)
    counts = collect(
        ((journal(f), f.pub_year), cited.get(f.at(DOI_PATH)))
        for f in get_latest_records(tables)
    )
    rows = []
    for key, g in counts.items():
        some = drop_nulls(g)
        middle = (
            (statistics.mean(some), statistics.median(some)) if some else (None, None)
        )
        rows.append((*key, len(g), len(some), some.count(0), *middle))
    return rows


def keyword_trends(tables):
    dated = [f for f in get_latest_records(tables) if f.pub_year is not None]
    years, uses = Counter(f.pub_year for f in dated), []
    for f in dated:
        keywords = {
            " ".join(at(k, "$", "").lower().split()) for k in f.each(KEYWORDS_PATH)
        } - {""}
        uses += [(keyword, f.pub_year) for keyword in keywords]
    return [
        (
            keyword,
            year,
            g.count(year),
            g.count(year) / years[year],
            sum(y <= year for y in g),
        )
        for keyword, g in collect(uses).items()
        for year in set(g)
    ]


def reference_age_by_class(tables):
    ages = collect(
        ((code, f.pub_year), f.pub_year - year)
        for f in get_latest_records(tables)
        if f.pub_year is not None
        for year in drop_nulls(
            count(at(ref, CITED_YEAR_PATH)) for ref in f.each(REFERENCES)
        )
        if year <= f.pub_year
        for code in set(f.codes)
    )
    return [
        (
            *key,
            len(g),
            sum(g) / len(g),
            statistics.median_low(g),
            sum(a <= 5 for a in g) / len(g),
        )
        for key, g in ages.items()
    ]


def count_pairs(sets):
    alone = Counter(member for members in sets for member in members)
    joint = Counter(
        pair for members in sets for pair in combinations(sorted(members), 2)
    )
    return [(a, b, n, alone[a], alone[b]) for (a, b), n in joint.items()]


def country_collaboration(tables):
    sets = [
        {at(a, "affiliation-country", "") for a in f.each("affiliation")} - {""}
        for f in get_latest_records(tables)
    ]
    return [(*row, row[2] / math.sqrt(row[3] * row[4])) for row in count_pairs(sets)]


def cocited_works(tables):
    sets = [
        {title_key(at(r, CITED_TITLE_PATH)) for r in f.each(REFERENCES)}
        for f in get_latest_records(tables)
    ]
    return [row for row in count_pairs([works - {""} for works in sets]) if row[2] >= 3]


def top_overlaps(sets, k):
    for own, members in sets.items():
        others = [
            (-len(members & theirs), len(theirs), other)
            for other, theirs in sets.items()
        ]
        best = sorted(other for other in others if other[0] and other[2] != own)[:k]
        for place, (shared, size, other) in enumerate(best, 1):
            yield own, place, other, -shared, size


def related_records(tables):
    def works(f):
        return {title_key(at(r, CITED_TITLE_PATH)) for r in f.each(REFERENCES)} - {""}

    return list(top_overlaps({f.id: works(f) for f in get_latest_records(tables)}, 10))


def find_best_match(text, works):
    key = title_key(text)
    years = {int(n) for n in re.findall("[0-9]+", text or "")}
    matches = [work for work in works if work[1] in years and work[0] in key]
    return min(matches, key=lambda work: (-len(work[0]), work), default=None)


def cited_works_catalog(tables):
    stated, free = [], []
    for f in get_latest_records(tables):
        for r in f.each(REFERENCES):
            work = title_key(at(r, CITED_TITLE_PATH)), count(at(r, CITED_YEAR_PATH))
            if work[0] and work[1] is not None:
                stated.append((work, f.id))
            else:
                free.append((at(r, "ref-fulltext"), f.id))
    works = collect(set(stated))
    recovered = {(find_best_match(text, works), citer) for text, citer in free} - set(
        stated
    )
    from_site = {
        (find_best_match(row[2], works), row[0])
        for row in pages.article_references(tables)
    }
    recovered, from_site = (
        Counter(work for work, _ in found) for found in (recovered, from_site)
    )
    return [
        (*w, len(g) + recovered[w], recovered[w], from_site[w])
        for w, g in works.items()
    ]


def distinct_authors(tables):
    classes = collect(
        ((code, year), f)
        for f in get_latest_records(tables)
        for code in set(f.codes)
        for year in (f.year, None)
    )
    return {
        key: (len(g), len({a for f in g for a in f.team})) for key, g in classes.items()
    }


def approx_top_cited_sources(tables):
    references = [ref for f in get_latest_records(tables) for ref in f.each(REFERENCES)]
    titles = [at(ref, "ref-info.ref-sourcetitle") for ref in references]
    counts = Counter(filter(None, titles))
    return [(title, n) for title, n in counts.items() if 200 * n >= counts.total()]


def coauthor_pairs(tables):
    shared = collect(
        (pair, f)
        for f in get_latest_records(tables)
        for pair in combinations(f.team, 2)
    )
    return [
        (*pair, len(g), sum(1 / (len(f.team) - 1) for f in g))
        + (min(f.year for f in g), max(f.year for f in g))
        for pair, g in shared.items()
        if len(g) > 1
    ]


def coauthor_components(tables):
    reach = find_connected_components(f.team for f in get_latest_records(tables))
    return [(auid, min(others), len(others)) for auid, others in reach.items()]


def article_citation_rank(tables):
    links = {
        (row[3], row[0]) for row in pages.article_cited_by(tables) if row[3] is not None
    }
    nodes = sorted({*pages.articles(tables), *(source for source, _ in links)})
    edges = [(source, target) for source, target in links if source != target]
    cited = Counter(target for _, target in edges)
    return [
        (url, cited[url], rank) for url, rank in compute_pagerank(nodes, edges).items()
    ]


def resolve_references(tables):
    corpus, rows = get_latest_records(tables), []
    works = group_by(corpus, lambda f: (title_key(f.at(TITLE_PATH)), f.pub_year))
    for f in corpus:
        for pos, ref in enumerate(f.each(REFERENCES), 1):
            key = title_key(at(ref, CITED_TITLE_PATH))
            year = count(at(ref, CITED_YEAR_PATH))
            found = works.get((key, year), []) if key and year is not None else []
            if len(found) == 1 and found[0] is not f:
                rows.append(
                    (f.id, pos, found[0].id, bool(set(f.team) & set(found[0].team)))
                )
    return rows


def match_articles_to_records(tables):
    dated = [
        f
        for f in get_latest_records(tables)
        if f.pub_year is not None and title_key(f.at(TITLE_PATH))
    ]
    titled = group_by(dated, lambda f: title_key(f.at(TITLE_PATH)))
    rows = []
    for url, title, *_, published in pages.article_details(tables):
        if day := parse_iso_date(published):
            same_title = titled.get(title_key(title), [])
            ranked = sorted(
                (abs(f.pub_year - day.year), f.id, f.pub_year) for f in same_title
            )
            if near := [entry for entry in ranked if entry[0] <= 1]:
                rows.append((url, near[0][1], day.year, near[0][2], len(near)))
    return rows


def reconcile_citation_counts(tables):
    cited = citations(tables)
    shown = {row[0]: row[2] for row in records.citedby_page_counts(tables)}
    gaps = []
    for f in get_latest_records(tables):
        lookup = cited.get(f.at(DOI_PATH))
        page = shown[f.path]
        gap = None
        if lookup is None:
            verdict = "neither" if page is None else "page_only"
        elif page is None:
            verdict = "lookup_only"
        else:
            gap = abs(lookup - page)
            verdict = (
                "equal"
                if not gap
                else "page_higher" if page > lookup else "lookup_higher"
            )
        gaps.append(((f.year, verdict), gap))
    return [
        (*key, len(g), total(g), max(drop_nulls(g), default=None))
        for key, g in collect(gaps).items()
    ]


def get_citation_pairs(tables):
    by_id = {f.id: f for f in get_latest_records(tables)}
    return [
        (by_id[a], by_id[b])
        for a, b in {row[0:3:2] for row in resolve_references(tables)}
    ]


def class_citation_flows(tables):
    flows = [
        ([*a.codes, ""][0], [*b.codes, ""][0]) for a, b in get_citation_pairs(tables)
    ]
    made = Counter(citing for citing, _ in flows)
    return [(*flow, n, n / made[flow[0]]) for flow, n in Counter(flows).items()]


def journal_impact_factors(tables):
    dated = [f for f in get_latest_records(tables) if f.pub_year is not None]
    citers = collect(((b.id, a.pub_year), a) for a, b in get_citation_pairs(tables))
    rows = []
    for name, published in group_by(dated, journal).items():
        for year in {f.pub_year for f in dated}:
            if citable := [f for f in published if year - f.pub_year in (1, 2)]:
                sources = [
                    journal(a) for f in citable for a in citers.get((f.id, year), ())
                ]
                counts = len(sources), len(sources) - sources.count(name)
                factors = [n / len(citable) for n in counts]
                rows.append((name, year, len(citable), len(sources), *factors))
    return rows


def record_outcomes(tables):
    cited, outcomes = citations(tables), []
    for f in records.files(tables):
        outcome = f.reason()
        if not outcome:
            paper = f.paper(cited)
            needed = {
                "no_doi": f.at(DOI_PATH),
                "no_citation_count": paper.citations,
                "no_ref_count": paper.refs,
                "no_date": paper.date,
                "no_class": f.codes or None,
            }
            outcome = next(
                (name for name, value in needed.items() if value is None), "complete"
            )
        outcomes.append((f.year, outcome))
    years = Counter(year for year, _ in outcomes)
    return [(*key, n, n / years[key[0]]) for key, n in Counter(outcomes).items()]


def declared_count_audit(tables):
    compared = []
    for f in get_latest_records(tables):
        last_author = max(
            drop_nulls(count(at(a, "@seq")) for a in f.authors), default=None
        )
        refcount = (
            f.at(f"{TAIL_PATH}.bibliography.@refcount", "0")
            if f.at(TAIL_PATH)
            else None
        )
        compared.append(((f.year, "author_count"), (last_author, len(f.team))))
        compared.append(
            ((f.year, "ref_count"), (count(refcount), len(f.each(REFERENCES))))
        )
    rows = []
    for key, g in collect(compared).items():
        gaps = [declared - listed for declared, listed in g if declared is not None]
        verdicts = (
            gaps.count(0),
            sum(gap > 0 for gap in gaps),
            sum(gap < 0 for gap in gaps),
        )
        rows.append(
            (*key, len(g) - len(gaps), *verdicts, max(map(abs, gaps), default=None))
        )
    return rows
