"""Reference implementations of the search page, article page and listing file queries.

HTML pages are parsed into a full element tree.
"""

import json
import re
from html.parser import HTMLParser
from urllib.parse import quote

from tests.plain import papers
from tests.plain.common import at, group_by, parse_iso_date, load_json

SITE_URL = "https://journals.example"
VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
REFERENCE_SELECTORS = "section[aria-labelledby=Bib1]", "li.c-article-references__item"
CITING_SELECTORS = (
    "div[id=further-reading-section]",
    "li.c-article-further-reading__item",
)
SIMILAR_SELECTORS = (
    "section[aria-labelledby=inline-recommendations]",
    "article.c-article-recommendations-card",
)
CARD_SELECTOR = "article[class=u-full-height c-card c-card--flush]"
CARD_AUTHORS_SELECTOR = (
    "ul[class=c-author-list c-author-list--compact c-author-list--truncated]"
)


class Element:
    def __init__(self, name, attributes):
        self.name = name
        self.attributes = dict(attributes)
        self.children = []

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.descendants()

    def nodes(self):
        return [node for node in self.descendants() if isinstance(node, str)]

    def all(self, selector, descendant_selector=None):
        tag, required_class = re.match(r"(\w+)(?:\.([\w-]+))?", selector).groups()
        required_attributes = dict(re.findall(r"\[([\w-]+)=([^]]*)]", selector))
        matches = [
            e
            for e in self.descendants()
            if isinstance(e, Element)
            and e.name == tag
            and required_attributes.items() <= e.attributes.items()
            and (
                not required_class
                or required_class in e.attributes.get("class", "").split()
            )
        ]
        return (
            list(dict.fromkeys(x for e in matches for x in e.all(descendant_selector)))
            if descendant_selector
            else matches
        )

    def one(self, *selectors):
        return next(iter(self.all(*selectors)), None)


class HtmlTreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Element("", ())
        self.open, self.in_text = [self.root], False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element, self.in_text = Element(tag, attrs), False
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        self.in_text = False
        depths = [
            depth for depth, element in enumerate(self.open) if element.name == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        siblings = self.open[-1].children
        if self.open[-1].name not in ("script", "style"):
            siblings.append(siblings.pop() + data if self.in_text else data)
            self.in_text = True


def text(element):
    return element and "".join(element.nodes()).strip()


def get_stripped_text(element):
    return element and "".join(node.strip() for node in element.nodes())


def href(element):
    return element and element.attributes.get("href")


def parse_all_cards(tables):
    meta_classes = "c-meta__item c-meta__item--block-at-lg"
    for page in tables["search_pages"]:
        cards = HtmlTreeParser(page["html"] or "").root.all(CARD_SELECTOR)
        for pos, card in enumerate(cards[:10], 1):
            path = href(card.one("a[class=c-card__link u-link-inherit]"))
            author_list = card.one(CARD_AUTHORS_SELECTOR)
            fields = {
                "title": text(card.one("h3.c-card__title")),
                "link": None if path is None else SITE_URL + path,
                "summary": text(card.one("div.c-card__summary")) or "",
                "authors": (
                    [text(e) for e in author_list.all("span[itemprop=name]")]
                    if author_list
                    else []
                ),
                "article_type": text(card.one("span.c-meta__type")),
                "open_access": text(card.one("span.u-color-open-access")) or "",
                "publication_date": text(card.one("time[itemprop=datePublished]")),
                "journal_title": text(
                    card.one(f"div[class={meta_classes} u-text-bold]")
                ),
                "volume_and_pages": text(card.one(f"div[class={meta_classes}]")) or "",
            }
            yield (page["page_id"], pos, page["subject"], page["search_year"]), fields


def latest(fetches):
    return max(fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))


def parse_latest_pages(tables):
    successful_fetches = [
        f for f in tables["article_pages"] if f["http_status"] == 200 and f["html"]
    ]
    fetches_by_url = group_by(successful_fetches, lambda fetch: fetch["url"])
    return {
        url: HtmlTreeParser(latest(fetches)["html"]).root
        for url, fetches in fetches_by_url.items()
    }


def articles(tables):
    return {
        url: page
        for url, page in parse_latest_pages(tables).items()
        if len(page.all("header")) > 1
    }


def items(tables, selectors):
    for url, page in articles(tables).items():
        for pos, item in enumerate(page.all(*selectors), 1):
            yield url, pos, item


def class_of(tables, subject):
    class_by_subject = {
        row["subject"]: row["class_code"] for row in tables["subject_classes"]
    }
    return class_by_subject.get(subject, "UNKNOWN")


def harvest_search_cards(tables):
    return [
        (*key, *card.values())
        for key, card in parse_all_cards(tables)
        if None not in card.values()
    ]


def rejected_search_cards(tables):
    return [
        (
            *key,
            card["title"],
            card["link"],
            next(f"no_{field}" for field in card if card[field] is None),
        )
        for key, card in parse_all_cards(tables)
        if None in card.values()
    ]


def article_details(tables):
    rows = []
    for url, page in articles(tables).items():
        header = page.all("header")[1]
        volume = get_stripped_text(header.one("b[data-test=journal-volume]"))
        metric_elements = header.all("p.c-article-metrics-bar__count")
        metrics = [" ".join(e.nodes()).split() for e in metric_elements]
        published_date = None
        for item in page.all("li.c-bibliographic-information__list-item"):
            if "Published" in text(item) and item.one("time"):
                published_date = item.one("time").attributes.get("datetime")
        row = (
            url,
            get_stripped_text(header.one("h1.c-article-title")),
            get_stripped_text(
                header.one("li.c-article-identifiers__item[data-test=article-category]")
            ),
            [get_stripped_text(e) for e in header.all("a[data-test=author-name]")],
            get_stripped_text(header.one("a[data-test=journal-link]")),
            volume and volume[6:],
            get_stripped_text(header.one("span[data-test=article-number]")),
            get_stripped_text(header.one("span[data-test=article-publication-year]")),
            *[words[0] if words else None for words in (metrics + [[], []])[:2]],
            get_stripped_text(
                page.one(
                    "section[aria-labelledby=Abs1]", "div.c-article-section__content"
                )
            ),
            published_date,
        )
        rows.append(row)
    return rows


def article_references(tables):
    link_types = ("Article", "CAS", "Google Scholar")
    rows = []
    for url, pos, item in items(tables, REFERENCE_SELECTORS):
        links = {
            next((t for t in link_types if t in text(a)), None): href(a)
            for a in item.all("a")
        }
        reference_text = get_stripped_text(item.one("p.c-article-references__text"))
        rows.append((url, pos, reference_text, *map(links.get, link_types)))
    return rows


def article_recommendations(tables):
    card_class = "c-article-recommendations-card"
    return [
        (
            url,
            pos,
            text(item.one(f"h3.{card_class}__heading")),
            href(item.one(f"a.{card_class}__link")),
        )
        for url, pos, item in items(tables, SIMILAR_SELECTORS)
    ]


def article_cited_by(tables):
    rows = []
    for url, pos, item in items(tables, CITING_SELECTORS):
        title, author_list = item.one("h3.c-article-further-reading__title"), item.one(
            "ul.c-author-list"
        )
        authors = [text(e) for e in author_list.all("li")] if author_list else []
        journal = text(item.one("p.c-article-further-reading__journal-title"))
        rows.append(
            (url, pos, text(title), href(title and title.one("a")), authors, journal)
        )
    return rows


def attach_article_details(tables):
    pages = parse_latest_pages(tables)
    details_by_url = {row[0]: row for row in article_details(tables)}
    rows = []
    for card in harvest_search_cards(tables):
        title, link = card[4:6]
        if link in details_by_url:
            counts = [
                len(pages[link].all(*s))
                for s in (REFERENCE_SELECTORS, CITING_SELECTORS, SIMILAR_SELECTORS)
            ]
            details = details_by_url[link]
            rows.append(
                (
                    *card[:4],
                    link,
                    title,
                    True,
                    details[1],
                    details[-1],
                    details[3],
                    *counts,
                )
            )
        elif link in pages:
            rows.append((*card[:4], link, title, False, *[None] * 6))
    return rows


def papers_from_articles(tables):
    dated_rows = sorted(
        row for row in attach_article_details(tables) if parse_iso_date(row[8])
    )
    return [
        (f"N{n:04d}", r[4], *r[:3], parse_iso_date(r[8]), 1.5, len(r[9]), r[11], r[10])
        + (class_of(tables, r[2]),)
        for n, r in enumerate(dated_rows, 1)
    ]


def pages_to_report(tables):
    parsed_papers = [
        papers.Paper("", r[0], *r[5:10], [r[10]]) for r in papers_from_articles(tables)
    ]
    return [row[1:] for row in papers.report(parsed_papers)]


def pending_search_units(tables):
    fetched_pages = [
        page for page in tables["search_pages"] if page["html"] is not None
    ]
    completed_units = {(page["subject"], page["search_year"]) for page in fetched_pages}
    url_template = (
        SITE_URL
        + "/search?article_type=research&subject={0}&order=relevance&date_range={1}-{1}"
    )
    return [
        (
            subject,
            year,
            f"research_{subject}_{year}.json",
            url_template.format(quote(subject), year),
        )
        for subject in (
            row["subject"] for row in tables["subject_classes"] if row["planned"]
        )
        for year in range(2018, 2024)
        if (subject, year) not in completed_units
    ]


def pending_article_fetches(tables):
    fetched_pages = parse_latest_pages(tables)
    fetches_by_url = group_by(tables["article_pages"], lambda f: f["url"])
    rows = []
    for link, cards in group_by(
        harvest_search_cards(tables), lambda card: card[5]
    ).items():
        if link not in fetched_pages:
            attempts = fetches_by_url.get(link, [])
            last_attempt = latest(attempts) if attempts else {}
            outcome = last_attempt.get("fetched_at"), last_attempt.get("http_status")
            rows.append((link, len(cards), len(attempts), *outcome))
    return rows


def listing_cards(tables):
    metadata_keys = (
        "Article Type",
        "Open Access",
        "Publication Date",
        "Journal Title",
        "Volume and Pages",
    )
    rows = []
    for file in tables["listing_files"]:
        path_match = re.fullmatch(
            r".*/data_research_(.*)_(\d+)\.json", file["file_path"]
        )
        listings = load_json(file["file_text"])
        for pos, card in enumerate(
            listings if path_match and isinstance(listings, list) else (), 1
        ):
            if isinstance(card, dict):
                values = [
                    at(card, key, "")
                    for key in ("Title", "Link", "Summary", *metadata_keys)
                ]
                values.insert(3, list(filter(None, at(card, "Authors", ()))))
                rows.append(
                    (file["file_path"], pos, path_match[1], int(path_match[2]), *values)
                )
    return rows


def convert_listings(tables):
    existing_ids = [row["paper_id"] for row in tables["paper_rows"]]
    sequence_number = max(
        (int(i[1:]) for i in existing_ids if re.fullmatch("N[0-9]+", i)), default=0
    )
    rows = []
    for file in sorted(tables["listing_files"], key=lambda file: file["file_path"]):
        path = file["file_path"]
        listings = load_json(file["file_text"])
        if not path.endswith(".json") or not isinstance(listings, list):
            continue
        subject = (path.split("/")[-1].split("_") + [None, None])[2]
        for pos, listing in enumerate(listings, 1):
            if published_date := parse_iso_date(at(listing, "Detail.Published Date")):
                sequence_number += 1
                list_fields = map(
                    listing["Detail"].get, ("Authors List", "Cited", "References")
                )
                counts = [
                    len(value) if isinstance(value, list) else 0
                    for value in list_fields
                ]
                class_code = class_of(tables, subject)
                rows.append(
                    (
                        f"N{sequence_number:04d}",
                        path,
                        pos,
                        subject,
                        published_date,
                        1.5,
                        *counts,
                        class_code,
                    )
                )
    return rows


def publish_listing_batches(tables):
    keys = (
        "id",
        "publicDate",
        "source",
        "coAuthorship",
        "citationCount",
        "refCount",
        "Class",
    )
    records = [
        dict(zip(keys, (r[0], f"{r[4]:%d/%m/%Y}", *r[5:])))
        for r in convert_listings(tables)
    ]
    batches = [records[start : start + 50] for start in range(0, len(records), 50)]
    return [
        (
            n,
            "papers-articles",
            len(batch),
            batch[0]["id"],
            batch[-1]["id"],
            json.dumps(batch, separators=",:"),
        )
        for n, batch in enumerate(batches, 1)
    ]
