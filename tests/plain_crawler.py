"""Reference implementation of the crawl jobs, using plain loops and the standard library parser."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cache
from html.parser import HTMLParser
from itertools import groupby, product
from operator import itemgetter
from urllib.parse import urlsplit

from hirelens.schemas import ADVERT_FIELDS, INPUT_SCHEMAS, TEXT_FIELDS
from tests.tables import read_table

_REQUIRED_FIELDS = [
    "job_title",
    "job_location",
    "company",
    "posted_label",
    "job_url",
    "job_description",
]


@dataclass
class Node:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def all(self, tag, class_name=None):
        for child in self.children:
            if isinstance(child, Node):
                classes = (child.attributes.get("class") or "").split()
                if child.tag == tag and (class_name is None or class_name in classes):
                    yield child
                yield from child.all(tag, class_name)

    def first(self, *selectors):
        node = self
        for selector in selectors:
            node = node and next(node.all(*selector.split(".")), None)
        return node

    def text(self, *selectors):
        node = self.first(*selectors)
        return node and "".join(
            c if isinstance(c, str) else c.text() for c in node.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("")]

    def handle_starttag(self, tag, attributes):
        node = Node(tag, dict(reversed(attributes)))
        self.open[-1].children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


@cache
def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


def cards_on(url: str, html: str | None) -> list[dict]:
    url_parts = urlsplit(url)
    cards = []
    for card_no, card in enumerate(parse(html or "").all("div", "job_seen_beacon"), 1):
        link = card.first("table", "tbody", "tr", "td", "div", "h2", "a")
        href = link.attributes.get("href") if link and url_parts.netloc else None
        posted_label = card.text("span.date")
        cards.append(
            {
                "card_no": card_no,
                "job_title": card.text("td.resultContent", "div", "h2", "a"),
                "job_location": card.text("div.companyLocation"),
                "company": card.text("span.companyName"),
                "posted_label": posted_label and posted_label.replace("Posted", ""),
                "job_url": (
                    None
                    if href is None
                    else f"{url_parts.scheme}://{url_parts.netloc}{href}"
                ),
            }
        )
    return cards


def extract_description(html: str | None) -> str | None:
    text = parse(html or "").text("div.jobsearch-jobDescriptionText")
    return text and text.replace("\n", " ")


def extract_page_count(html: str | None) -> dict:
    pagination = parse(html or "").first("ul.pagination-list")
    items = [item.text().strip() for item in pagination.all("li")] if pagination else []
    if items and re.fullmatch("[0-9]+", items[-1]) and int(items[-1]) < 2**31:
        return {"last_page": int(items[-1]), "status": "read"}
    status = "unreadable" if items else "no_probe" if html is None else "absent"
    return {"last_page": 0, "status": status}


def _get_latest_pages(fetch_log: list[dict]) -> dict[tuple, str | None]:
    pages = {}
    for row in sorted(fetch_log, key=itemgetter("fetch_id")):
        key = row["crawl_id"], row["url"]
        pages[key] = pages.get(key) if row["html"] is None else row["html"]
    return pages


def _deduplicate_fetches(fetch_log: list[dict]) -> list[dict]:
    return list({row["fetch_id"]: row for row in fetch_log}.values())


class ReferenceCrawler:
    """Each public method yields the expected rows for the query of the same name."""

    def __init__(self, data_dir: str):
        self.tables = {name: read_table(data_dir, name) for name in INPUT_SCHEMAS}
        self.crawls = {row["crawl_id"]: row for row in self.tables["crawls"]}
        self.results = _get_latest_pages(self.tables["search_pages"])
        detail_pages = _get_latest_pages(self.tables["detail_pages"])
        self.texts = {
            key: extract_description(html) for key, html in detail_pages.items()
        }

    def page_count(self):
        dimensions = (
            self.crawls.values(),
            self.tables["countries"],
            self.tables["positions"],
        )
        for crawl, country, position in product(*dimensions):
            search_url = f"https://{country['host_prefix']}.example.com/jobs?q="
            search_url += position["position"].lower() + "&sort=date"
            search_url += "&fromage=1" if crawl["kind"] == "daily" else ""
            probe_html = self.results.get(
                (crawl["crawl_id"], search_url + "&start=1000")
            )
            yield {
                "crawl_id": crawl["crawl_id"],
                "country": country["country"],
                "position": position["position"],
                "address": search_url,
                **extract_page_count(probe_html),
            }

    def crawl_frontier(self):
        for search in self.page_count():
            search_url = search.pop("address")
            _ = search.pop("status")
            for page_no in range(search["last_page"] + 1):
                url = f"{search_url}&start={10 * page_no}" if page_no else search_url
                yield {**search, "page_no": page_no, "url": url}

    def crawl_coverage(self):
        frontier = [(page["crawl_id"], page["url"]) for page in self.crawl_frontier()]
        for crawl_id in self.crawls:
            keys = [key for key in frontier if key[0] == crawl_id]
            card_counts = [len(cards_on(key[1], self.results.get(key))) for key in keys]
            yield {
                "crawl_id": crawl_id,
                "planned": len(keys),
                "attempted": sum(key in self.results for key in keys),
                "fetched": sum(self.results.get(key) is not None for key in keys),
                "with_cards": sum(map(bool, card_counts)),
                "cards": sum(card_counts),
            }

    def extract_cards(self):
        for (crawl_id, url), html in self.results.items():
            for card in cards_on(url, html):
                yield {"crawl_id": crawl_id, "url": url, **card}

    def extract_descriptions(self):
        for (crawl_id, url), text in self.texts.items():
            yield {"crawl_id": crawl_id, "job_url": url, "job_description": text}

    def assemble_postings(self):
        return (card for card in self._collected() if None not in card.values())

    def needless_detail_fetches(self):
        cards = ({**card, "job_description": ""} for card in self._collected())
        required_keys = {
            (card["crawl_id"], card["job_url"])
            for card in cards
            if None not in card.values()
        }
        for row in _deduplicate_fetches(self.tables["detail_pages"]):
            if (row["crawl_id"], row["url"]) not in required_keys:
                yield {name: row[name] for name in ("crawl_id", "url", "fetch_id")}

    def card_drop_reasons(self):
        outcome_counts = defaultdict(Counter)
        for card in self._collected():
            outcome = next(
                (name for name in _REQUIRED_FIELDS if card[name] is None), "kept"
            )
            outcome_counts[self._day(card), card["country"]][outcome] += 1
        for (run_date, country), counts in outcome_counts.items():
            for outcome, card_count in counts.items():
                row = {"run_date": run_date, "country": country, "outcome": outcome}
                yield {**row, "cards": card_count, "share": card_count / counts.total()}

    def detail_refetch_list(self):
        urls_with_description = {
            url for (_, url), text in self.texts.items() if text is not None
        }
        for url, card_count in Counter(
            card["job_url"] for card in self.extract_cards()
        ).items():
            if url is not None and url not in urls_with_description:
                attempts = _deduplicate_fetches(
                    [f for f in self.tables["detail_pages"] if f["url"] == url]
                )
                all_failed = all(attempt["html"] is None for attempt in attempts)
                reason = "fetch_failed" if all_failed else "no_description"
                row = {"job_url": url, "cards": card_count, "attempts": len(attempts)}
                yield {**row, "reason": reason if attempts else "never_fetched"}

    def description_history(self):
        snapshots = sorted(
            (u, c, text) for (c, u), text in self.texts.items() if text is not None
        )
        for url, rows in groupby(snapshots, itemgetter(0)):
            versions = [
                (text, [row[1] for row in group])
                for text, group in groupby(rows, itemgetter(2))
            ]
            for version_no, (text, crawl_ids) in enumerate(versions, 1):
                yield {
                    "job_url": url,
                    "version_no": version_no,
                    "job_description": text,
                    "first_crawl_id": crawl_ids[0],
                    "last_crawl_id": crawl_ids[-1],
                    "crawls": len(crawl_ids),
                    "is_current": version_no == len(versions),
                }

    def backfill_load(self):
        for posting_id, card in enumerate(self._in_crawl_order("backfill"), 1):
            age_days = int("0" + "".join(re.findall("[0-9٠-٩]", card["posted_label"])))
            yield self._posting(
                posting_id,
                card,
                self._day(card) - timedelta(min(age_days, 30)),
                "backfill",
            )

    def daily_load(self):
        max_id = max((row["id"] for row in self.tables["stored_postings"]), default=0)
        for posting_id, card in enumerate(
            filter(self._fits, self._daily_firsts()), max_id + 1
        ):
            yield self._posting(posting_id, card, self._day(card), "daily")

    def daily_load_report(self):
        collected_counts = Counter(
            card["crawl_id"] for card in self.assemble_postings()
        )
        deduplicated_counts = Counter(
            (card["crawl_id"], self._fits(card)) for card in self._daily_firsts()
        )
        row_count = len(self.tables["stored_postings"])
        for crawl_id, crawl in sorted(self.crawls.items()):
            if crawl["kind"] == "daily":
                added = deduplicated_counts[crawl_id, True]
                rejected = deduplicated_counts[crawl_id, False]
                yield {
                    "crawl_id": crawl_id,
                    "run_date": self._day(crawl),
                    "collected": collected_counts[crawl_id],
                    "duplicates": collected_counts[crawl_id] - added - rejected,
                    "rejected": rejected,
                    "added": added,
                    "rows_before": row_count,
                    "rows_after": row_count + added,
                }
                row_count += added

    def load_and_refresh(self):
        stored_postings = [
            {
                **row,
                "technical_skills": re.findall(
                    "'([^']*)'", row["technical_skills"] or ""
                ),
            }
            for row in sorted(self.tables["stored_postings"], key=itemgetter("id"))
        ]
        all_postings = stored_postings + list(self.daily_load())
        countries = {row["country"] for row in self.tables["countries"]} | {
            "All Countries"
        }
        for position_row, country in product(self.tables["positions"], countries):
            selection = {"position": position_row["position"], "country": country}
            before, after = (
                self._skill_counts(rows, **selection)
                for rows in (stored_postings, all_postings)
            )
            for rank, (skill, job_count) in enumerate(after.most_common(10), 1):
                counts = {"jobs": job_count, "jobs_before": before[skill]}
                yield {**selection, "rank": rank, "skill": skill, **counts}

    def stream_card_details(self):
        details_by_key = defaultdict(list)
        for row in _deduplicate_fetches(self.tables["detail_pages"]):
            details_by_key[row["crawl_id"], row["url"]].append(row)
        for page in _deduplicate_fetches(self.tables["search_pages"]):
            for card in cards_on(page["url"], page["html"]):
                for detail in details_by_key[page["crawl_id"], card["job_url"]]:
                    text = extract_description(detail["html"])
                    fetch_delay = detail["fetched_at"] - page["fetched_at"]
                    if text is not None and timedelta(0) <= fetch_delay <= timedelta(
                        hours=1
                    ):
                        yield {
                            "search_fetch_id": page["fetch_id"],
                            "detail_fetch_id": detail["fetch_id"],
                            "job_description": text,
                            **{
                                c: card[c]
                                for c in ("card_no", "job_url", "job_title", "company")
                            },
                        }

    def _collected(self):
        for page in self.crawl_frontier():
            crawl_id, url = page["crawl_id"], page.pop("url")
            del page["last_page"]
            for card in cards_on(url, self.results.get((crawl_id, url))):
                text = self.texts.get((crawl_id, card["job_url"]))
                yield {**page, **card, "job_description": text}

    def _in_crawl_order(self, kind):
        country_order = {
            row["country"]: row["country_ord"] for row in self.tables["countries"]
        }
        position_order = {
            row["position"]: row["position_ord"] for row in self.tables["positions"]
        }

        def sort_key(card):
            search_key = (
                card["crawl_id"],
                country_order[card["country"]],
                position_order[card["position"]],
            )
            return (
                *search_key,
                card["page_no"],
                card["card_no"],
                card["country"],
                card["position"],
            )

        cards = [
            c
            for c in self.assemble_postings()
            if self.crawls[c["crawl_id"]]["kind"] == kind
        ]
        return sorted(cards, key=sort_key)

    def _daily_firsts(self):
        first_card_by_key = {}
        for card in self._in_crawl_order("daily"):
            first_card_by_key.setdefault(
                itemgetter("crawl_id", *TEXT_FIELDS)(card), card
            )
        return first_card_by_key.values()

    def _posting(self, posting_id, card, date_posted, version):
        family_by_position = {
            row["position"]: row["family"] for row in self.tables["positions"]
        }

        def match_skills(family):
            return [
                row["term"]
                for row in sorted(
                    self.tables["skill_terms"], key=itemgetter("ord", "term")
                )
                if (row["version"], row["family"]) == (version, family)
                and row["term"].lower() in card["job_description"].lower()
            ]

        return {
            "id": posting_id,
            **{name: card[name] for name in TEXT_FIELDS},
            "date_posted": date_posted,
            "technical_skills": match_skills(family_by_position[card["position"]]),
            "soft_skills": match_skills("soft"),
        }

    def _day(self, row):
        return self.crawls[row["crawl_id"]]["started_at"].date()

    @staticmethod
    def _fits(card):
        return len(card["position"]) <= 255 and len(card["country"]) <= 255

    @staticmethod
    def _skill_counts(postings, position, country):
        skills_by_advert = {}
        for row in postings:
            if row["position"] == position and country in (
                row["country"],
                "All Countries",
            ):
                skills_by_advert.setdefault(
                    itemgetter(*ADVERT_FIELDS)(row), row["technical_skills"]
                )
        return Counter(
            skill for skills in skills_by_advert.values() for skill in skills
        )
