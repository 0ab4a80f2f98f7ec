"""A small set of input tables made up mostly of edge cases.

All data here, including the malformed markup and corrupted text, is synthetic.
"""

import random
from datetime import timedelta
from itertools import count

from hirelens.schemas import TEXT_FIELDS
from tests import tables

_POSITIONS = ["Data Analyst"] * 5 + ["Test Engineer"] * 2
_POSITIONS += [
    "data analyst",
    "Data Analyst ",
    "Ingénieur / Qualité",
    "",
    "é" * 255,
    "(all)",
]
_COUNTRIES = (
    ["Canada"] * 4
    + ["Spain"] * 2
    + ["Quebec", "CANADA", "All Countries", "Portugal", ""]
)
_NAMES = [
    "Oak",
    "oak",
    "Oak ",
    "",
    " ",
    'Say "hi", \\',
    "two\nlines",
    "cr\rlf\r\n",
    "\\N",
    "NULL",
]
_NAMES += [
    "Café",
    "Cafe\u0301",
    "#1",
    "\ufeffmark",
    '""',
    "\U0001f680",
    "\uffee",
    "شركة",
]
_WORDS = "SQL sql NoSQL excellent R R, C# c++ .NET xNET CAD clean Teamwork".split()
_WORDS += "planning Python's für Straße \U0001d400sql".split()
_WORDS += (
    "the The and It's its we'll WE'LL report Reports REPORTS boss bos class s S".split()
)
_WORDS += "2022 2022's ٣ ² 3d _x l'été rock'n'roll teams' a''s x's's".split()
_WORDS += [
    "data lake",
    "Data Lakes",
    "data 42 lake",
    "very very",
    "\t",
    "\r",
    "it's\\here",
    "…",
]
_DATES = [
    "14/06/2022",
    "15/06/2022",
    "19/06/2022",
    "20/6/2022",
    "4/7/2022",
    "03/07/2022",
]
_DATES += [
    "31/07/2022",
    "01/08/2022",
    "08/15/2022",
    "28/08/2022",
    "29/08/2022",
    "30/08/2022",
] * 2
_DATES += [
    "31/02/2022",
    "00/00/0000",
    "1/1/0000",
    "01/08/22",
    " 01/08/2022",
    "01/08/2022\n",
]
_DATES += ["٠١/٠٨/٢٠٢٢", "2022-08-01", "10/10/1582", "31/12/9999", "", None]
_LABELS = [
    "SQL",
    "Python",
    " R ",
    "C#",
    "sql",
    "Excel",
    'a"b',
    "c\\d",
    "",
    "\uffee",
    "\U0001f680",
]
_POSTED_LABELS = [
    "Today",
    "",
    "3 days ago",
    "30+ days ago",
    "1 day 4 hours ago",
    "قبل ١٢ يوم",
    "４ days",
]
_POSTED_LABELS += ["9" * 400, "007", "PostedPosted 2"]


def _make_lookup_tables() -> dict[str, list[dict]]:
    def make_salary(country, text, url):
        return {
            "position": "Data Analyst",
            "country": country,
            "salary": text,
            "url": url,
        }

    def make_term(version, family, text):
        return {"version": version, "family": family, "ord": 1, "term": text}

    extra_rows = {
        # The first country and position reuse another entry's search URL and ordinal.
        "countries": [
            {"country": "Quebec", "country_ord": 1, "host_prefix": "ca"},
            {"country": "All Countries", "country_ord": -1, "host_prefix": "%s"},
        ],
        "positions": [
            {"position": "data analyst", "position_ord": 0, "family": "data"},
            {"position": "Ingénieur / Qualité", "position_ord": 9, "family": "unknown"},
            {"position": "", "position_ord": 4, "family": "soft"},
        ],
        "skill_terms": [
            make_term("daily", "data", "it's\\here"),
            make_term("daily", "data", " Lake "),
            make_term("backfill", "data", "Lake"),
            make_term("backfill", "data", " Lake"),
            make_term("daily", "soft", "FÜR"),
            make_term("daily", "engineering", " "),
            make_term("daily", "unused", "SQL"),
            make_term("draft", "data", "the"),
        ],
        "salaries": [
            make_salary("Canada", None, "a"),
            make_salary("Canada", "9", None),
            make_salary("Canada", "9", "b"),
            make_salary("Canada", "9", "b"),
            make_salary("Spain", None, None),
            make_salary("All Countries", "1", "c"),
            make_salary(None, "2", "d"),
        ],
    }
    return {
        name: tables.LOOKUP_TABLES.get(name, []) + extra_rows.get(name, [])
        for name in tables.LOOKUP_TABLES | extra_rows
    }


def _random_text(rng: random.Random) -> str:
    return " ".join(rng.choices(_WORDS, k=rng.choice([0, 1, 12, 30, 60])))


def _random_advert(rng: random.Random, index: int) -> dict:
    return {
        "job_title": rng.choice(
            ["Lead Data Analyst", "data analyst", "Test Engineer", ""]
        ),
        "job_location": rng.choice(_NAMES),
        "company": rng.choice(_NAMES),
        "job_description": "long text " * 4000 if index == 85 else _random_text(rng),
        "job_url": tables.job_url(rng.randrange(150)) if index % 30 else "",
    }


def _posting(rng: random.Random, adverts: list[dict]) -> dict:
    # Skew the data so that one advert has a third of all rows. Some reposts get a different URL.
    advert = dict(adverts[0] if rng.random() < 1 / 3 else rng.choice(adverts))
    if rng.random() < 0.1:
        advert["job_url"] = tables.job_url(rng.randrange(150))
    return {
        "position": rng.choice(_POSITIONS),
        "country": rng.choice(_COUNTRIES),
        **advert,
    }


def _random_list_text(rng: random.Random) -> str | None:
    labels = rng.choices(_LABELS, k=rng.randrange(6))
    text = "[" + ", ".join(f"'{label}'" for label in labels) + "]"
    return rng.choice([text] * 7 + [text[:-3], "", None])


def _random_stored_postings(rng: random.Random, adverts: list[dict]) -> list[dict]:
    return [
        {
            "id": posting_id,
            **_posting(rng, adverts),
            "date_posted": rng.choice(_DATES),
            "technical_skills": _random_list_text(rng),
            "soft_skills": _random_list_text(rng),
        }
        for posting_id in rng.sample(range(2**60, 2**60 + 5000), 600)
    ]


def _random_feed(rng: random.Random, adverts: list[dict]) -> list[dict]:
    rows = []
    for index in range(400):
        day = max(1, 1 + index // 16 - rng.choice([0] * 8 + [2, 7]))
        row = tables.make_arrival(2**40 + 3 * index, day=day, **_posting(rng, adverts))
        row["posted_label"] = rng.choice([*_POSTED_LABELS, None])
        row["run_ts"] -= timedelta(hours=rng.choice([0, 0, 23.5]))
        if day % 4 == 0 and rng.random() < 0.4:
            row[rng.choice(TEXT_FIELDS)] = rng.choice([None, "é" * 256])
        rows += [row] * rng.choice([1] * 8 + [2, 3])
    rng.shuffle(rows)
    return rows


def _maybe_corrupt_card(rng: random.Random, card_html: str) -> str:
    corruptions = [
        ("<tbody>", ""),
        ("href=", "data-href="),
        ("companyName", "companyNameplate"),
        ('class="date"', "CLASS=date"),
        ('class="companyLocation"', "title='a > b' class='wide companyLocation'"),
        ("Lakeside", "<!-- <b> -->Lake<br>side</i> &amp; <script>'</div>'</script>Bay"),
        ("</h2>", ""),
        ("</span></div>", "</span>"),
        ("resultContent", "resultcontent"),
    ]
    return (
        card_html.replace(*rng.choice(corruptions)) if rng.random() < 0.4 else card_html
    )
