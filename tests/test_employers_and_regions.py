"""Tests for company name normalization and location parsing. All names are synthetic."""

from hirelens.operators.employers import resolve_company_aliases
from hirelens.operators.regions import compute_regional_demand
from tests.comparing import collect_sorted_tuples
from tests.tables import make_stored_posting


def test_alias_resolution_normalizes_only_case_whitespace_and_unicode_form(make_inputs):
    decomposed_name = "CAFE\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\tNord "
    names = [
        "Café Nord",
        "Café Nord",
        decomposed_name,
        "Cafe Nord",
        "",
        "\N{EM SPACE}\n",
    ]
    rows = [make_stored_posting(n, company=name) for n, name in enumerate(names)]
    reposts = [
        make_stored_posting(10 + n, 2, company=decomposed_name, country="Spain")
        for n in range(3)
    ]
    result_df = resolve_company_aliases(
        make_inputs(stored_postings=rows + reposts).postings()
    )
    assert collect_sorted_tuples(result_df) == [
        ("", "", "", 1, 2, 2),
        (decomposed_name, "café nord", "Café Nord", 1, 2, 3),
        ("Cafe Nord", "cafe nord", "Cafe Nord", 1, 1, 1),
        ("Café Nord", "café nord", "Café Nord", 2, 2, 3),
        ("\N{EM SPACE}\n", "", "", 1, 2, 2),
    ]


def test_parses_region_and_work_mode_from_location(make_inputs):
    expected = {
        "Hybrid in Lakeside, Upper, LK+2 locations": ("LK", "hybrid"),
        " Remote +12 locations": ("", "remote"),
        "remote": ("", "on_site"),
        "Remote, LK+1 locations+2 locations": ("LK+1 locations", "on_site"),
        "Lakeside, LK+2 locations\n": ("LK+2 locations\n", "on_site"),
        "Lakeside, ": ("", "on_site"),
        "+3 locations": ("", "unknown"),
    }
    rows = [
        make_stored_posting(n, country=location, job_location=location)
        for n, location in enumerate(expected)
    ]
    result_rows = compute_regional_demand(
        make_inputs(stored_postings=rows).postings()
    ).collect()
    assert {row.country: (row.region, row.work_mode) for row in result_rows} == expected
