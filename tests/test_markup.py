"""Tests for the HTML parser. The malformed pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelens.functions.markup import HtmlPage
from tests.plain_crawler import parse


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div class='a x b'>1<div>2</div>3</div>4", "123"),
        ("<DIV CLASS=x>1</Div>2", "1"),
        (
            '<div class="X">1</div><div class="xy">2</div><div data-class="x">3</div>',
            None,
        ),
        ('<div title="a > b" class="x"> 1 </div>', " 1 "),
        ("<div class=x></div><div class=x>2</div>", ""),
        ("<div class=x>1<p>2", "12"),
        ("<p><div class=x>1</p>2</div>", "1"),
        ("<div class=x>1</p>2</br>3</div>", "123"),
        ("<div class=x>1<br>2<img src=a/>3<div/>4</div>5", "1234"),
        (
            "<div class=x>1<!-- </div> -->2<style>a>b{}</style><script>'</div>'</SCRIPT >3",
            "123",
        ),
        ("<!-- <div class=x>1</div> --><script><div class=x>2</div></script>", None),
        ("<div class=x>1 < 2 &amp;lt; &#233;&#xE9;&nbsp;</div>", "1 < 2 &lt; éé\xa0"),
        ("<div class=x>1<!-- 2", "1"),
        ("<div class=x>1<script>2", "1"),
        ('<div class=x>1<a href="cut', "1"),
        ("", None),
    ],
)
def test_extracts_text_of_first_match(html, text):
    page = HtmlPage(html)
    assert page.text(page.find("div.x")) == text


@pytest.mark.parametrize(
    ("tag", "link"),
    [
        ('<a href="/v?a=1&amp;b=2">', "/v?a=1&b=2"),
        ("<a HREF = '/v?a=1&region=2'>", "/v?a=1&region=2"),
        ("<a href=/v?a=1/>", "/v?a=1/"),
        ("<a title='href=1' data-href=2>", None),
        ('<a href="">', ""),
    ],
)
def test_extracts_attribute_values(tag, link):
    page = HtmlPage(tag)
    assert page.attribute(page.find("a"), "href") == link


def test_selector_takes_first_match_at_each_step_without_backtracking():
    page = HtmlPage("<td><div>no heading</div><div><h2>heading</h2></div></td>")
    assert page.find("td div h2") is None


def test_deep_nesting_and_unmatched_end_tags_do_not_stall_parser():
    page = HtmlPage("<div class=x>" + "<p>a" * 100_000 + "</b>" * 100_000)
    assert page.text(page.find("div.x")) == "a" * 100_000


_HTML_FRAGMENTS = [
    "<div>",
    "<div class=x>",
    "</div>",
    "<P CLASS='y x'>",
    "</p>",
    "<br>",
    "<li>",
    "</ul>",
]
_HTML_FRAGMENTS += [
    "<!-- <div> -->",
    "<script></div></script>",
    "a",
    " b\n",
    "&amp;",
    "<b title='>'>",
]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=25).map("".join))
def test_matches_standard_library_parser(html):
    page = HtmlPage(html)
    for selector in ("div", "div.x", "p.x", "li"):
        expected = [node.text() for node in parse(html).all(*selector.split("."))]
        assert [page.text(element) for element in page.find_all(selector)] == expected
