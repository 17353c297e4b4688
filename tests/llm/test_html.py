"""Tests for extracting visible text from synthetic HTML pages, many deliberately malformed."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import assert_rows, rows_of
from tests.llm.samples import table, with_conflicting_columns
from wattshed.llm import plans
from wattshed.llm.dataset import read_text_table
from wattshed.llm.html_text import extract_text, render_html

SPACING_CASES = {
    "<h1>Title</h1><p>One\n  two<p>Three": "Title\n\nOne two\n\nThree",
    "<div>a</div> <div><div>b</div></div>c": "a\nb\nc",
    "a<b> b </b> <i>c</i>d": "a b cd",
    "a<br>b<br><br>c<br><p>d</br>e": "a\nb\n\nc\n\nd\ne",
    "a</p>b<hr>c": "a\n\nb\n\nc",
    "x<pre>\n  a  b\n\n\t<b>c</b>\n</pre>y": "x\n\n  a  b\n\n\tc\n\ny",
    "<blockquote><p>a<p>b</blockquote>": "  a\n\n  b",
    "a<span style='display:block'>b</span><div style='display: inline'>c</div>d": "a\nb\ncd",
    f"a&#{'9' * 5000};b": "a\ufffdb",
    "a&nbsp;&nbsp;b &lt;&amp&#x263A;&bogus; 1 < 2 <3": "a  b <&☺&bogus; 1 < 2 <3",
}
VISIBILITY_CASES = {
    "<!DOCTYPE html><head><title>t<b></title><style>p{}</style>a<?php ?>": "a",
    '<script>var end = "</p><!--";</SCRIPT >a<!-- <p>b --><!-->c<!-- d': "ac",
    "<p hidden>a<p>b<span STYLE='color:red; DISPLAY : none'>c</span>": "b",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<template><div></div>a</template><noscript>b</noscript><dialog>c</dialog>d": "d",
    "<details><summary>a</summary>b</details><details open>c</details>": "a\nc",
    "<svg><title/><desc>a</desc><text>b</text></svg><video>c</video>": "b",
    "<a title='a > b' data-hidden=\"hidden\" class=hidden>c</a><img alt=d><p": "c",
    "<ul><li hidden>a<li>b</ul><table><tr hidden><td>c<tr><td>d</table>": "- b\n\nd",
    "<b>a<p>b</b>c</p></div></td>d": "a\n\nbc\n\nd",
}
STYLE_SHEET_CASES = {
    "<style>.x, #y, I {display: none}</style>a<b class='w x'>b</b><b id=y>c</b><i>d</i>": "a",
    "<b class=x>a</b><b class=X>b</b><u class=x>c</u><style>b.x{visibility:hidden}": "bc",
    "<style>.x.y{display:block} .x{display:none}</style><b class='x y'>a</b>b<b class=x>c": "a\nb",
    "<style>b{display:none !important} #y{display:block}</style>a<b id=y>b": "a",
    "<style>b{display:none} b{display:inline} p{display:inline}</style><b>a</b><p>b": "a\n\nb",
    "<style>b{display:none}</style><b style='display:inline'>a</b><b>b": "a",
    "<style>nav b, b:hover, :is(a, b, i), b[x] {display:none}</style><b>a": "a",
    "<style>b,i{display:none} .open > b:not(.x){display:block}</style><b>a</b><i>b": "a",
    "<style>@import 'x'; i{display:none} @media print{b{display:none}}</style><b>a</b><i>b": "a",
    "<style>b{display:none} @media (min-width:1px){b{display:inline}}</style><b>a": "a",
    "<style media=print>b{display:none}</style><b>a": "a",
    "<style media='screen'>b{display:none}</style>a<b>b": "a",
    "<style>/* b{display:none} */ i{content:'}'; display:none}</style><b>a</b><i>b": "a",
    "<!--<style>b{display:none}--><noscript><style>b{display:none}</style></noscript><b>a": "a",
    "<style>.code{white-space:pre}</style><div class=code>a  b</div>": "a  b",
}
LIST_CASES = {
    "<ul><li>a<ul><li>b<li>c<br>d</ul><li>e</ul>f": "- a\n  - b\n  - c\n    d\n- e\n\nf",
    "<ol start=9><li>a<li>b<ol><li>c</ol><li value=2>d<li>e": "9. a\n10. b\n    1. c\n2. d\n3. e",
    "<ol reversed><li>a<li>b</ol><ol start=x><li><p>c<p>d": "2. a\n1. b\n\n1. c\n\n   d",
    "<dl><dt>a<dd>b<dt>c<dd>d</dl>": "a\n  b\nc\n  d",
    "<ol type=a start=26><li>x<li>y<ol type=I start=1994><li>z": "z. x\naa. y\n    MCMXCIV. z",
    "<ol type=i start=0><li>a<li>b<li type=A>c<li value=4000>d": "0. a\ni. b\nB. c\n4000. d",
    "<style>.x{list-style:none}</style><ul class=x><li>a</ul><ul><li>b": "a\n\n- b",
    "<ul style=list-style-type:upper-latin><li>a<ol style=list-style:disc><li>b": "A. a\n   - b",
    "<ul style='list-style:inside'><li>a</ul><li>b": "- a\n\n- b",
}
TABLE_CASES = {
    "<table><tr><th>Name<th>kWh<tr><td>A<td align=right>7</table>": "Name  kWh\nA       7",
    "<table><td>a<td><td>c<tr><td>d<td>eee<td>f": "a       c\nd  eee  f",
    "<table><tr><td colspan=2>a wide one<td>b<tr><td>c<td>d<td>e": "a wide one  b\nc  d        e",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d": "a  b\n   c\nd",
    "<table><tr><td>a<br>bb<td>c<tr><td>日本<td>d": "a     c\nbb\n日本  d",
    "<table><caption>a</caption><tbody><tr>b<td>c</table>d": "a\nb\nc\n\nd",
    "<table><tfoot><td>sum<tbody><td>a<thead><td>head": "head\na\nsum",
    "<table><td><table><td>a<td>b</table><td>c</table>": "a  b  c",
    "<table>" + f"<td>{'a' * 100}" * 4: "\n".join(["a" * 100] * 4),
    f"<table><td>{'a' * 200}<td colspan=999999999>b": f"{'a' * 200}\nb",
}
FORM_CONTROL_CASES = {
    "<button value=x>Yes</button><button>No</button><input type=submit value=Go>": "Yes No Go",
    "Name<input placeholder='A &amp; B'><input value=c placeholder=d>": "Name A & B c",
    "a<input type=HIDDEN value=b><input type=password value=c><input type=radio value=d>": "a",
    "a<input hidden value=b><p style='visibility:hidden'><input value=c><q>d</q>": "a",
    "a<input style='display:block' value=b>said <q>c</q>.": 'a\nb\nsaid "c".',
}
RENDER_CASES = (
    SPACING_CASES
    | VISIBILITY_CASES
    | STYLE_SHEET_CASES
    | LIST_CASES
    | TABLE_CASES
    | FORM_CONTROL_CASES
)

VISIBLE_TAGS = (
    "a b blockquote br caption dd div h1 h2 li ol p pre table tbody td tr ul".split()
)


@pytest.mark.parametrize("page", RENDER_CASES, ids=lambda page: page[:50])
def test_renders_expected_text(page):
    assert render_html(page) == RENDER_CASES[page]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in VISIBLE_TAGS for slash in ("", "/")]
        )
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    text = render_html("".join(f"{tag}[{n}]" for n, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"\[(\d+)]", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<b>",
        "<ul><li>",
        "<table><td>",
        "<blockquote>",
        f"<b>{'<i>' * 20}<dl></b>",
    ],
)
def test_deep_nesting_preserves_all_text(opening):
    assert render_html(f"{opening}x " * 3000).count("x") == 3000


def test_deeply_nested_hidden_content_stays_hidden():
    assert render_html("<div>" * 500 + "a<p hidden>" + "<b>b" * 500) == "a"


@pytest.mark.parametrize(
    "noise", ["{", "}", "/*", "'", "<style ", ":not(", "[", "b,", ";", " "]
)
def test_large_malformed_style_sheet_does_not_hide_text(noise):
    assert render_html(f"<style>{noise * 50_000}i{{display:none}}</style><u>a") == "a"


def test_edge_case_rows_are_rendered_independently(spark):
    long_page = "<p>some words" * 50_000
    pages = [None, "", "<a '" * 50_000, long_page, "<p>a", "<p>a"]
    pages_df = with_conflicting_columns(
        table(spark, "pages", [(None, None, page) for page in pages])
    )
    extracted = extract_text(pages_df.withColumn("text", lit(1)))
    expected = ["", "", "", "\n\n".join(["some words"] * 50_000), "a", "a"]
    assert extracted.columns == [*pages_df.columns, "text"]
    assert_rows(extracted.select("text"), zip(expected))
    assert extract_text(table(spark, "pages", [])).count() == 0


def test_corpus_extraction_preserves_body_text_in_order(spark, corpus):
    pages = read_text_table(spark, corpus, "pages").join(
        plans.page_texts(spark, corpus), "page_id"
    )
    for page, text in rows_of(pages.select("html", "text")):
        body = re.sub("<[^>]*>", "", page.partition("<body>")[2].replace("<li>", "-"))
        assert "".join(text.split()) == "".join(html.unescape(body).split())
