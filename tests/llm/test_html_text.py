"""Test extraction of visible text from HTML pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closequarters.llm import queries
from closequarters.llm.html_text import extract_text, render
from closequarters.llm.html_tree import parse
from tests.llm.corpus import to_multiset, with_conflicting_columns

HTML_CASES = {
    "inline tags join": (
        "a<b>b</b> \n <i> c</i>&nbsp;&amp;&#233; 1 < 2",
        "ab c\xa0&é 1 < 2",
    ),
    "blocks": (
        "<h1>T</h1>a<div>b</div><div>c</div><p>d<br>e</p>f",
        "T\n\na\nb\nc\n\nd\ne\n\nf",
    ),
    "two breaks": ("a<br><br>b<br>", "a\n\nb"),
    "implied paragraph ends": ("<p hidden>a<p>b<div>c</div>", "b\n\nc"),
    "stray end tags": ("a</div></b>b</p>c</br>d", "ab\n\nc\nd"),
    "unclosed head": ("<head><title>T</title><meta charset=x>a", "a"),
    "raw text": ('<script>x="</p><p>"</script ><style>a{}</style>b<!-- <p>c -->', "b"),
    "quoted brackets": ("<a title='>' href=x/>a</a><img alt=\"<p>\">b", "ab"),
    "hidden": (
        'a<span style="DISPLAY: none !important">b<i>c</i></span><template>d',
        "a",
    ),
    "visible again": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b',
        "b",
    ),
    "closed details": (
        "<details><summary>a</summary>b</details><dialog>c</dialog>",
        "a",
    ),
    "open details": ("<details open><summary>a</summary>b</details>", "a\nb"),
    "display": (
        'a<i style="display:block">b</i><p style="display:inline">c</p>d',
        "a\nb\ncd",
    ),
    "drawing": ("<svg><title>a</title><defs/><text>b</text></svg>", "b"),
    "preformatted": ("a<pre>\n  x\n\n    y  z</pre>", "a\n\n  x\n\n    y  z"),
    "lists": (
        "<ul><li>a<li hidden>b<li>c<ol start=9><li>d<br>e<li>f</ol></ul>g",
        "* a\n* c\n  9. d\n     e\n  10. f\n\ng",
    ),
    "lettered list": (
        "<ol type=A start=26><li>a<li>b<li value=0>c</ol>",
        "Z. a\nAA. b\n0. c",
    ),
    "roman countdown": (
        "<ol type=i reversed><li>a<li value=50>b<li>c",
        "iii. a\nl. b\nxlix. c",
    ),
    "unmarked item": ('<ol><li style="list-style-type:none">a<li>b</ol>', "  a\n2. b"),
    "wrapped again": (
        '<pre>a  b<i style="white-space:normal">  c  d</i></pre>',
        "a  b c d",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tr><td>漢字字<td>1<tr><td><td>22</table>",
        "T\nname    n\n漢字字  1\n        22",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide<tr><td>b<td>c<tr><td>dd<td>e<td>f",
        "a   wide\n    b  c\ndd  e  f",
    ),
    "cells of two lines": ("<table><td>a<br>bb<td>c<br>d</table>", "a   c\nbb  d"),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c</table><td>d</table>",
        "a  b  c  d",
    ),
    "text outside cells": (
        "<table>x<tr><td>a</td><b>y</b><tr hidden><td>z</table>",
        "xy\n\na",
    ),
    "layout table": (
        f"<table><td>a<br>b<td>{'x' * 70}<br>y</table>",
        f"a\nb\n{'x' * 70}\ny",
    ),
    "cut off": ('a<a href="never closed>b', "a"),
    "absurd reference": ("a&#" + "9" * 5_000 + ";b", "a\ufffdb"),
}


def text_of(page: str) -> str:
    return render(parse(page))


@pytest.mark.parametrize("case", HTML_CASES)
def test_rendering(case):
    page, expected = HTML_CASES[case]
    assert text_of(page) == expected


@pytest.mark.parametrize(
    ("sheet", "shown"),
    [
        (".x { display: none }", "c"),
        ("I.x.y, #c { DISPLAY: none }", "a"),
        (".X { display: none }", "abc"),
        ("#a { display: inline } .x { display: none }", "ac"),
        ("#a { display: inline } .x { display: none !important }", "c"),
        (".x { display: none } .y { display: inline }", "bc"),
        ("* { visibility: hidden } i { visibility: visible }", "b"),
        ("/* .x { display: none } */ u { content: '}'; display: none }", "ab"),
        ("@import url(x); u { display: none", "ab"),
        ("@media print { .x { display: none } } u { display: none }", "ab"),
        ("nav .x, .y:hover, u[lang], :not(b, i) { display: none }", "abc"),
        (".x { display: none } .open > .y { display: block }", "bc"),
        (
            r".x { display: none } @media (min-width: 9em) { .md\:flex { display: flex } }",
            "ac",
        ),
        ("body { display: none }", "abc"),
        ("i { display: block }", "a\nb\nc"),
    ],
)
def test_stylesheets_hide_text_conservatively(sheet, shown):
    body = '<b id=a class="x md:flex">a</b><i class="y  x">b</i><u id=c>c</u>'
    assert text_of(f"{body}<style>{sheet}</style>") == shown


def test_inline_styles_take_precedence_and_inactive_stylesheets_are_ignored():
    hide_rule = "b { display: none }"
    assert (
        text_of(f'<style>{hide_rule}</style><b style="display: inline">a</b><b>b</b>')
        == "a"
    )
    assert text_of(f"<style media=print>{hide_rule}</style><b>a") == "a"
    assert text_of(f"<template><style>{hide_rule}</style></template><b>a") == "a"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"{}()[].#:,;*@\\'\" b", "/*", "display:inline"]), max_size=30
    )
)
def test_malformed_css_preserves_text(css_tokens):
    assert (
        text_of(f"<style>{''.join(css_tokens)}</style><b class=b>a</b>").strip() == "a"
    )


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<ul><li>", "<b></i>", "<p>", "<table><td>", "<td colspan=999>", "< "],
)
def test_deep_or_wide_markup_preserves_text_with_bounded_output(opening):
    text = text_of("<table><td>" + f"{opening}x" * 5_000)
    assert text.count("x") == 5_000
    assert len(text) < 50 * 5_000


@pytest.mark.parametrize(
    ("rows", "column"),
    [
        ("<tr>" + "<td>a" * 22 + "<td rowspan=2>b<tr>" + "<td>c" * 22, 23),
        ("<tr><td colspan=25>a", 25),
        ("<tr><td colspan=25 rowspan=3>a<tr><tr>", 25),
        (
            "<tr><td colspan=21 rowspan=3>a<td rowspan=2>b<td rowspan=3>c<tr><tr><td>d",
            23,
        ),
        (
            "<tr><td colspan=21>a<td rowspan=3>b<tr><td colspan=24>c<tr><td colspan=21>d",
            22,
        ),
    ],
    ids=["late rowspan", "wide colspan", "both", "ended rowspan", "overlap"],
)
def test_wide_table_cells_align_with_headers(rows, column):
    headers = "".join(f"<th>h{n}" for n in range(30))
    header_line, *_, last_line = text_of(f"<table><tr>{headers}{rows}<td>x").split("\n")
    assert last_line.index("x") == header_line.index(f"h{column}")


def test_padding_is_bounded_for_large_spans():
    text = text_of("<table>" + "<tr><td colspan=999999999 rowspan=999999999>x" * 5_000)
    assert text.count("x") == 5_000
    assert max(map(len, text.split("\n"))) < 1_000


TAGS = "p div li ul ol table tr td th tbody caption b a br pre h1 dd select option button".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(TAGS)), max_size=40
    )
)
def test_arbitrary_visible_tags_render_each_word_once(tags):
    text = text_of(
        "".join(f"<{slash}{tag}>w{n}w" for n, (slash, tag) in enumerate(tags))
    )
    assert sorted(map(int, re.findall(r"w(\d+)w", text))) == list(range(len(tags)))


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<title> A &lt; </title>b")] * 2,
    ]
    rows.append((3, "u", "<p>word</p>" * 50_000))
    pages_df = spark.createDataFrame(rows, "page_id int, url string, html string")
    pages_df = with_conflicting_columns(pages_df)
    expected = [(1, None, None, ""), (None, "u", None, ""), *[(2, "u", "A <", "b")] * 2]
    expected.append((3, "u", None, "\n\n".join(["word"] * 50_000)))
    assert to_multiset(
        extract_text(pages_df.withColumn("text", pages_df.url))
    ) == to_multiset(expected)
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_query_preserves_visible_letters_in_order(spark, month_dir):
    def extract_letters(text: str) -> str:
        return "".join(filter(str.isalpha, text))

    text_by_page_id = dict(
        queries.page_texts(spark, month_dir).select("page_id", "text").collect()
    )
    for page in queries.read_table(spark, month_dir, "pages").collect():
        body = re.sub(r"(?s)<head>.*?</head>|<!--.*?-->|<[^>]*>", "", page.html)
        assert extract_letters(text_by_page_id[page.page_id]) == extract_letters(
            html.unescape(body)
        )
