"""Tests for HTML-to-text rendering, checked against hand-written expected output."""

import random

import pytest

from shoplake.llm.html_text import extract_text, render_text
from shoplake.operators.frames import create_literal_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import get_physical_plan

PAGES = {
    "spacing": (
        "<h1> A\n title</h1><p>one <b>bo</b>ld</p><div>x</div><div>y</div>",
        "A title\n\none bold\n\nx\ny",
    ),
    "line breaks": ("a<br>b<br><br>c<br><div>d</div>", "a\nb\n\nc\nd"),
    "implied paragraph ends": ("<p>a<p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "implied body": ("<head><title>t</title><meta charset=x><p>shown", "shown"),
    "entities": ("a &lt;b&gt; &amp &copy;&#x41; 1 < 2", "a <b> & ©A 1 < 2"),
    "scripts": (
        'a<script>s="</p><!--";</script><style>p{}</style><!-- <p>c --> b',
        "a b",
    ),
    "quoted brackets": ('<a title="x > y" href=/a/>link</a>', "link"),
    "preformatted": ("x<pre>\n  a\n\n   <i>b</i>\n</pre>y", "x\n\n  a\n\n   b\n\ny"),
    "lists": (
        "<ol start=9><li>a<ul><li>b<li>c<br>d</ul><li>e<li value=20>f</ol>",
        "9. a\n   - b\n   - c\n     d\n10. e\n20. f",
    ),
    "definitions": ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\n  meaning\nnext"),
    "table": (
        "<table><caption>T<tr><th>Name<th>N<tr><td>天地玄<td>1<br>2<tr><td><td>3</table>",
        "T\nName    N\n天地玄  1\n        2\n        3",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "a  wide cell  z\n   b  c       y",
    ),
    "footer rows": ("<table><tfoot><td>end<tbody><td>start</table>", "start\nend"),
    "text astray in a table": ("<table>loose<tr><td>cell</table>", "loose\ncell"),
    "hidden": (
        "<p hidden>a<p style='DISPLAY: none'>b<p style=opacity:0>c<p aria-hidden=true>d"
        "<template><p>e</template><dialog>f</dialog>",
        "d",
    ),
    "visible again": (
        "<div style=visibility:hidden>a<b style=visibility:visible>b</b></div>",
        "b",
    ),
    "style sheet": (
        "<i class='x off'>a</i><i id=no>b</i><i class=paper>c</i>"
        "<style>.off, i#no {display:none} @media print {.paper {display:none}}</style>",
        "c",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open>c</details>",
        "a\nc",
    ),
    "display": (
        "<span style=display:block>a</span><div style=display:inline>b</div>c",
        "a\nbc",
    ),
    "misnesting": ("<b><p>a</b>b</p>c", "ab\n\nc"),
    "cut off": ("<p>a<a href='x", "a"),
}


@pytest.mark.parametrize("name", PAGES)
def test_renders_visible_text(name):
    html, expected = PAGES[name]
    assert render_text(html) == expected


@pytest.mark.parametrize("seed", range(20))
def test_preserves_all_words_in_malformed_html(seed):
    rng = random.Random(seed)
    tags = "p div b a span li ul ol dl dd table tr td th tbody caption pre h1 br button svg".split()
    words = [f"w{n}" for n in range(400)]
    html = "".join(
        f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> {word} " for word in words
    )
    assert sorted(
        word for word in render_text(html).split() if word[0] == "w"
    ) == sorted(words)


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td colspan=999999>", "<b>", "<td>"]
)
def test_renders_deep_and_wide_pages_without_truncation(opening):
    assert (
        render_text(f"<table>{f'{opening} x ' * 5_000}&#{'9' * 5_000};").count("x")
        == 5_000
    )


def test_preserves_edge_case_rows_in_order(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b" * 50_000),
        (4, "c"),
        (4, "c"),
    ]
    pages = add_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, html string")
    )
    rendered_df = extract_text(pages.withColumn("text", pages.page_id))
    assert rendered_df.columns == [
        *pages.columns,
        "text",
    ] and "Exchange" not in get_physical_plan(rendered_df)
    texts = [row.text for row in rendered_df.collect()]
    assert texts == ["", "", "a", "\n\n".join("b" * 50_000), "c", "c"]
    assert extract_text(pages.limit(0)).collect() == []


def test_renders_input_values_unless_masked_or_hidden():
    # The password is a fake test value.
    form = (
        "<p>Name<input value='A &amp; B'><input placeholder=Search><input type=PASSWORD value=abc>"
        "<input type=hidden value=7><input value=no hidden><input type=submit value=Go>"
    )
    assert render_text(form) == "Name A & B Search Go"


def test_new_heading_closes_open_heading():
    assert render_text("<h1 hidden>one<h2>two</h2>three") == "two\n\nthree"


@pytest.mark.parametrize("wrapper", ["<div>", "<font>"])
def test_nesting_depth_does_not_affect_layout_or_visibility(wrapper):
    for html, expected in [
        *PAGES.values(),
        ("<div hidden><span>a</span>b</div>c", "c"),
    ]:
        assert render_text(wrapper * 3_000 + html) == expected


def test_deeply_nested_lists_preserve_indentation():
    lines = render_text("<ul><li>x" * 1_500).split("\n")
    assert [line.index("- x") for line in lines] == list(range(0, 3_000, 2))
