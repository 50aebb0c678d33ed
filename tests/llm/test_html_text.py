import time

import pytest

from riskbook.llm.html_text import page_texts, visible_text

CASES = {
    "<p>One<p>Two<br>lines</p>tail": "One\n\nTwo\nlines\n\ntail",
    "<title>t</title><style>p{}</style><script>var t='</p>';</script><h1>Head</h1><div>a</div><div>b</div>": "Head\n\na\nb",
    "<ul><li>one<li>two<ol><li>x</li><li>y</ol><li>three</ul>end": "- one\n- two\n  1. x\n  2. y\n- three\n\nend",
    "<table><tr><th>Name<th>Age<tr><td>Al<td>7<tr><td>Barbara</td><td>12</td></table>": "Name     Age\nAl       7\nBarbara  12",
    "<table><tr><td colspan=2>wide<td>c<tr><td>a<td>b<td>c</table>": "wide     c\na     b  c",
    "a<span hidden>no</span><i style='color:red; display: none'>no<b>no</b></i><!-- <p>no --> b": "a b",
    "<pre>a  b\n  c</pre>": "a  b\n  c",
    "1 &lt; 2 &amp; 3 < 4 &copy;": "1 < 2 & 3 < 4 ©",
    "<p>cut <a href=\"x>open quote</a> <b>on": "cut open quote on",
    "<p>cut<!-- never closed": "cut",
    "<html><head><title>t</title><body><p>Text</p></body></html>": "Text",
    "<head><meta charset=utf-8>\n<title>t</title>\n<p>Text": "Text", "<head><style>p{}</style> bare text": "bare text",
    '<div title="a hidden gem">shown</div><p data-note="; display:none">too</p><p HIDDEN="">no</p>': "shown\n\ntoo",
    "<p>if <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> then": "if x=2 then",
    "<svg><title/><defs><text>no</text></defs><path d='M0'/><text>North</text><text>South</text></svg>end": "North\nSouth\nend",
    "<svg><defs><p>after an open drawing": "after an open drawing",
    "Note: <textarea>\na <b>\n  b</textarea>": "Note: a <b>\n  b", "<select><option hidden>-<option>red<option>blue</select>": "red\nblue",
    "<p style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</p>end": "yes\n\nend",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td>f<td>g<td>h</table>": "a  b   c\n   dd  e\nf  g   h",
    "<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    "<ol start=5><li>five<li>six<li value=9>nine<li>ten</ol>": "5. five\n6. six\n9. nine\n10. ten",
    f"<table><tr><td>{'x' * 70}<td>b<tr><td>y<td>b</table>": f"{'x' * 70}  b\ny{' ' * 71}b",
    "</div></table></li>stray": "stray", "": "", "<td>loose cell<li>loose item": "loose cell\n- loose item",
}


@pytest.mark.parametrize("page", CASES)
def test_layout(page):
    assert visible_text(page) == CASES[page]


def test_time_grows_with_the_page_not_with_its_depth():
    start = time.process_time()
    assert visible_text("<p><button>" + "<div>" * 100_000 + "deep" + "</i></div>" * 100_000) == "deep"
    assert time.process_time() - start < 20  # seconds; looking through all open elements for each tag takes many minutes


def test_long_cells_lose_nothing():
    words = [f"word{i}" for i in range(3000)]
    text = visible_text(f"<table><tr><td>{' '.join(words)}<td>right</table>")
    assert sorted(text.split()) == sorted([*words, "right"])


def test_deep_and_long_pages():
    assert visible_text("<div>" * 20_000 + "deep") == "deep"
    assert visible_text("<p>word</p>" * 20_000).split() == ["word"] * 20_000


def test_every_page_gets_a_row(spark):
    pages = [(1, "u", "<p>a"), (1, "u", "<p>a"), (None, None, None), (2, "v", "")]
    got = page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted(((r["page_id"], r["text"]) for r in got), key=repr) == [(1, "a"), (1, "a"), (2, ""), (None, "")]
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
