"""Page extraction on hand-written pages, vector search against brute force."""

from __future__ import annotations

import random
import time

import pytest

from ticketlens.llm.page_text import extract_main_text, main_text
from ticketlens.llm.top_matches import top_matches, whole_vectors

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header>Site name</header><nav><ul><li><a href="/a">Home</a></ul></nav>
<div class="cookie-notice">We use cookies, as everyone does, to remember you.</div>
<article><h1>A heading &amp; more</h1><p><b>First   paragraph,<br>
with a break.<p>Second one: long enough, and <a href=x>linked</a>.</p><aside>Read also this.</aside><ul><li>point</li></ul></article>
<div id="comments"><p>Great article, thanks for it, really!</p></div><form>Name <input></form><footer>&copy; site</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == ("A heading & more\n\nFirst paragraph, with a break.\n\n"
                               "Second one: long enough, and linked.\n\npoint")


def test_plain_and_broken_pages():
    assert main_text("<div><p>Only text, no article.</p><p>More of it.") == "Only text, no article.\n\nMore of it."
    assert main_text("just words") == "just words"
    for odd in (None, "", "<", "<!-- open", "<script>x", "</p></div>"):
        assert main_text(odd) in ("", "<")
    long = "word " * 50_000
    assert main_text(f"<article><p>{long}</p></article>") == long.strip()


@pytest.mark.parametrize("name", ["layout with-sidebar", "content no-sidebar", "widget", "sidebar"])
def test_a_name_does_not_remove_the_article(name):
    page = f'<body><div class="{name}"><p>First long paragraph, of the text.</p><p>Second one, as long.</p></div><p>x</p></body>'
    assert main_text(page).startswith("First long paragraph, of the text.\n\nSecond one, as long.")


def test_names_that_say_furniture_or_comments():
    text = "<p>The text of the page, with a <span class='search-term'>word</span> marked.</p><p>It goes on, for a while.</p>"
    for name in ("site-footer", "left-sidebar", "cookie-notice", "ad"):
        got = main_text(f"<div>{text}<div class='{name}'><p>Not part, of the text.</p></div></div>")
        assert got == "The text of the page, with a word marked.\n\nIt goes on, for a while."
    talk = "<p>What a long comment, longer than all of the text, honestly.</p>" * 9
    assert "comment" not in main_text(f"<div>{text}<div class='comments'>{talk}</div></div>")


def test_headings_beside_the_text_stay():
    body = "<div><p>A paragraph, long enough to count.</p><p>Another, just as long as that.</p></div>"
    assert main_text(f"<body><div><h1>Title</h1><h2>Lead</h2>{body}</div></body>").startswith("Title\n\nLead\n\nA paragraph")
    assert main_text(f"<body><h1>Site</h1><article>{body}</article></body>").startswith("A paragraph")


def test_deep_nesting_takes_linear_time():
    start = time.perf_counter()
    assert main_text("<div>word " * 50_000).count("word") > 0
    assert time.perf_counter() - start < 20  # quadratic work would take minutes


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, PAGE, "old"), (2, PAGE, "old")], "page_id long, html string, text string")
    got = extract_main_text(pages).collect()
    assert [r["page_id"] for r in got] == [1, 2, 2] and got[0]["text"] == "" and got[1] == got[2]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_top_matches_equal_brute_force(spark):
    draw = random.Random(1)
    rows = [(i, [round(draw.gauss(0, 0.2), 3) for _ in range(20)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(20)] + [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, []), (403, [])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).cache()
    v = [(r["vec_id"], r["v"]) for r in vectors.collect()]
    for block in (65536, 3):
        got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_matches(
            vectors, vectors.where("vec_id % 50 = 0"), 5, block).collect()}
        for q, x in v:
            if q % 50 == 0:
                best = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in v if i != q)[:5]
                assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert top_matches(vectors, vectors.limit(0)).count() == 0


def test_products_beyond_53_bits(spark):
    big = spark.createDataFrame([(0, [2**40, 1]), (1, [2**20, 1]), (2, [2**20, 2])], "vec_id long, v array<long>")
    got = top_matches(big, big.where("vec_id = 0"), 2).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 2**60 + 2), (1, 2**60 + 1)]
