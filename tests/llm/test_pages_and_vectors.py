"""HTML text, WARC archives and vector search on small made-up tables."""

from __future__ import annotations

import io
import random
import time
from collections import Counter

import numpy as np
import pytest

from matchday.llm import html_text, neighbour_graph, warc

# A made-up site: every page has the same box inside its article.
PAGE = """<html><head><title>T {0}</title><script>var t="</p>";</script></head><body class="has-sidebar"><nav><a href="/">Home</a></nav>
<article><h1>Title&nbsp;{0}</h1><p><b>First &amp;
  part<br>{0}<p>Quoted</p><div>Follow us <i>now</i></div><section class="comments"><p>Nice!</p></section></article><footer>Foot</footer>"""


def test_site_templates_go_and_quoted_paragraphs_stay(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i)) for i in range(12)] + [(50, "http://b.example/", PAGE.format(50)), (60, None, None), (61, "not a url", "")]
    found = {r.page_id: r for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3].text == "Title 3\n\nFirst & part 3\n\nQuoted" and found[3].n_chars == len(found[3].text)
    assert found[50].text.endswith("Quoted\n\nFollow us now")
    assert found[60].text == found[61].text == "" and len(found) == len(rows)


def _texts(spark, pages):
    rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(pages)]
    return {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_copied_articles_keep_their_text(spark):
    # Made-up pages: 12 copies of one article under different titles, and 20 other articles with the same box.
    box, parts = "<div>Follow us</div>", "".join(f"<section><h2>Part {i}</h2><p>Text of part {i}.</p></section>" for i in range(4))
    copies = [f"<article><h1>Title {i}</h1><div class=body>{parts}{box}</div></article>" for i in range(12)]
    in_parts = [f"<article><h1>Name {i}</h1>{parts}{box}</article>" for i in range(12)]
    found = _texts(spark, copies + in_parts + [f"<article><p>Quite another article, number {i}.</p>{box}</article>" for i in range(20)])
    body = "\n\n".join(f"Part {i}\n\nText of part {i}." for i in range(4))
    assert found[3] == f"Title 3\n\n{body}" and found[15] == f"Name 3\n\n{body}"
    assert found[30] == "Quite another article, number 6."


def test_templates_are_on_a_share_of_a_large_site(spark):
    # Made-up pages: 12 of 1,500 have the same short section.
    pages = [f"<article><p>The long text of article number {i}.</p>{'<section>In short</section>' * (i < 12)}</article>" for i in range(1500)]
    assert _texts(spark, pages)[5].endswith("5.\n\nIn short")


def test_words_and_cells_that_recur_by_chance_stay(spark):
    # Made-up pages without an article element, under the same menu.
    page = """<body><div><a href="/">Home</a> <a href="/all">All</a></div><h2>Introduction</h2><p><b>Note</b> number {0}, see <a href="/x">here</a>.</p>
<table><tr><td>1</td><td><div>Yes</div></td><td>Row {0}</td></tr></table><ul><li>Yes</li><li>Item {0}</li></ul></body>"""
    assert _texts(spark, [page.format(i) for i in range(12)])[7] == "Introduction\n\nNote number 7, see here.\n\n1\n\nYes\n\nRow 7\n\nYes\n\nItem 7"


def test_names_that_only_contain_a_telling_word_stay(spark):
    # Made-up pages.
    article = """<article class="post share-enabled"><h2 id="related-work">Related work</h2><section id="social-history"><p>History</p></section>
<div id="search"><p>Search trees</p></div><div class="box share-buttons">Share</div><div class="Comments">Nice!</div></article>"""
    plain = '<body><div id="sidebar">Links</div><h2 id="comments">Comments</h2><p class="form-of-words">Text</p><div role="search">Find</div></body>'
    assert _texts(spark, [article, plain, '<article class="social">Text</article>']) == {
        0: "Related work\n\nHistory\n\nSearch trees", 1: "Comments\n\nText", 2: "Text"}


@pytest.mark.parametrize(("html", "text"), [
    # Made-up pages: comments, teasers and footers that are articles themselves, also inside the main one.
    ("<article><p>Text</p><div class=comments-area><article class=comment-body><p>Nice!</p></article></div></article>", "Text"),
    ("<article><p>Text</p></article><ol class=comment-list><li><article class=comment-body>Longer than the text</article></ol>", "Text"),
    ("<article><p>Text</p></article><article class=comment>Nice!</article>", "Text"),
    ("<body><div><p>Text without an article</p></div><div class=comments><article>Nice!</article></div>", "Text without an article"),
    ("<main><p>Text</p><aside><article>Teaser</article></aside></main><footer><article>About</article></footer>", "Text"),
    ("<article><p>A text</p></article><div class=sidebar><article>Teaser</article></div>", "A text"),
    # Forms and telling names round the whole page.
    ("<body><form id=page><div><h1>Title</h1><p>Text</p></div><div class=menu><a href=/>Home</a></div></form>", "Title\n\nText"),
    ("<body><form><article><p>Text</p></article></form>", "Text"),
    ("<body><p>A longer text</p><form><label>Name</label><p>Write to us</p></form>", "A longer text"),
    ("<body><div class='page sidebar'><article><p>Text</p></article></div>", "Text"),
    # Drawings that end themselves.
    ("<article><p>One <svg class=\"icon\"/> two</p><p>Three</p></article>", "One two\n\nThree"),
    ("<article><p>One <svg><path d=M0/><g><title>x</title></g></svg> two</p></article>", "One two"),
    ("<article><div/><p>One</p></article>", "One"),
])
def test_what_belongs_to_the_article(html, text):
    assert html_text.main_text(html_text.PageTree(html), lambda e: 0) == text


def test_deep_nesting_takes_linear_time():
    def seconds(depth: int) -> float:
        start = time.perf_counter()
        page = html_text.PageTree(f"<p><button>{'<div>' * depth}<article>Text</article>{'</div>' * depth}</button><ul><li>{'<div>' * depth}x")
        html_text.main_text(page, lambda e: 0)
        return time.perf_counter() - start

    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)


def test_templates_are_what_recurs_on_a_host(spark):
    # Made-up pages with boxes that 1 to 12 pages of a host share, against a plain count per host.
    draw = random.Random(2)
    pages = [(i, f"http://h{i % 3}.example/{i}", [b for b in range(12) if draw.random() < (b + 1) / 14]) for i in range(60)]
    html = "<article><p>The long text of page number {0}, of which most has to stay where it is.</p>{1}</article>"
    rows = [(i, url, html.format(i, "".join(f"<div>B{b}</div>" for b in boxes))) for i, url, boxes in pages]
    rows += [(100 + i, url, text) for i, url, text in rows[:30]] + [(200, None, None), (201, "http://h0.example/long", "<p>word</p>" * 50_000)]
    counts = Counter((i % 3, b) for i, _, boxes in pages for b in boxes)
    found = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(found) == len(rows) and found[200] == "" and found[201] == "\n\n".join(["word"] * 50_000)
    for i, _, boxes in pages:
        kept = [f"B{b}" for b in boxes if counts[i % 3, b] < 10]
        assert found[i].split("\n\n")[1:] == kept
        assert i >= 30 or found[100 + i] == found[i]
    assert html_text.page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archives_hold_equal_payloads_once(spark):
    rows = [(5, "http://a/ b\n", "same"), (2, None, "same"), (9, "u", None), (3, "u", ""), (7, "u", "ü" * 100_000)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    found = {r.page_id: r for r in warc.archive_report(frame).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        5: ("revisit", 2), 2: ("response", None), 9: ("revisit", 3), 3: ("response", None), 7: ("response", None)}
    assert all(found[i].payload_digest == warc.digest((h or "").encode()) and found[i].payload_bytes == len((h or "").encode()) for i, _, h in rows)
    assert warc.archive_report(frame.limit(0)).count() == 0


def test_damaged_archives_are_noticed():
    record = warc.page_record(1, "u", "text" * 1000, None)
    assert len(list(warc.read_records(io.BytesIO(record * 3)))) == 3
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(record + record[:-20])))


def test_search_finds_nearly_all_true_neighbours(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000 + i, vectors[0].tolist()) for i in range(40)]
    rows += [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16), (None, [1.0] * 16)]
    found = neighbour_graph.nearest_to_every_20th(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert set(found["query_id"]) == {i for i, _ in rows[:1540] if i % 20 == 0}
    every, ids, hits = np.array([v for _, v in rows[:1540]]), np.array([i for i, _ in rows[:1540]]), 0
    for query, own in found.groupby("query_id"):
        assert list(own.sort_values("rank")["rank"]) == list(range(1, 21))
        scores = every @ every[ids == query][0]
        order = [i for i in np.lexsort((ids, -scores.round(9))) if ids[i] != query][:20]
        hits += len(set(ids[order]) & set(own["vec_id"]))
    assert hits / len(found) >= 0.9
    assert neighbour_graph.nearest_to_every_20th(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_very_long_vectors_do_not_hide_the_others(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[[7, 11, 40]] *= [[1e4], [1e20], [1e-20]]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found, hits = neighbour_graph.nearest_to_every_20th(frame).toPandas(), 0
    assert len(found) == 75 * 20
    for query, own in found.groupby("query_id"):
        order = [i for i in np.argsort(-(vectors @ vectors[query]), kind="stable") if i != query][:20]
        hits += len(set(order) & set(own["vec_id"]))
        assert {7, 11} & set(order) <= set(own["vec_id"])
    assert hits / len(found) >= 0.9
