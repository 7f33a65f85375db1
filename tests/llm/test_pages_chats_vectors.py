"""Operators on web pages, conversations and vectors."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from trendlake.llm import conversations, pages, top_products


def page(title, paragraphs, extra=""):
    """A made-up page with menu, advert, comments and footer around an article."""
    body = "".join(f"<p>{p}" for p in paragraphs)
    return (f"<html><head><title>t</title><script>var a = '<p>no</p>';</script></head><body class='has-sidebar'><nav><ul><li>Menu {title}</ul></nav>"
            f"<div class='ad box'>Buy {title}</div><div>Same on all pages</div><article><h1>{title}</h1>{body}{extra}"
            f"<aside>Aside</aside><div id='comments'><p>Reader says</p></div></article><footer>&copy; {title}</footer></body></html>")


def test_main_text(spark):
    rows = [(i, f"http://one.example.com/{i}", page(f"Title {i}", [f"First  <b>bold{i}</b>\n words &amp; more", "Released under a licence."])) for i in range(6)]
    rows += [(10, None, None), (11, "http://one.example.com/x", ""), (12, "nothing", "no <b>markup"), (13, "http://two.example.com", page("Alone", ["a<br>b", ""]))]
    rows += [rows[0]]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("own"))).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert all(texts[i] == f"Title {i}\nFirst bold{i} words & more\nReleased under a licence." for i in range(6))
    assert (texts[10], texts[11], texts[12], texts[13]) == ("", "", "no markup", "Alone\na b")
    assert pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_headline_and_lead_beside_an_inner_body(spark):
    # Made-up pages whose paragraphs are in a container of their own.
    long = "many words of the body " * 30
    rows = [(10 * n + i, f"http://{n}.example.com/{i}", f"<body><div>Same</div><{tag}><h1>Title {i}</h1><p>Lead {i}</p><div><p>{i} {long}</p><p>End {i}</p></div></{tag}></body>")
            for n, tag in enumerate(["article", "main", "section"]) for i in range(4)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {p: f"Title {p % 10}\nLead {p % 10}\n{p % 10} {long.strip()}\nEnd {p % 10}" for p, _, _ in rows}


def test_names_of_side_parts_are_hints(spark):
    # Made-up pages: a wrapper named after its sidebar, sections named after their titles, and real side parts.
    rows = [(i, f"http://one.example.com/{i}", f"<body><div class='layout sidebar'><div class='cookie-banner'>We use cookies {i}</div><article><h1 id='search'>Search {i}</h1>"
             f"<p>Text {i}</p><section id='related-work'><h2 id='comments'>Work {i}</h2><p>Others {i}</p></section><div id='search-trees'>Trees {i}</div>"
             f"<div class='comment-list'><article>Reader {i}</article></div></article></div></body>") for i in range(4)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Search {i}\nText {i}\nWork {i}\nOthers {i}\nTrees {i}" for i in range(4)}


def test_deep_and_long_pages(spark):
    # Made-up pages: nested far beyond Python's stack, with very long lists, with tags that never close.
    long = "".join(f"<h2>Head {i}</h2><p>Text {i}</p>" for i in range(20_000))
    rows = [(0, "http://deep.example.com/0", "<div>" * 100_000 + "bottom"), (1, "http://deep.example.com/1", "<div>x" * 50_000),
            (2, "http://long.example.com/2", f"<article>{long}</article>"), (3, "http://long.example.com/3", f"<article>{long[20:]}</article>"),
            (4, "http://open.example.com/4", "<i>" * 50_000 + "<li>a</u>" * 50_000)]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "bottom" and found[1] == "\n".join("x" * 50_000) and found[4] == "\n".join("a" * 50_000)
    assert found[2].split("\n") == [f"{kind} {i}" for i in range(20_000) for kind in ("Head", "Text")]


def test_header_of_an_article_stays(spark, monkeypatch):
    # Made-up pages of one host that is aligned in several groups.
    monkeypatch.setattr(pages, "ALIGNED", 10)
    rows = [(i, f"http://one.example.com/{i}", f"<body><header>Site {i}</header><article><header class='header'><h1>Title {i}</h1><p>Lead {i}</p></header>"
             f"<p>Body {i}</p><footer>By {i}</footer></article></body>") for i in range(50)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}\nLead {i}\nBody {i}" for i in range(50)}


def test_matching_equals_all_order_keeping_matches():
    # Two small trees, and every way to pair their children in order.
    one, other = (pages.Outline(pages.outline(pages.parse(h))) for h in (
        "<div><p>a</div><ul><li>b</ul><div><p>c</p>d</div><p>same", "<div><p>x</div><div><p>c</p>d</div><p>same<ul><li>b</ul>"))
    found = list(pages.align_children(one, other, one.children[0], other.children[0]))
    gains = {(x, y): min(one.sizes[x], other.sizes[y]) * (1 + (one.sums[x] == other.sums[y])) for x in one.children[0] for y in other.children[0]
             if one.nodes[x][1] == other.nodes[y][1]}
    matches = [m for n in range(5) for m in itertools.combinations(sorted(gains), n)
               if all(a[0] < b[0] and a[1] < b[1] for a, b in itertools.pairwise(m))]
    assert sum(gains[pair] for pair in found) == max(sum(gains[pair] for pair in m) for m in matches)


def test_events_fold_into_final_messages(spark):
    # Made up: a log with streamed deltas, an edit and a regeneration.
    log = [(1, 1, "message", None, "user", "helo"), (1, 2, "message", None, "assistant", None), (1, 3, "delta", None, None, "Hi"),
           (1, 4, "delta", 2, None, " there"), (1, 5, "edit", 1, None, "hello"), (1, 6, "message", None, "user", "more"),
           (1, 7, "regenerate", 2, None, ""), (1, 8, "delta", None, None, r"new </turn> \<text"), (1, 9, "unknown", None, "user", "x"),
           (2, 1, "delta", None, "user", "no message"), (3, None, None, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, event string, target long, role string, text string")
    found = {r.conv_id: r for r in conversations.format_conversations(events).collect()}
    assert conversations.read_back(found[1].formatted) == [("user", "hello"), ("assistant", r"new </turn> \<text")]
    (span,) = found[1].loss_spans
    assert conversations.unescape(found[1].formatted[span.start:span.end]) == r"new </turn> \<text"
    assert found[2].formatted == "" and conversations.read_back(found[3].formatted) == [("", "")]
    assert conversations.format_conversations(events.limit(0)).isEmpty()


def test_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 8)) * rng.uniform(0.1, 3, size=(500, 1))
    vectors[100:180] = vectors[99]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [1.0, None]), (1040, [float("nan")] * 8), (1060, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 64).astype(int)
    scores, ids = whole @ whole.T, np.arange(500)
    expected = {(i, rank + 1, int(j), int(scores[i, j])) for i in range(0, 500, 20)
                for rank, j in enumerate([j for j in np.lexsort((ids, -scores[i])) if j != i][:20])}
    for block in (8192, 64):
        assert {tuple(r) for r in top_products.top_products(df, F.col("vec_id") % 20 == 0, block=block).collect()} == expected
    assert len(top_products.top_products(df.where("vec_id < 5"), F.col("vec_id") == 0).collect()) == 4
    assert top_products.top_products(df.limit(0), F.col("vec_id") == 0).isEmpty()


def test_repeated_ids_in_the_inner_product_search(spark):
    # Made up: every row twice, one id with two vectors, and another column of the table.
    rows = [(i, [float(i % 7), 1.0]) for i in range(30)] * 2 + [(20, [-5.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("own"))
    found = top_products.top_products(df, F.col("vec_id") % 20 == 0, k=5, scale=1.0).collect()
    different = {(i, tuple(v)) for i, v in rows}
    expected = []
    for query, vector in different:
        if query % 20 == 0:
            partners = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i) for i, v in different if i != query)
            expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(partners[:5])]
    assert sorted(tuple(r) for r in found) == sorted(expected)
