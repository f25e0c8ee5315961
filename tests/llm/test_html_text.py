from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from toolmerge.llm import html_text as H


def slow_repeated(pages, length, least):
    holders = {}
    for i, p in enumerate(pages):
        for k in range(len(p) - length + 1):
            holders.setdefault(tuple(p[k : k + length]), set()).add(i)
    return [[any(len(holders[tuple(p[s : s + length])]) >= least for s in range(max(0, k - length + 1), min(k, len(p) - length) + 1)) for k in range(len(p))] for p in pages]


def test_repeated_runs_match_brute_force():
    rng = random.Random(1)
    for length in (1, 3, 5, 8):
        pages = [np.array([rng.randrange(3) for _ in range(rng.randrange(25))], np.int64) for _ in range(9)]
        got = H.repeated_tokens(pages, length, 3)
        assert [g.tolist() for g in got] == slow_repeated([p.tolist() for p in pages], length, 3)


def test_article_is_kept_and_furniture_dropped(spark):
    html = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="top ad">Buy</div>
    <article class="post"><h1>Head &amp; line</h1><p>One <b>two</b>\n three&nbsp;x<br>four<p>Five<script>var a="</p>";</script>
    <div id="comments"><p>First!</p></div><form>Mail</form></article><footer>&copy;</footer>"""
    assert H.page_blocks(html) == (True, ["Head & line", "One two three x four", "Five"])
    assert H.page_blocks(None) == (False, []) and H.page_blocks("a < b &lt; <i>c") == (False, ["a < b < c"])


def test_wrappers_named_after_furniture_keep_their_article():
    for name in ("layout has-sidebar", "no-sidebar", "search-results", "with_ads"):
        assert H.page_blocks(f'<body><div class="{name}"><article>Text</article></div>') == (True, ["Text"])
        assert H.page_blocks(f'<body><div class="{name}"><p>Text</p></div>') == (False, ["Text"])
    for name in ("box sidebar", "site-nav", "cookie-notice", "Related-Posts"):
        assert H.page_blocks(f'<article>Text<div class="{name}">More</div></article>') == (True, ["Text"])


def test_head_ends_without_its_end_tag():
    head = "<html><head><title>T</title><style>p{}</style>\n"
    assert H.page_blocks(head + "<body><article>Text</article>") == (True, ["Text"])
    assert H.page_blocks(head + "<p>Text") == H.page_blocks(head + "Text") == (False, ["Text"])


def test_pages_without_an_article_lose_what_their_host_repeats(spark):
    menu = " ".join(f"item{k}" for k in range(12))
    rows = [(k, f"http://h.example/{k}", f"<div>{menu}</div><p>text{k} of page{k}</p>") for k in range(6)]
    rows += [(6, "http://other.example/", f"<div>{menu}</div>"), (7, None, None), (8, "", ""), (8, "", ""), (9, "http://h.example/a", f"<main>{menu}</main>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit("clash"))
    got = sorted((r.page_id, r.text) for r in H.extract_text(pages).collect())
    assert got == [(k, f"text{k} of page{k}") for k in range(6)] + [(6, menu), (7, ""), (8, ""), (8, ""), (9, menu)]
    assert H.extract_text(pages.limit(0)).count() == 0


def test_elements_without_end_tags_end_where_the_next_begins():
    assert H.page_blocks('<p class="ad">Buy<p>Real text') == (False, ["Real text"])
    assert H.page_blocks('<ul><li class="promo">Buy<li>Real</ul><dl><dt class="ad">x<dd>y</dl>') == (False, ["Real", "y"])
    assert H.page_blocks('<p class="ad">Buy<table><tr><td><p>in the advert</table>') == (False, ["in the advert"])
    assert H.page_blocks("<p>one <b>two<p>three") == (False, ["one two", "three"])


def test_teasers_beside_the_article_are_dropped():
    teaser = "<article><a href='/x'>More</a></article>"
    assert H.page_blocks(f"<main><h1>Head</h1><article>A long text here</article>{teaser}{teaser}</main>") == (True, ["Head", "A long text here"])
    assert H.page_blocks("<article>one</article><article>two</article>") == (True, ["one", "two"])


def host_pages(spark, pages):
    rows = [(k, f"http://h.example/{k}", html) for k, html in enumerate(pages)]
    return {r.page_id: r.text for r in H.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}


def test_marked_and_unmarked_pages_lose_notices_and_keep_shared_passages(spark):
    notice = " ".join(f"notice{k}" for k in range(10))
    quote = " ".join(f"quote{k}" for k in range(10))
    for wrap in ("article", "div"):
        texts = [f"own{k} words{k}" + (f" {quote}" if k % 3 == 0 else "") for k in range(12)]
        got = host_pages(spark, [f"<{wrap}><p>{t}</p><p>{notice}</p></{wrap}>" for t in texts])
        assert got == dict(enumerate(texts))


def test_copies_of_an_article_stay(spark, prose):
    page = f"<div>{prose(1, 60)}</div>"
    assert set(host_pages(spark, [page] * 7).values()) == {prose(1, 60)}


def test_the_size_of_a_host_does_not_matter(spark, monkeypatch, prose):
    notice = " ".join(f"notice{k}" for k in range(10))
    pages = [f"<div>{prose(k, 30)}</div><div>{notice}</div>" for k in range(300)]
    whole = host_pages(spark, pages)
    assert whole == {k: prose(k, 30) for k in range(300)}
    monkeypatch.setattr(H, "_PART_BYTES", 8_000)
    assert host_pages(spark, pages) == whole


def test_runs_near_half_of_a_large_host_are_judged_over_all_its_pages(spark, monkeypatch, prose):
    monkeypatch.setattr(H, "_PART_BYTES", 8_000)
    more, fewer = (" ".join(f"{name}{k}" for k in range(10)) for name in ("more", "fewer"))
    bodies = [prose(k, 30) for k in range(400)]
    pages = [f"<p>{body}</p>" + f"<p>{more}</p>" * (k % 2 == 0) + f"<p>{fewer}</p>" * (k % 2 == 1 and k > 1) for k, body in enumerate(bodies)]
    pages += [pages[1]] * 300  # copies count once, wherever they lie
    want = [body + f"\n{fewer}" * (k % 2 == 1 and k > 1) for k, body in enumerate(bodies)]
    assert host_pages(spark, pages) == dict(enumerate(want + [bodies[1]] * 300))


def test_texts_move_once(spark):
    menu = " ".join(f"item{k}" for k in range(10))
    rows = [(k, "http://h.example/", f"<p>{menu}</p><p>text{k}</p>") for k in range(6)]
    texts = H.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r.text for r in texts.collect()} == {f"text{k}" for k in range(6)}
    plan = texts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FlatMapCoGroupsInArrow") == 2 and plan.count("ReusedExchange") == 2
