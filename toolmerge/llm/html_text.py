"""The main text of web pages: page structure first, then a suffix array per host.

Markup tells what certainly is no main text (menus, footers, adverts, forms
and the like) and often where the article is.  Every page's remaining blocks then go through
the second step.  The token streams of a host's pages are concatenated and their suffixes sorted, so
that neighbours in that order show the long runs of tokens that distinct pages
repeat.  A run on most pages of the host is boilerplate and goes; the
unique runs stay.  Passages that some articles share, such as quotations, stay too.

A large host is divided into parts of bounded size.  What stands on most pages of the host stands on
most pages of at least one part, so the parts only propose runs.  Each proposed run is then counted over
all pages of the host, and the size of a host does not matter.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from toolmerge.session import stored

_DROPPED = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "button", "select", "textarea", "svg", "head", "object", "dialog", "menu"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_IN_HEAD = {"base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: Names of page furniture in a class, id or role, and words that may stand beside them in a compound name.
_FURNITURE = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus menu nav navbar navigation newsletter"
    " notice popup promo related search share sharing sidebar social sponsored subscribe".split()
)
_BESIDE = set("area articles bar bottom box buttons footer form header links list main posts site top".split())


def _is_furniture(names: str) -> bool:
    """Whether one of the names says furniture as a whole: ``site-nav`` does, ``has-sidebar`` and ``search-results`` do not."""
    for name in names.lower().split():
        words = {w for w in re.split("[_-]+", name) if w}
        if words & _FURNITURE and words <= _FURNITURE | _BESIDE:
            return True
    return False


#: Start tags that end an open paragraph, whose own end tag is optional.
_ENDS_PARAGRAPH = set(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Elements without end tags of their own: what starts the next one, and where the search for an open one ends.
_ENDS_ITEM = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
_PARAGRAPH_SCOPE = {"td", "th", "caption", "button", "object", "table"}

_PART_BYTES = 2 << 20
#: In parts of very few pages any run would be common.
_PART_PAGES = 64


class _Page(HTMLParser):
    """Collects text blocks inside and outside the article, without page furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, dropped, which article (0: main outside articles, -1: neither)
        self.text: list[str] = []
        self.blocks: list[tuple[int, str]] = []
        self.articles = 0
        self.has_article = False

    def _end_block(self) -> None:
        block = " ".join("".join(self.text).split())
        self.text = []
        if block:
            self.blocks.append((self.open[-1][2] if self.open else -1, block))

    def _close(self, at: int) -> None:
        """Close the open element ``at`` and all inside it."""
        if self.open[at][0] not in _INLINE and not self.open[-1][1]:
            self._end_block()
        del self.open[at:]

    def _end_implied(self, tags: set[str], scope: set[str]) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                return self._close(at)
            if self.open[at][0] in scope:
                return None

    def _leave_head(self, tag: str = "") -> None:
        """The end tag of ``head`` is optional: whatever cannot stand in it ends it."""
        at = next((k for k, element in enumerate(self.open) if element[0] == "head"), None)
        if at is not None and (tag == "body" or (at == len(self.open) - 1 and tag not in _IN_HEAD)):
            del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._leave_head(tag)
        if tag in _ENDS_PARAGRAPH:
            self._end_implied({"p"}, _PARAGRAPH_SCOPE)
        elif tag in _ENDS_ITEM:
            self._end_implied(*_ENDS_ITEM[tag])
        dropped, article = self.open[-1][1:] if self.open else (False, -1)
        if tag not in _INLINE and not dropped:
            self._end_block()
        elif tag == "br" and not dropped:
            self.text.append(" ")
        if tag in _VOID:
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        main = tag in ("article", "main")
        furniture = tag in _DROPPED or (tag == "header" and article < 0) or (not main and tag not in ("html", "body") and _is_furniture(names))
        self.has_article |= main and not dropped
        if tag == "article" and article <= 0:
            self.articles += 1
            article = self.articles
        self.open.append((tag, dropped or furniture, max(article, 0) if main else article))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                return self._close(at)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if not self.open or not self.open[-1][1]:
            self.text.append(data)


def page_blocks(html: str | None) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and its text blocks (only the article's, if so).

    Of several articles, one that has most of their text is the main one; the others are teasers.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page._end_block()
    if not page.has_article:
        return False, [text for _, text in page.blocks]
    sizes = Counter({article: 0 for article in range(1, page.articles + 1)})
    for article, text in page.blocks:
        if article > 0:
            sizes[article] += len(text)
    largest = max(sizes, key=sizes.get, default=0)
    teasers = {a for a in sizes if a != largest} if 2 * sizes[largest] > sizes.total() else set()
    return True, [text for article, text in page.blocks if article >= 0 and article not in teasers]


def repeated_tokens(pages: list[np.ndarray], length: int, least_pages: int) -> list[np.ndarray]:
    """For each page's tokens, which lie in a run of ``length`` that at least ``least_pages`` pages share."""
    sizes = [len(p) for p in pages]
    page = np.repeat(np.arange(len(pages)), sizes)
    tokens = np.concatenate([*pages, np.empty(0, np.int64)]).astype(np.int64)
    bounds = np.repeat(np.cumsum(sizes), sizes)
    order = np.argsort(tokens, kind="stable")
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    sorted_by = 1
    while sorted_by < length and len(tokens):  # sort suffixes by twice as many tokens, up to length
        ahead = min(sorted_by, length - sorted_by)
        at = np.arange(len(tokens)) + ahead
        follow = np.where(at < bounds, rank[np.minimum(at, len(tokens) - 1)] + 1, 0)
        order = np.lexsort((follow, rank))
        new = np.concatenate([[0], np.cumsum((np.diff(rank[order]) != 0) | (np.diff(follow[order]) != 0))])
        rank = np.empty_like(rank)
        rank[order] = new
        sorted_by += ahead
    starts = order[order + length <= bounds[order]]
    heads = np.flatnonzero(np.concatenate([[True], np.diff(rank[starts]) != 0])) if len(starts) else np.empty(0, np.int64)
    marks = np.zeros(len(tokens) + 1, np.int64)
    if len(heads):
        group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(starts))))
        owners = np.unique(group * len(pages) + page[starts]) // len(pages)
        common = starts[np.bincount(owners)[group] >= least_pages]
        np.add.at(marks, common, 1)
        np.add.at(marks, common + length, -1)
    return np.split(np.cumsum(marks)[:-1] > 0, np.cumsum(sizes)[:-1]) if pages else []


def common_runs(pages: list[tuple[str, ...]], length: int, least_pages: int) -> set[str]:
    """Every run of ``length`` words that at least ``least_pages`` pages share, and perhaps some that overlap two of them."""
    vocabulary: dict[str, int] = {}
    streams = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words], np.int64) for words in pages]
    runs = set()
    for words, repeated in zip(pages, repeated_tokens(streams, length, least_pages)):
        if repeated.any():
            before = np.concatenate([[0], np.cumsum(repeated)])
            runs.update(" ".join(words[k : k + length]) for k in np.flatnonzero(before[length:] - before[:-length] == length))
    return runs


def run_starts(words: Sequence[str], runs: set[str], first_words: set[str], length: int) -> list[int]:
    """Where one of ``runs``, which begin with ``first_words``, starts."""
    return [k for k, word in enumerate(words) if word in first_words and " ".join(words[k : k + length]) in runs]


def without_runs(text: str, runs: set[str], first_words: set[str], length: int) -> str:
    """The text without ``runs``.  One that consists of such runs alone keeps them: they are its text."""
    words = text.split()
    covered = {k for start in run_starts(words, runs, first_words, length) for k in range(start, start + length)}
    if not covered or len(covered) == len(words):
        return text
    at = count()
    kept = [" ".join([w for w in block.split(" ") if next(at) not in covered]) for block in text.split("\n")]
    return "\n".join(k for k in kept if k)


def extract_text(pages: DataFrame, length: int = 8, least_pages: int = 5, least_share: float = 0.5) -> DataFrame:
    """``(page_id, url, text)``, one row per row of ``pages``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds.  Runs of ``length`` words or more go if at least
    ``least_pages`` different pages of the host, and ``least_share`` of all, have them; copies of a page count once.
    A page without main text, or with NULL html, gets an empty text; pages without an url form one host.
    A partition of ``pages`` must give its rows in the same order if its task is repeated, as files do.
    """
    key = pages.schema["page_id"].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first copy of a text in each task goes to the part that its words name, and counts there.
        # Further copies are dealt over the other parts, so that many copies do not meet in one.
        copies: Counter[bytes] = Counter()
        for batch in batches:
            texts, places, counted = [], [], []
            for name, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                text = "\n".join(page_blocks(html.as_py())[1])
                digest = hashlib.blake2b((name + "\n" + " ".join(text.split())).encode(), digest_size=16).digest()
                texts.append(text)
                places.append(int.from_bytes(digest[:7], "little") + copies[digest])
                counted.append(not copies[digest])
                copies[digest] += 1
            added = [pa.array(texts, pa.string()), pa.array(places, pa.int64()), pa.array(counted, pa.bool_())]
            same = [batch.column(name) for name in ("page_id", "url", "host")]
            yield pa.RecordBatch.from_arrays(same + added, ["page_id", "url", "host", "text", "place", "counted"])

    # Only hosts of more than one part are listed: a short table, so the texts move once, to their host.
    parts = F.least(F.ceil(F.sum(F.octet_length("html")) / F.lit(_PART_BYTES)), F.ceil(F.count("*") / F.lit(_PART_PAGES))).cast("int").alias("parts")
    large = stored(pages.groupBy(host.alias("host")).agg(parts).where("parts > 1"), "large-hosts")
    read = pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(
        parse, f"page_id {key}, url string, host string, text string, place bigint, counted boolean"
    )
    whole = F.coalesce("parts", F.lit(1))
    parted = read.join(large, "host", "left").select(
        "page_id", "url", "host", "text", "counted", whole.alias("parts"), F.pmod("place", whole).cast("int").alias("part")
    )
    # All three steps below group the same rows by the same keys, so Spark moves the texts once for all of them.
    texts = parted.groupBy("host", "part")

    def different_pages(table: pa.Table) -> list[tuple[str, ...]]:
        return list(dict.fromkeys(tuple(text.split()) for text in table.filter(table["counted"])["text"].to_pylist()))

    def propose(table: pa.Table) -> pa.Table:
        found, parts = different_pages(table), table["parts"][0].as_py()
        # A run with the least share of a host's pages has it in some part, but perhaps not the least number.
        needed = max(least_pages if parts == 1 else 1, math.ceil(least_share * len(found) - 1e-6))
        runs = common_runs(found, length, needed)
        same = table.select(["host", "parts"]).slice(0, 1)
        return same.append_column("pages", pa.array([len(found)], pa.int64())).append_column("runs", pa.array([list(runs)], pa.list_(pa.string())))

    def named(table: pa.Table) -> tuple[set[str], set[str]]:
        runs = set(table["runs"][0].as_py()) if table.num_rows else set()
        return runs, {run.split(" ", 1)[0] for run in runs}

    def count_pages(table: pa.Table, proposed: pa.Table) -> pa.Table:
        holders: Counter[str] = Counter()
        runs, first_words = named(proposed)
        for words in different_pages(table) if runs and table.num_rows else []:
            holders.update({" ".join(words[k : k + length]) for k in run_starts(words, runs, first_words, length)})
        same = proposed.select(["host", "parts", "pages"]).take(pa.array([0] * len(holders), pa.int64()))
        return same.append_column("run", pa.array(list(holders), pa.string())).append_column("holders", pa.array(list(holders.values()), pa.int64()))

    def clean(table: pa.Table, common: pa.Table) -> pa.Table:
        runs, first_words = named(common)
        found = table.select(["page_id", "url", "text"])
        if not runs:
            return found
        return found.set_column(2, "text", pa.array([without_runs(text, runs, first_words, length) for text in found["text"].to_pylist()], pa.string()))

    def for_each_part(hosts: DataFrame) -> GroupedData:
        return hosts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).groupBy("host", "part")

    proposed = (
        texts.applyInArrow(propose, "host string, parts int, pages bigint, runs array<string>")
        .groupBy("host", "parts")
        .agg(F.sum("pages").alias("pages"), F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"))
        .where(F.size("runs") > 0)
    )
    needed = F.greatest(F.lit(least_pages), F.ceil(F.lit(least_share) * F.col("pages")))
    common = (
        texts.cogroup(for_each_part(proposed))
        .applyInArrow(count_pages, "host string, parts int, pages bigint, run string, holders bigint")
        .groupBy("host", "parts", "pages", "run")
        .agg(F.sum("holders").alias("holders"))
        .where(F.col("holders") >= needed)
        .groupBy("host", "parts")
        .agg(F.collect_list("run").alias("runs"))
    )
    return texts.cogroup(for_each_part(common)).applyInArrow(clean, f"page_id {key}, url string, text string")
