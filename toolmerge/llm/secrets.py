"""Secrets in texts: known credential forms and runs of unusually high entropy.

Three patterns find assigned passwords and tokens, access keys and long hex
strings.  Beyond them, unbroken runs of key characters are candidates.  A
window slides over each candidate; counts per character enter and leave it one
at a time, and the sum of ``c * log2(c)`` follows them, which gives the
window's Shannon entropy without counting anew.  A candidate whose highest
window entropy reaches the limit of its character class is a secret, unless
the allow-list explains it.

Everything is a native column expression that works on one row at a time, so
no data is shuffled and the hottest source costs no more than any other.
Positions are code points, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Unbroken runs of the characters that encoded keys consist of.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_BLOCK = 256
_SPAN = "array<struct<start:int,kind_order:int,kind:string,end:int>>"


@dataclass(frozen=True)
class EntropyLimits:
    """Window size and the entropy, in bits per character, that marks a secret.

    Candidates need letters and digits; hex candidates draw on 16 characters
    and have their own limit.  ``allowed`` is a pattern for harmless candidates:
    paths and addresses, UUIDs, and runs of plain words joined by marks.
    """

    window: int = 20
    mixed_bits: float = 3.6
    hex_bits: float = 3.0
    allowed: str = r"^(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[/_=+-]*(?:[A-Za-z]+|[0-9]+)(?:[/_=+-]+(?:[A-Za-z]+|[0-9]+))*[/_=+-]*)$"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _blocks(items: Column) -> Column:
    """A non-empty array cut into arrays of bounded length, so that steps which copy a list copy a short one."""
    return F.transform(F.sequence(F.lit(1), F.size(items), F.lit(_BLOCK)), lambda at: F.slice(items, at, F.lit(_BLOCK)))


def _running(values: Column, first: Column, add) -> Column:
    """``first`` and every running result of ``add``; one element more than ``values``."""
    step = lambda done, value: F.concat(done, F.array(add(F.element_at(done, -1), value)))
    return F.aggregate(values, F.array(first), step)


def _matches(text: Column, pattern: str) -> Column:
    """``array<struct<start, value>>`` of all matches: what lies between them tells where they start."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern), lambda g: F.length(g))

    def place(found: Column) -> Column:
        pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        size = lambda pair: pair["gap"] + F.length(pair["value"])

        def within(block: Column, begin: Column) -> Column:
            ends = _running(F.transform(block, size), begin, lambda end, n: end + n)
            start = lambda end, pair: F.struct((end + pair["gap"]).alias("start"), pair["value"].alias("value"))
            return _let(ends, lambda e: F.zip_with(F.slice(e, F.lit(1), F.size(block)), block, start))

        def all_blocks(blocks: Column) -> Column:
            sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, pair: n + size(pair)))
            begins = F.slice(_running(sizes, F.lit(0), lambda at, n: at + n), F.lit(1), F.size(blocks))
            return F.flatten(F.zip_with(blocks, begins, within))

        return _let(_let(pairs, _blocks), all_blocks)

    none = F.array().cast("array<struct<start:int,value:string>>")
    return _let(values, lambda v: F.when(F.size(v) == 0, none).otherwise(place(v)))


def window_entropy(value: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters of ``value``.

    A shorter value counts as one window.
    """
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_CHARACTERS), c))
    empty = F.struct(
        F.array_repeat(F.lit(0), len(_CHARACTERS) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("least")
    )
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def slide(chars: Column) -> Column:
        size = F.least(F.size(chars), F.lit(window))

        def step(state: Column, at: Column) -> Column:
            new, old = F.get(chars, at), F.get(chars, at - window)
            leaving = at >= window
            same = leaving & (new == old)
            grown, shrunk = F.get(state["counts"], new), F.get(state["counts"], old)
            change = F.when(same, F.lit(0.0)).otherwise(
                weight(grown + 1) - weight(grown) + F.when(leaving, weight(shrunk - 1) - weight(shrunk)).otherwise(F.lit(0.0))
            )
            total = state["sum"] + change
            counts = F.transform(
                state["counts"], lambda n, k: n + F.when(k == new, 1).otherwise(0) - F.when(leaving & (k == old), 1).otherwise(0)
            )
            least = F.when(at < size, total).otherwise(F.least(state["least"], total))
            return F.struct(counts.alias("counts"), total.alias("sum"), least.alias("least"))

        entropy = lambda state: F.log2(size.cast("double")) - state["least"] / size
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), empty, step, entropy)

    return F.when(F.length(value) > 0, _let(places, slide)).otherwise(F.lit(0.0))


def secret_spans(text: Column, limits: EntropyLimits = EntropyLimits()) -> Column:
    """All secrets of a text as an array of ``(start, kind_order, kind, end)``, in text order.

    Kinds are ``assign``, ``access``, ``hex`` and ``entropy``.  For ``assign``
    the span covers the whole assignment.  Entropy spans are added unless
    the others cover them fully, so they may overlap.  NULL has none.
    """
    text = F.coalesce(text, F.lit(""))

    def spans(found: Column, kind: str, order: int) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), (m["start"] + F.length(m["value"])).alias("end")
        ))

    assigned = F.filter(_matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 6)
    base = F.concat(spans(assigned, "assign", 0), spans(_matches(text, ACCESS), "access", 1), spans(_matches(text, HEX), "hex", 2))
    candidates = _matches(text, CANDIDATE)

    def random(value: Column) -> Column:
        hexadecimal = value.rlike("^[0-9a-fA-F]+$")
        bits = F.when(hexadecimal, F.lit(limits.hex_bits)).otherwise(F.lit(limits.mixed_bits))
        plausible = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(limits.allowed)
        return F.when(plausible, window_entropy(value, limits.window) >= bits).otherwise(F.lit(False))

    def covered(m: Column, blocks: Column) -> Column:
        """Whether the sorted spans leave nothing of a match; only blocks that reach it are looked at."""
        end = m["start"] + F.length(m["value"])
        reach = lambda at, b: F.when(b["start"] <= at, F.greatest(at, b["end"])).otherwise(at)
        near = F.filter(blocks, lambda b: (b["start"] < end) & (b["end"] > m["start"]))
        return F.aggregate(F.flatten(F.transform(near, lambda b: b["spans"])), m["start"], reach) >= end

    bounds = lambda b: F.struct(b[0]["start"].alias("start"), F.array_max(F.transform(b, lambda x: x["end"])).alias("end"), b.alias("spans"))

    def merged(known: Column) -> Column:
        blocks = F.when(F.size(known) > 0, F.transform(_blocks(known), bounds))
        left = _let(blocks, lambda b: F.filter(candidates, lambda m: b.isNull() | ~covered(m, b)))
        added = spans(F.filter(left, lambda m: random(m["value"])), "entropy", 3)
        return F.array_sort(F.concat(known, added))

    return _let(F.array_sort(base), merged).cast(_SPAN)


def find_secrets(docs: DataFrame, limits: EntropyLimits = EntropyLimits(), text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``secrets`` added (see ``secret_spans``), replacing one of that name."""
    return docs.withColumn("secrets", secret_spans(F.col(text_column), limits))


def redact(docs: DataFrame, limits: EntropyLimits = EntropyLimits(), mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping secrets by one.

    Texts without secrets, NULL included, stay as they are.
    """

    def block_text(block: Column, begin: Column, end: Column) -> Column:
        """The text from ``begin`` to ``end``, where the block's spans end, with those masked."""
        first = F.struct(begin.alias("at"), F.array().cast("array<string>").alias("parts"))

        def mask_all(text: Column) -> Column:
            def step(done: Column, span: Column) -> Column:
                before = F.substring(text, done["at"] - begin + 1, span["start"] - done["at"])
                parts = F.when(span["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(before, F.lit(mask))))
                return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

            return F.aggregate(block, first, step, lambda done: F.array_join(done["parts"], ""))

        return _let(F.substring(F.col("text"), begin + 1, end - begin), mask_all)

    def masked(spans: Column) -> Column:
        def all_blocks(blocks: Column) -> Column:
            last = F.transform(blocks, lambda b: F.array_max(F.transform(b, lambda s: s["end"])))

            def joined(ends: Column) -> Column:
                texts = F.transform(blocks, lambda b, k: block_text(b, F.get(ends, k), F.get(ends, k + 1)))
                return F.concat(F.array_join(texts, ""), F.substring(F.col("text"), F.element_at(ends, -1) + 1, F.length("text")))

            return _let(_running(last, F.lit(0), lambda at, end: F.greatest(at, end)), joined)

        return _let(_blocks(spans), all_blocks)

    text = _let(secret_spans(F.col("text"), limits), lambda s: F.when(F.size(s) > 0, masked(s)).otherwise(F.col("text")))
    return docs.withColumn("text", text)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
