"""A language model by context-tree weighting over bytes, with a word-count baseline.

Each byte is coded as eight binary decisions.  For every context of up to
``depth`` preceding bytes the tree keeps a Krichevsky-Trofimov estimate of each
decision, and weighs it against what the longer contexts predict, by how well
either has coded the training texts.  The result is one probability per byte
that mixes all depths.

Training is counting: all ``depth + 1``-byte strings are counted by a map-side
combined aggregate.  Every context of the training texts is in the tree, however
rare, so the tree grows with the corpus and stays a table.  Contexts that share
their nearest bytes form a subtree, and each task weighs some subtrees.  What the
subtrees say is summed for the few shorter contexts, which are weighed at once.
The result is one probability for each string that occurs in any text.

The most frequent strings and words are sent to every task that scores texts, and
the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolmerge.llm.words import BLANKS, LOWER, bounded_slices, split_words
from toolmerge.session import stored

_SLICE_BYTES = 4 << 20
_SCORED_BYTES = 1 << 20  # scoring holds several numbers for each byte
_END = 0xFF  # no byte of UTF-8, so it can end a text
_END_TOKEN = np.uint64(0x5EED0F7E47)
_WORD, _STRING, _OTHER_STRING = 0, 1, 2  # the last: strings of texts outside training
#: Words that make up at least one in so many training tokens count as frequent; there are no more than that.
_FREQUENT = 1 << 21
#: At most so many strings are sent to every task.
_SENT_STRINGS = 1 << 21
#: Contexts that share so many nearest bytes are weighed together, about so many strings in a task.
_SUBTREE_DEPTH, _SUBTREE_STRINGS = 3, 100_000


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document stays out of training, by the checksum of its id; one without an id does not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _symbols(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with ``depth`` zeros before and an end mark after each text.

    Returns them, the places of real symbols and the first of those for each text.
    """
    parts, at = [], 0
    firsts, places = [], []
    for text in texts:
        data = (text.as_py() or "").encode("utf-8").translate(LOWER)
        parts += [bytes(depth), data, b"\xff"]
        places.append(np.arange(at + depth, at + depth + len(data) + 1, dtype=np.int32))
        at += depth + len(data) + 1
    sizes = [len(p) for p in places]
    firsts = np.cumsum([0, *sizes[:-1]])
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate(places), firsts


def _strings(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with the ``depth`` before it, the nearest lowest, and the first string of each text."""
    data, places, firsts = _symbols(texts, depth)
    codes = data[places].astype(np.uint64)
    for back in range(1, depth + 1):
        codes |= data[places - back].astype(np.uint64) << np.uint64(8 * back)
    return codes, firsts


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and one end token per text, and the text of each."""
    words = split_words(texts, BLANKS, lower=True)
    count = len(texts)
    return np.concatenate([words.hashes(), np.full(count, _END_TOKEN)]), np.concatenate([words.texts(), np.arange(count)])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[heads], np.add.reduceat(counts[order], heads)


def corpus_counts(docs: DataFrame, training: Column, depth: int) -> DataFrame:
    """``(kind, key, n, seen)``: how often each word and each string of ``depth + 1`` bytes occurs.

    ``n`` counts the training texts and ``seen`` all.  Words are those of the training texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {_WORD: [], _STRING: [], _OTHER_STRING: []}

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = (np.concatenate(c) for c in zip(*held[kind]))
            return _summed(keys, counts)

        def rows(kind: int) -> pa.RecordBatch:
            keys, counts = merged(kind)
            held[kind] = []
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)], ["kind", "key", "n"])

        for batch in bounded_slices(batches, "text", _SLICE_BYTES):
            learned = batch.column("training")
            texts, others = batch.column("text").filter(learned), batch.column("text").filter(pc.invert(learned))
            if len(texts):
                held[_WORD].append(np.unique(_word_keys(texts)[0], return_counts=True))
                held[_STRING].append(np.unique(_strings(texts, depth)[0], return_counts=True))
            if len(others):
                held[_OTHER_STRING].append(np.unique(_strings(others, depth)[0], return_counts=True))
            for kind in held:
                if sum(len(k) for k, _ in held[kind]) > 4_000_000:
                    yield rows(kind)
        for kind in held:
            if held[kind]:
                yield rows(kind)

    counted = docs.select("text", F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(count, "kind int, key bigint, n bigint")
    learned = F.when(F.col("kind") == _OTHER_STRING, 0).otherwise(F.col("n"))
    counted = counted.select(F.least("kind", F.lit(_STRING)).alias("kind"), "key", learned.alias("n"), F.col("n").alias("seen"))
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from 8 on."""
    shift = np.log(x)
    for k in range(1, 8):
        shift = shift + np.log(x + k)
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - shift


def _weigh(codes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, levels: int, coded: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Weigh ``levels`` context lengths of binary decisions, the longest first.

    ``codes`` are sorted and name a decision and its context, whose farthest byte is
    lowest; each level drops that byte.  ``coded`` has the log probability that still
    longer contexts gave to the decisions of each row.

    Returns the chance of a 0 and of a 1 for each row, the share left to those longer
    contexts, and the codes, zeros, ones and log probabilities at the last level.
    """
    known, open_, of = np.zeros((2, len(codes))), np.ones(len(codes)), np.arange(len(codes))
    for level in range(levels):
        codes = codes >> np.uint64(8 * (level > 0))
        new = np.ones(len(codes), bool)
        new[1:] = codes[1:] != codes[:-1]
        heads = np.flatnonzero(new)
        codes, zeros, ones = codes[heads], np.add.reduceat(zeros, heads), np.add.reduceat(ones, heads)
        # Krichevsky-Trofimov: log probability of the decisions so far, and the chances of the next
        own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
        chances = np.stack([zeros + 0.5, ones + 0.5]) / (zeros + ones + 1)
        both = own if coded is None else np.logaddexp(own, np.add.reduceat(coded, heads)) - np.log(2)
        share = np.ones(len(heads)) if coded is None else np.exp(own - np.log(2) - both)
        coded = both
        of = (np.cumsum(new) - 1)[of]
        known = share[of] * chances[:, of] + (1 - share[of]) * known
        open_ = (1 - share[of]) * open_
    return known, open_, codes, zeros, ones, coded


def _decisions(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The eight decisions of each string's last byte, highest bit first: the node from 1 to 255, and the outcome."""
    last = keys & np.uint64(255)
    for bit in range(8):
        yield bit, np.uint64(1 << bit) | last >> np.uint64(8 - bit), (last >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64)


def _joined(first: np.ndarray, keys: np.ndarray, backs: range) -> np.ndarray:
    """``first`` followed by the bytes of ``keys`` that lie so far back."""
    for back in backs:
        first = first << np.uint64(8) | keys >> np.uint64(8 * back) & np.uint64(255)
    return first


def string_logs(strings: DataFrame, depth: int) -> DataFrame:
    """``(key, seen, log)``: the base-10 log probability of each string's last byte after the others.

    ``strings`` has each string of ``depth + 1`` bytes once, with its count ``n`` in training, which may be 0.
    """
    near = min(_SUBTREE_DEPTH, depth)

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("n", pa.int64()), ("seen", pa.int64())]))
        keys, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy().astype(float)
        if not len(keys):
            return
        chances = np.empty((len(keys), 8), np.float32)
        for bit, node, one in _decisions(keys):
            codes = _joined(_joined(np.zeros_like(keys), keys, range(1, near + 1)) << np.uint64(8) | node, keys, range(near + 1, depth + 1))
            order = np.argsort(codes)
            known, _, places, zeros, ones, coded = _weigh(codes[order], (n * (1 - one))[order], (n * one)[order], depth - near + 1)
            chances[order, bit] = known[one[order], np.arange(len(keys))]
            shorter = (places & np.uint64(255)) << np.uint64(8 * (near - 1)) | places >> np.uint64(16)
            yield pa.RecordBatch.from_pydict({"place": shorter.view(np.int64), "zeros": zeros, "ones": ones, "coded": coded, "key": pa.nulls(len(zeros), pa.int64()), "seen": pa.nulls(len(zeros), pa.int64()), "chances": pa.nulls(len(zeros), pa.list_(pa.float32()))})
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * 8), pa.array(chances.ravel()))
        none = pa.nulls(len(keys), pa.float64())
        yield pa.RecordBatch.from_pydict({"place": pa.nulls(len(keys), pa.int64()), "zeros": none, "ones": none, "coded": none, "key": table["key"].combine_chunks(), "seen": table["seen"].combine_chunks(), "chances": lists})

    parts = strings.count() // _SUBTREE_STRINGS + 1
    nearest = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * near) - 1))
    schema = "place bigint, zeros double, ones double, coded double, key bigint, seen bigint, chances array<float>"
    weighed = stored(strings.select("key", "n", "seen").repartition(parts, nearest).mapInArrow(subtrees, schema), "subtrees")
    short = weighed.where("place IS NOT NULL").groupBy("place").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("coded"))
    short = short.toArrow().sort_by("place")
    places = short["place"].to_numpy().view(np.uint64)
    known, open_ = _weigh(places, *(short[c].to_numpy() for c in ("zeros", "ones")), near, short["coded"].to_numpy())[:2]
    top = strings.sparkSession.sparkContext.broadcast((places, known, open_))

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, known, open_ = top.value
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            chances = batch.column("chances").flatten().to_numpy().reshape(-1, 8)
            logs = np.zeros(len(keys))
            for bit, node, one in _decisions(keys):
                at = np.searchsorted(places, _joined(node, keys, range(1, near)))
                logs += np.log10(known[one, at] + open_[at] * chances[:, bit])
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("seen"), pa.array(logs)], ["key", "seen", "log"])

    return weighed.where("place IS NULL").select("key", "seen", "chances").mapInArrow(finished, "key bigint, seen bigint, log double")


def _frequent_strings(logs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent strings in order, at most ``_SENT_STRINGS``, and their log probabilities."""
    size = F.floor(F.log2("seen") * 8)
    least, total = None, 0
    for row in sorted(logs.groupBy(size.alias("size")).count().collect(), reverse=True):  # the most frequent first
        total += row["count"]
        if total > _SENT_STRINGS:
            break
        least = row["size"]
    sent = logs.where(size >= F.lit(least)).select("key", "log").toArrow().sort_by("key")
    return sent["key"].to_numpy().view(np.uint64), sent["log"].to_numpy()


def score_documents(docs: DataFrame, training: Column, depth: int = 5) -> DataFrame:
    """Train on the rows of ``docs`` where ``training`` holds and score all of them.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one
    row per row.  Tokens are words between ASCII blanks, A-Z lowered, and one
    end per text; NULL has the end only.  ``base_score`` sums the add-one
    smoothed log10 frequencies of the tokens.  ``score`` is the log10
    probability of the lowered text by the context tree; divided by the bytes
    and by -0.30103 it gives the code length in bits per byte.
    """
    spark = docs.sparkSession
    counts = stored(corpus_counts(docs, training, depth), "corpus-counts")
    logs = stored(string_logs(counts.where(F.col("kind") == _STRING), depth), "string-logs")
    strings = spark.sparkContext.broadcast(_frequent_strings(logs))
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = words.where(F.col("n") * _FREQUENT >= tokens).toArrow()
    order = np.argsort(top["key"].to_numpy().view(np.uint64))
    frequent = spark.sparkContext.broadcast((top["key"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, numbers = frequent.value
        string_keys, string_values = strings.value
        unique = np.random.default_rng()
        for batch in bounded_slices(batches, "text", _SCORED_BYTES):
            hashes, text = _word_keys(batch.column(1))
            at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            size = batch.num_rows
            sums = np.bincount(text[known], np.log10(numbers[at[known]] + 1.0) if len(keys) else None, minlength=size)
            rare, of = hashes[~known], text[~known]
            by_text = np.argsort(of, kind="stable")
            bounds = np.searchsorted(of[by_text], np.arange(size + 1)).astype(np.int32)
            codes, firsts = _strings(batch.column(1), depth)
            distinct_codes, which = np.unique(codes, return_inverse=True)
            at = np.minimum(np.searchsorted(string_keys, distinct_codes), max(len(string_keys) - 1, 0))
            sent = string_keys[at] == distinct_codes if len(string_keys) else np.zeros(len(at), bool)
            values = np.where(sent, string_values[at], 0.0) if len(string_keys) else np.zeros(len(at))
            others = np.flatnonzero(~sent[which])
            other_bounds = np.searchsorted(others, [*firsts, len(codes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(unique.integers(-(2**63), 2**63, size)), batch.column(0), pa.array(np.bincount(text, minlength=size)),
                    pa.array(np.bincount(text[known], minlength=size)), pa.array(sums.astype(float)), pa.array(np.add.reduceat(values[which], firsts)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(rare[by_text].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(other_bounds), pa.array(codes[others].view(np.int64))),
                ],
                ["row", "doc_id", "n_tokens", "n_known", "sums", "score", "rare", "rare_strings"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row bigint, doc_id {kind}, n_tokens bigint, n_known bigint, sums double, score double, rare array<bigint>, rare_strings array<bigint>"
    scored = stored(docs.select("doc_id", "text").mapInArrow(score, schema), "scored")
    worth = words.select(F.lit(_WORD).alias("kind"), "key", F.log10(F.col("n") + 1.0).alias("log")).unionByName(logs.select(F.lit(_STRING).alias("kind"), "key", "log"))
    rare = scored.select("row", F.lit(_WORD).alias("kind"), F.explode("rare").alias("key"))
    rare = rare.unionByName(scored.select("row", F.lit(_STRING).alias("kind"), F.explode("rare_strings").alias("key"))).join(worth, ["kind", "key"])
    word = F.col("kind") == _WORD
    rare = rare.groupBy("row").agg(F.count_if(word).alias("more"), F.sum(F.when(word, F.col("log"))).alias("more_sums"), F.sum(F.when(~word, F.col("log"))).alias("more_score"))
    base = F.col("sums") + F.coalesce("more_sums", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
