"""The conversations below are made up for these tests."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from toolmerge.llm import roles as R

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def slow_cost(given, costs=R.Costs()):
    """The cheapest way through every assignment of roles, merges and inserted turns."""
    legal_next = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}

    def gap(a, b):
        for n in range(4):
            for path in itertools.product(R.ROLES, repeat=n):
                chain = [a, *path, b]
                if all(y in legal_next[x] for x, y in zip(chain, chain[1:])):
                    return n
        return 99

    best = 10**9
    for chosen in itertools.product(R.ROLES, repeat=len(given)):
        total, last = 0, None
        for role, named in zip(given, chosen):
            total += 0 if role == named else costs.label if role is None else costs.relabel
            total += min(costs.merge if last == named else 10**6, costs.insert * gap(last, named))
            last = named
        best = min(best, total)
    return best


def cost_of(rows, costs=R.Costs()):
    price = {"keep": 0, "relabel": 0, "merge": costs.merge, "insert": costs.insert}
    named = sum(costs.label if R._known(r.given_role) is None else costs.relabel for r in rows if r.turn is not None and R._known(r.given_role) != r.role)
    return named + sum(price[r.action] for r in rows)


@pytest.mark.parametrize("part_chars", [16 << 20, 400])
def test_repairs_are_legal_and_cheapest(spark, monkeypatch, part_chars):
    monkeypatch.setattr(R, "_PART_CHARS", part_chars)
    rng = random.Random(9)
    given = {c: [rng.choice(["user", "assistant", "user", "assistant", "system", None, "bot"]) for _ in range(rng.randrange(1, 7))] for c in range(40)}
    rows = [(c, k, role, f"t{k}") for c, turns in given.items() for k, role in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("action", F.lit("clash"))
    got = {}
    for r in R.repair_conversations(table).orderBy("conv_id", "place").collect():
        got.setdefault(r.conv_id, []).append(r)
    for c, turns in given.items():
        assert [r.text for r in got[c] if r.action != "insert"] == [f"t{k}" for k in range(len(turns))]
        assert cost_of(got[c]) == slow_cost([R._known(t) for t in turns])
        spoken = [r.role for r in got[c] if r.action != "merge"]
        assert all(b == ("assistant" if a == "user" else "user") for a, b in zip(spoken, spoken[1:])) and spoken[0] != "assistant"
        text = "".join(r.rendered for r in got[c])
        assert text.count(R.END) == len(spoken) and text.endswith(R.END) and text.startswith(f"<|{spoken[0]}|>")


def test_odd_rows(spark):
    rows = [(1, None, "user", None), (1, 0, "assistant", "a"), (1, 0, "assistant", "a"), (None, 3, None, "x")]
    got = R.repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.role, r.action) for r in got] == [(None, "user", "relabel"), (1, "user", "keep"), (1, "assistant", "keep"), (1, "assistant", "merge")]
    assert "".join(r.rendered for r in got[1:]) == "<|user|>\n<|end|>\n<|assistant|>\na\na<|end|>\n"
    assert R.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
