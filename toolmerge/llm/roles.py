"""Repair of the turn order in conversations at the lowest cost, and their rendering.

A legal conversation is an optional system turn, then user and assistant turns
in alternation.  Dynamic programming over that automaton chooses for each turn
whether to keep it, relabel it, merge it into the turn before or insert an
empty turn ahead of it.

The cost of a step depends only on the states before and after it and on the
turn's role, so a run of turns acts as a small matrix of lowest costs, and such
matrices combine.  Long conversations are therefore cut into parts anywhere:
each part sends its matrix, which settles the states at the cuts, and then
repairs its own turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolmerge.session import stored

ROLES = ("user", "assistant", "system")
END = "<|end|>\n"
#: States: nothing said yet, or the role that spoke last.
_START, _USER, _ASSISTANT, _SYSTEM = range(4)
_NEVER = 10**9
_PART_CHARS = 16 << 20


@dataclass(frozen=True)
class Costs:
    """Price of each repair.  Naming a turn that has no known role costs ``label``."""

    merge: int = 2
    relabel: int = 3
    insert: int = 4
    label: int = 1


def _steps(costs: Costs) -> dict[str | None, dict[tuple[int, int], tuple[int, str, tuple[str, ...]]]]:
    """For each given role: (state before, state after) -> (cost, action, roles inserted before)."""
    follow = {_START: (_SYSTEM, _USER), _SYSTEM: (_USER,), _USER: (_ASSISTANT,), _ASSISTANT: (_USER,)}
    out: dict = {}
    for role in (*ROLES, None):
        moves: dict = {}

        def offer(key, move):
            if key not in moves or move[0] < moves[key][0]:
                moves[key] = move

        for before in range(4):
            for after in (_USER, _ASSISTANT, _SYSTEM):
                name = ROLES[after - 1]
                price, action = (0, "keep") if role == name else (costs.label if role is None else costs.relabel, "relabel")
                if after == before:
                    offer((before, after), (price + costs.merge, "merge", ()))
                path, at = [], before
                while after not in follow[at] and len(path) < 3:  # the shortest way to a state that allows the role
                    at = follow[at][-1]
                    path.append(ROLES[at - 1])
                if after in follow[at]:
                    offer((before, after), (price + costs.insert * len(path), action, tuple(path)))
        out[role] = moves
    return out


def _advance(cost: np.ndarray, moves: dict) -> np.ndarray:
    """Lowest costs after one more turn, from those before it, row by row."""
    out = np.full_like(cost, _NEVER)
    for (before, after), (price, _, _) in moves.items():
        out[:, after] = np.minimum(out[:, after], cost[:, before] + price)
    return np.minimum(out, _NEVER)


def choose_states(roles: list[str | None], costs: Costs, enter: int = _START, leave: int | None = None) -> list[int]:
    """The cheapest states after each turn; among equals the lowest state, from the last turn back."""
    steps = _steps(costs)
    rows = [np.where(np.arange(4) == enter, 0, _NEVER)[None, :]]
    for role in roles:
        rows.append(_advance(rows[-1], steps[role]))
    state = int(np.argmin(rows[-1][0])) if leave is None else leave
    out = []
    for role, before in zip(reversed(roles), reversed(rows[:-1])):
        out.append(state)
        options = [(before[0, b] + price, b) for (b, after), (price, _, _) in steps[role].items() if after == state]
        state = min(options)[1]
    return out[::-1]


def _known(role: str | None) -> str | None:
    role = (role or "").strip().lower()
    return role if role in ROLES else None


def _runs(keys: list) -> Iterator[tuple[int, int]]:
    start = 0
    for k in range(1, len(keys) + 1):
        if k == len(keys) or keys[k] != keys[start]:
            yield start, k
            start = k


def _cut_states(parts: list[dict]) -> dict[int, tuple[int, int, bool]]:
    """For each part of one conversation: the states before and after it, and whether more follows."""
    forward = [np.where(np.arange(4) == _START, 0, _NEVER)]
    for part in parts:
        matrix = np.array(part["costs"]).reshape(4, 4)
        forward.append(np.minimum((forward[-1][:, None] + matrix).min(axis=0), _NEVER))
    state, out = int(np.argmin(forward[-1])), {}
    for k in range(len(parts) - 1, -1, -1):
        matrix = np.array(parts[k]["costs"]).reshape(4, 4)
        before = int(np.argmin(forward[k] + matrix[:, state]))
        out[parts[k]["part"]] = (before, state, k < len(parts) - 1)
        state = before
    return out


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """``conv_id, place, turn, given_role, role, action, text, rendered``.

    One row per row of ``turns``, plus one for each inserted empty turn (its
    ``turn`` and ``given_role`` are NULL).  ``place`` orders a conversation's
    rows.  ``action`` is ``keep``, ``relabel``, ``merge`` or ``insert``; a merged
    turn that also changes its role counts as ``merge``.  The ``rendered``
    pieces, concatenated in order, are the conversation in chat markup.

    Turns are taken by number, NULL first; turns with one number by role, then
    text.  Repeated rows are turns of their own.  A NULL text is an empty one,
    and roles other than the three known ones have to be named.
    """
    given = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    chars = given.agg(F.sum(F.length("text") + 50)).first()[0] or 0
    count = 1 + chars // _PART_CHARS
    order = ["conv_id", "turn", "role", "text"]
    cut = stored(given.repartitionByRange(count, *order).withColumn("part", F.spark_partition_id()), "conversation-parts")

    steps = _steps(costs)

    def measure(table: pa.Table) -> pa.Table:
        """Costs of the first and the last conversation of a part; only those can go on elsewhere."""
        table = _sorted(table)
        ids, roles, rows = table["conv_id"].to_pylist(), table["role"].to_pylist(), []
        runs = list(_runs(ids))
        for start, stop in {runs[0], runs[-1]}:
            cost = np.where(np.eye(4, dtype=bool), 0, _NEVER)
            for role in roles[start:stop]:
                cost = _advance(cost, steps[_known(role)])
            rows.append({"conv_id": ids[start], "part": table["part"][0].as_py(), "costs": cost.ravel().tolist()})
        return pa.Table.from_pylist(rows, pa.schema([table.schema.field("conv_id"), ("part", pa.int32()), ("costs", pa.list_(pa.int64()))]))

    key, number = (turns.schema[n].dataType.simpleString() for n in ("conv_id", "turn"))
    found = cut.select("part", "conv_id", "turn", "role", "text").groupBy("part").applyInArrow(measure, f"conv_id {key}, part int, costs array<bigint>")

    def join_parts(table: pa.Table) -> pa.Table:
        """The states at both ends of each part of one conversation; a row holds 16 numbers, however long the part."""
        parts = sorted(table.to_pylist(), key=lambda r: r["part"])
        rows = [{"conv_id": parts[0]["conv_id"], "part": p, "enter": enter, "leave": leave, "more": more} for p, (enter, leave, more) in _cut_states(parts).items()]
        return pa.Table.from_pylist(rows, pa.schema([table.schema.field("conv_id"), *((n, pa.int32()) for n in ("part", "enter", "leave")), ("more", pa.bool_())]))

    cuts = found.groupBy("conv_id").applyInArrow(join_parts, f"conv_id {key}, part int, enter int, leave int, more boolean")

    def repair(table: pa.Table, ends: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.Table.from_pylist([], schema(table))
        table, at_ends = _sorted(table), {r["conv_id"]: r for r in ends.to_pylist()}
        part, ids, rows = table["part"][0].as_py(), table["conv_id"].to_pylist(), []
        for start, stop in _runs(ids):
            end = at_ends.get(ids[start], {"enter": _START, "leave": None, "more": False})
            enter, leave, more = end["enter"], end["leave"], end["more"]
            turns_here = table.slice(start, stop - start).to_pylist()
            states = choose_states([_known(t["role"]) for t in turns_here], costs, enter, leave)
            rows += _repaired(turns_here, states, enter, more, steps)
        for k, row in enumerate(rows):
            row["place"] = (part << 40) + k
        return pa.Table.from_pylist(rows, schema(table))

    def schema(table: pa.Table) -> pa.Schema:
        texts = [(n, pa.string()) for n in ("given_role", "role", "action", "text", "rendered")]
        return pa.schema([table.schema.field("conv_id"), ("place", pa.int64()), table.schema.field("turn"), *texts])

    return cut.groupBy("part").cogroup(cuts.groupBy("part")).applyInArrow(
        repair, f"conv_id {key}, place bigint, turn {number}, given_role string, role string, action string, text string, rendered string"
    )


def _sorted(table: pa.Table) -> pa.Table:
    keys = [(name, "ascending") for name in ("conv_id", "turn", "role", "text")]
    return table.take(pc.sort_indices(table, keys, null_placement="at_start"))


def _repaired(turns: list[dict], states: list[int], enter: int, more: bool, steps: dict) -> list[dict]:
    """The turns of one conversation, or a part of it, with what is inserted between them.

    A turn's end mark is rendered by whatever follows it, since a merge may.
    """
    rows = []
    before = enter

    def add(turn: dict, role: str, action: str) -> None:
        close = END if before != _START or rows else ""
        head = "\n" if action == "merge" else close + f"<|{role}|>\n"
        rows.append({"conv_id": turn["conv_id"], "turn": turn["turn"], "given_role": turn["role"], "role": role, "action": action,
                     "text": turn["text"], "rendered": head + turn["text"]})

    for turn, state in zip(turns, states):
        _, action, inserted = steps[_known(turn["role"])][before, state]
        for role in inserted:
            add({"conv_id": turn["conv_id"], "turn": None, "role": None, "text": ""}, role, "insert")
        add(turn, ROLES[state - 1], action)
        before = state
    if not more:
        rows[-1]["rendered"] += END
    return rows
