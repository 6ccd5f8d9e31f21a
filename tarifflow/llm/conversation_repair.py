"""Repair of conversations whose turns are missing, doubled, cut off or out of order.

Every turn is kept, given another role or deleted, and empty turns are inserted,
so that an optional system turn is followed by user and assistant turns in
alternation. A dynamic programme finds the least cost from every point of every
conversation. Of equally cheap repairs the one whose audit, a letter for each
edit, comes first in order is taken: points are ranked by the next 1, 2, 4, ...
letters of their audits, each round made of two halves of the last, and the
pointers doubled with them list the edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, RENAME = 3, 2, 2
#: extra cost of a turn that stays although its text breaks off
CUT_OFF = 1
#: letters of edits in order; the first one ends an audit
LETTERS = np.array(["", "D", "I", "K", "R"])
#: what was said last: nothing, system, user or assistant
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: what a turn that begins with s, u or a leads to (-1: it can't follow)
FOLLOWS = np.array([[SYSTEM, -1, -1, -1], [USER, USER, -1, USER], [-1, -1, ASSISTANT, -1], [-1] * 4])
#: what a new or renamed turn leads to
NEXT = np.array([USER, USER, ASSISTANT, USER])
FAR = 1 << 40
SPACE = "\x20\t\n\x0b\x0c\r"
#: turns repaired at a time
BATCH = 1 << 16

REPAIRED = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "turns array<struct<role:string,text:string>>"
)


def _faults(roles: list[str], texts: list[str]) -> list[int]:
    """First fault of every turn of a conversation: 0 none, 1 blank, 2 said before, 3 breaks off."""
    seen: set[tuple[str, str]] = set()
    out = []
    for said in zip(roles, texts, strict=True):
        end = said[1].rstrip(SPACE)[-1:]
        out.append(1 if not end else 2 if said in seen else 0 if end in ".!?" else 3)
        seen.add(said)
    return out


def _least_costs(kind: np.ndarray, fault: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Least cost from every point on: one row before each turn and one at each end, one column for what was said last."""
    cost = np.full((len(kind), 4), FAR)
    for back in range(size.max() + 1):
        at = (first + size - back)[size >= back]
        if back:
            after, stays = cost[at + 1], np.where(fault[at] == 3, CUT_OFF, 0)[:, None]
            kept = np.where(FOLLOWS[kind[at]] >= 0, np.take_along_axis(after, FOLLOWS[kind[at]] % 4, axis=1), FAR)
            left = np.minimum(kept, after[:, NEXT] + RENAME) + stays
            best = np.minimum(after + DELETE, np.where(np.isin(fault[at], (1, 2))[:, None], FAR, left))
        else:
            best = np.tile([0, FAR, FAR, 0], (len(at), 1))
        for _ in range(2):  # more than two insertions in a row lead back to where they began
            best = np.minimum(best, best[:, NEXT] + INSERT)
        cost[at] = best
    return cost


def _audits(kind: np.ndarray, fault: np.ndarray, first: np.ndarray, size: np.ndarray, cost: np.ndarray) -> list[str]:
    """The least audit among the cheapest repairs of every conversation."""
    points = np.arange(len(kind))
    ends = np.zeros(len(kind), bool)
    ends[first + size] = True
    after = np.where(ends[:, None], FAR, np.roll(cost, -1, axis=0))
    stays = np.where(fault == 3, CUT_OFF, 0)[:, None]
    may_stay = ~(np.isin(fault, (1, 2)) | ends)[:, None]
    follows = FOLLOWS[kind]
    # letters of the edits that go on at least cost; those that leave a point differ
    cheapest = [
        ends[:, None] & (cost == 0),
        after + DELETE == cost,
        cost[:, NEXT] + INSERT == cost,
        may_stay & (follows >= 0) & (np.take_along_axis(after, follows % 4, axis=1) + stays == cost),
        may_stay & (after[:, NEXT] + RENAME + stays == cost),
    ]
    letter = np.argmax(cheapest, axis=0)
    said = np.choose(letter, [np.arange(4), np.arange(4), NEXT, follows, NEXT])
    step = np.where(np.isin(letter, (1, 3, 4)), 1, 0)
    pointers = [((points[:, None] + step) % len(kind) * 4 + said).ravel()]
    rank = letter = letter.ravel()
    while 1 << len(pointers) - 1 < 2 * size.max() + 3:
        ahead = pointers[-1]
        _, rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)
        pointers.append(ahead[ahead])
    # equal ranks mean equal audits, which are spelled once
    _, chosen, own = np.unique(rank[first * 4], return_index=True, return_inverse=True)
    path = (first[chosen] * 4)[:, None]
    for ahead in reversed(pointers[:-1]):
        path = np.stack([path, ahead[path]], axis=2).reshape(len(path), -1)
    spelled = ["".join(LETTERS[row]) for row in letter[path]]
    return [spelled[n] for n in own]


def _edited(audit: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    """Turns after the edits of an audit."""
    out: list[dict[str, str]] = []
    at = 0
    for letter in audit:
        role = "assistant" if out and out[-1]["role"][:1] == "u" else "user"
        if letter == "K":
            out.append({"role": roles[at], "text": texts[at]})
        elif letter != "D":
            out.append({"role": role, "text": "" if letter == "I" else texts[at]})
        at += letter != "I"
    return out


def _repair(turns: list[list[int | None]], roles: list[list[str]], texts: list[list[str]]) -> list[dict]:
    """Faults, cheapest repair and repaired turns of several conversations."""
    size = np.array([len(r) for r in roles])
    first = np.cumsum(size + 1) - size - 1
    faults = [_faults(*said) for said in zip(roles, texts, strict=True)]
    kind = np.array([x for own in roles for x in [*("sua".find(r[:1]) if r else -1 for r in own), -1]])
    fault = np.array([x for own in faults for x in [*own, 0]])
    cost = _least_costs(kind, fault, first, size)
    out = []
    for at, turn, role, text, own, audit in zip(first, turns, roles, texts, faults, _audits(kind, fault, first, size, cost), strict=True):
        numbered = [t for t in turn if t is not None]
        initials = [r[:1] for r in role]
        out.append({
            "gaps": max(numbered) - min(numbered) + 1 - len(set(numbered)) if numbered else 0,
            "blank": own.count(1),
            "duplicate": own.count(2),
            "truncated": own.count(3),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": int(cost[at, NOTHING]),
            "audit": audit,
            "turns": _edited(audit, role, text),
        })
    return out


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Find the faults of conversations (conv_id, turn, role, text) and repair them at least cost.

    Returns for each conversation: ``gaps``, the missing turn numbers between the first and last;
    ``blank``, ``duplicate`` and ``truncated``, turns by their first fault; ``illegal``, neighbours whose
    roles can't follow each other; ``cost`` and ``audit`` of the repair (D delete, I insert, K keep,
    R give the other role); and the repaired ``turns``. Blank and repeated turns are always deleted.
    Turns go by number, nulls first, ties by role and text. Null roles and texts count as one space.
    A role that begins with none of s, u and a can only be changed. A null conv_id is a conversation of its
    own. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {REPAIRED}"
    kinds = rows.sparkSession.createDataFrame([], schema).schema

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        for batch in batches:
            size = batch.column("turns").value_lengths().to_numpy(zero_copy_only=False)
            # those of like length together, some turns at a time
            order = np.argsort(size, kind="stable")
            part = np.cumsum(size[order]) // BATCH * 64 + np.ceil(np.log2(size[order] + 1)).astype(int)
            for own in np.split(order, np.flatnonzero(np.diff(part)) + 1):
                some = batch.take(pa.array(own))
                turns = some.column("turns").to_pylist()
                said = [[[t[name] for t in own] for own in turns] for name in ("turn", "role", "text")]
                rows_out = [{"conv_id": i} | found for i, found in zip(some.column("conv_id").to_pylist(), _repair(*said), strict=True)]
                yield pa.RecordBatch.from_pylist(rows_out, to_arrow_schema(kinds))

    return whole.mapInArrow(repair, schema)


def said(turns: Column) -> Column:
    """Text of turns as lines of role and text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
