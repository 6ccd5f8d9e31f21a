"""Conversations as prefix trees for training.

Conversations that begin with the same turns share them: a tree holds each
shared turn once, depth first. Tokens are characters here. Every turn says at
which position it continues its conversation and which intervals of the tree,
its ancestors and itself, its tokens may attend to, so that a conversation
reads as if it stood alone.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, STOP = "### ", "</turn>\n"
TREE = (
    "tokens string, turns array<struct<start:bigint,end:bigint,position:bigint,loss_start:bigint,loss_end:bigint,"
    "attends:array<struct<start:bigint,end:bigint>>>>, conversations array<struct<conv_id:bigint,last_turn:int>>"
)


def escape(text: str) -> str:
    """Text in which no mark of the template occurs; ``unescape`` gives it back."""
    return re.sub("#(?=##)", r"\\h", text.replace("\\", "\\\\")).replace("</turn>", "\\l/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"h": "#", "l": "<", "n": "\n"}.get(m[1], m[1]), text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and ends."""
    head = START + escape(role).replace("\n", "\\n") + "\n"
    body = escape(text)
    return head + body + STOP, len(head), len(head) + len(body)


class _Tree:
    def __init__(self) -> None:
        self.parts: list[str] = []
        self.turns: list[dict] = []
        self.ends: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []
        self.size = 0

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            formatted, a, b = format_turn(role, text)
            above = self.turns[self.path[-1][1]] if self.path else None
            start, end = self.size, self.size + len(formatted)
            learnt = role == "assistant"
            attends = list(above["attends"]) if above else []
            # a turn right behind its parent lengthens the interval, so only branches add one
            first = attends.pop()["start"] if attends and attends[-1]["end"] == start else start
            self.turns.append({
                "start": start,
                "end": end,
                "position": above["position"] + above["end"] - above["start"] if above else 0,
                "loss_start": start + a if learnt else start,
                "loss_end": start + b if learnt else start,
                "attends": [*attends, {"start": first, "end": end}],
            })
            self.path.append(((role, text), len(self.turns) - 1))
            self.parts.append(formatted)
            self.size = end
        self.ends.append({"conv_id": conv_id, "last_turn": self.path[-1][1] if self.path else -1})

    def row(self) -> dict:
        return {"tokens": "".join(self.parts), "turns": self.turns, "conversations": self.ends}


def conversation_trees(rows: DataFrame, tree_chars: int = 1 << 16) -> DataFrame:
    """Merge conversations (conv_id, turn, role, text) into trees of about ``tree_chars`` characters.

    Turns follow their number, ties role and text. Null roles and texts count as empty. The text of
    assistant turns, without marks, is under the loss mask (loss_start, loss_end). Conversations are
    sorted by their turns, so those with a common beginning meet; a beginning shared by more
    conversations than fit in one tree occurs once in each of their trees.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = whole.withColumn("path", path).repartitionByRange("path", F.xxhash64("conv_id")).sortWithinPartitions("path", F.xxhash64("conv_id"))
    kinds = ordered.sparkSession.createDataFrame([], TREE).schema

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(kinds)
        tree = _Tree()
        for batch in batches:
            for row in batch.to_pylist():
                if tree.size >= tree_chars or len(tree.ends) >= tree_chars:
                    yield pa.RecordBatch.from_pylist([tree.row()], schema)
                    tree = _Tree()
                tree.add(row["conv_id"], [(t["role"], t["text"]) for t in row["turns"]])
        if tree.ends:
            yield pa.RecordBatch.from_pylist([tree.row()], schema)

    return ordered.select("conv_id", "turns").mapInArrow(merge, TREE)


def read_trees(trees: DataFrame) -> DataFrame:
    """Read conversations back: (conv_id, turns, learnt, formatted_chars), ``learnt`` being the text under the loss mask."""
    schema = "conv_id bigint, turns array<struct<role:string,text:string>>, learnt string, formatted_chars bigint"

    def read(batches):
        import pandas as pd

        for frame in batches:
            out = []
            for tokens, turns, ends in zip(frame["tokens"], frame["turns"], frame["conversations"], strict=True):
                starts = [t["start"] for t in turns]
                for end in ends:
                    spans = turns[end["last_turn"]]["attends"] if end["last_turn"] >= 0 else []
                    said, learnt = [], []
                    places = (range(bisect_left(starts, s["start"]), bisect_left(starts, s["end"])) for s in spans)
                    for t in map(turns.__getitem__, chain.from_iterable(places)):
                        role, _, text = tokens[t["start"] + len(START) : t["end"] - len(STOP)].partition("\n")
                        said.append({"role": unescape(role), "text": unescape(text)})
                        learnt.append(unescape(tokens[t["loss_start"] : t["loss_end"]]))
                    out.append((end["conv_id"], said, "".join(learnt), sum(s["end"] - s["start"] for s in spans)))
            yield pd.DataFrame(out, columns=["conv_id", "turns", "learnt", "formatted_chars"])

    return trees.mapInPandas(read, schema)
