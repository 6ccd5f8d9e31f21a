"""Document fingerprints that follow edit distance.

A walk over the text writes the character it stands on at every step, and
chance, shared by all texts, decides by step and character whether it moves on.
After an insertion or deletion two walks soon fall into step again, so texts a
few edits apart differ in few places of what was written. A fingerprint samples
such places. Bands of it find candidates, and the whole fingerprint verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: sampled places, one byte each
SAMPLES = 128
#: steps after which the decisions to move on come again; a prime, so that they don't fall in with a text's own period
STEPS = 2039
#: characters walked over at a time, which bounds the memory for a long text
_PIECE = 1 << 18
#: texts whose places are drawn together
_GROUP = 256


def _states() -> list[list]:
    """A state for each step: for each character the state in which the walk has left it, and last the step."""
    moves = np.random.default_rng(71).integers(0, 2, (STEPS, 256), dtype=np.uint8)
    states: list[list] = [[None] * 256 + [step] for step in range(STEPS)]
    after = np.zeros(256, np.int64)
    for step in range(2 * STEPS - 1, -1, -1):  # twice around, as the last steps look ahead to the first
        after = np.where(moves[step % STEPS] == 1, (step + 1) % STEPS, after)
        if step < STEPS:
            states[step][:256] = [states[i] for i in after.tolist()]
    return states


_STATES = _states()


def _places(lengths: np.ndarray) -> np.ndarray:
    """Sampled places in [0, length) for each length; a slightly different length moves few of them.

    Each place comes from jumps of random size: the last landing point below the length counts.
    """
    state = np.broadcast_to(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), (len(lengths), SAMPLES)).copy()
    at, ahead = np.zeros(state.shape), np.zeros(state.shape)
    while (going := ahead < lengths[:, None]).any():
        at = np.where(going, ahead, at)
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        ahead = np.where(going, np.floor((at + 1) * (2.0**31 / ((state >> np.uint64(33)).astype(float) + 1))), ahead)
    return at.astype(np.int64)


def _written(codes: bytes, places: np.ndarray) -> np.ndarray:
    """What one walk from start to end of a text writes at the given steps; zero beyond the end."""
    out = np.zeros(len(places), np.uint8)
    step = 0
    for start in range(0, len(codes), _PIECE):
        piece = codes[start : start + _PIECE]
        passed = map(itemgetter(256), accumulate(piece, getitem, initial=_STATES[step % STEPS]))
        left = step + np.cumsum(np.diff(np.fromiter(passed, np.int64, len(piece) + 1)) % STEPS)
        here = (places >= step) & (places < left[-1])
        out[here] = np.frombuffer(piece, np.uint8)[np.searchsorted(left, places[here], "right")]
        step = int(left[-1])
    return out


def fingerprints(texts: list[str | None]) -> list[str]:
    """Fingerprints as hex digits, two for each sample; all zeros for a null or empty text."""
    out = []
    for start in range(0, len(texts), _GROUP):
        group = [text or "" for text in texts[start : start + _GROUP]]
        for text, places in zip(group, _places(np.array([2 * len(text) for text in group])), strict=True):
            points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            codes = ((points ^ (points >> 8) * 37) & 255).astype(np.uint8).tobytes()
            out.append(_written(codes, places).tobytes().hex())
    return out


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; equal texts have equal ones."""

    @F.pandas_udf("string")
    def made(texts):
        import pandas as pd

        return pd.Series(fingerprints(texts.tolist()))

    return made(F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree, from 0 to 1."""

    @F.pandas_udf("double")
    def share(left, right):
        import pandas as pd

        both = [np.frombuffer("".join(x).encode(), "S2").reshape(-1, SAMPLES) for x in (left, right)]
        return pd.Series((both[0] == both[1]).mean(axis=1))

    return share(a, b)


def _trees(prints: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
    """Links of at least this likeness that connect all fingerprints so linked."""
    front, rest = [0], np.arange(1, len(prints))
    while len(rest):
        if not front:
            front, rest = [int(rest[0])], rest[1:]
        at = front.pop()
        share = (prints[rest] == prints[at]).mean(axis=1)
        near = share >= least
        yield from ((at, i, x) for i, x in zip(rest[near].tolist(), share[near].tolist(), strict=True))
        front += rest[near].tolist()
        rest = rest[~near]


def edit_links(
    prints: DataFrame, id_col: str = "doc_id", print_col: str = "fingerprint", bands: int = 16, least: float = 0.8, cell: int = 4096
) -> DataFrame:
    """Links (a, b, likeness), a < b, that connect all documents that share a band and are at least so alike.

    Bands are the samples taken in steps of ``bands``. All distinct fingerprints of a band are compared;
    those with more than ``cell`` are split into parts, and every two parts meet in a cell of their own, so
    that no pair is lost and no task gets an unbounded group. Documents with the same fingerprint link to
    the first of them, so a large group of copies gives one link for each copy.
    """
    chars = [[2 * i + 1 for i in range(band, SAMPLES, bands)] for band in range(bands)]
    values = [F.concat(*[F.substring("print", c, 2) for c in places]) for places in chars]
    rows = prints.groupBy(F.col(print_col).alias("print")).agg(F.min(id_col).alias("id")).where("id is not null")
    banded = rows.select("id", "print", F.posexplode(F.array(*values)).alias("band", "value"))
    shared = banded.groupBy("band", "value").count().where("count > 1").select("band", "value", F.ceil(F.col("count") / cell).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(j, part) * F.col("parts") + F.greatest(j, part))
    dealt = banded.join(shared, ["band", "value"]).select("id", "print", "band", "value", F.explode(cells).alias("cell"))

    def link(group):
        import pandas as pd

        codes = np.frombuffer(bytes.fromhex("".join(group["print"])), np.uint8).reshape(-1, SAMPLES)
        found = list(_trees(codes, least))
        ends = [group["id"].take([x[side] for x in found]).reset_index(drop=True) for side in (0, 1)]
        return pd.DataFrame({"a": ends[0], "b": ends[1], "likeness": pd.Series([x[2] for x in found], dtype=float)})

    kind = prints.schema[id_col].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind), T.StructField("likeness", T.DoubleType())])
    links = dealt.groupBy("band", "value", "cell").applyInPandas(link, schema)
    near = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness").distinct()
    same = prints.select(F.col(id_col).alias("other"), F.col(print_col).alias("print")).join(rows, "print").where("other != id")
    return near.union(same.select("id", "other", F.lit(1.0)))
