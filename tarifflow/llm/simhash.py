"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles. Fingerprints within ``distance`` bits are found without missing
one: every bit position gets a vector of ``distance + 1`` bits, and every
non-zero vector makes a mask of the positions whose vectors have odd overlap
with it. Any ``distance`` positions lie outside some mask, so two fingerprints
that differ only there agree under that mask and meet in its table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifflow.llm.components import connected_components, stored

#: fingerprints compared at once in one cell of a crowded bucket
CELL = 4096
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 without words."""
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(found) - words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    votes, step = np.zeros(64, np.int64), 1 << 15
    for at in range(0, n, step):
        part = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at : at + step], ends[at : at + step], strict=True)], "<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def masks(distance: int) -> list[int]:
    """Signed 64-bit masks such that any ``distance`` positions lie outside at least one."""
    vectors = 2 ** (distance + 1) - 1
    of_bit = [1 + i % vectors for i in range(64)]
    made = [sum(1 << i for i, v in enumerate(of_bit) if (v & mask).bit_count() % 2) for mask in range(1, vectors + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in made]


def _trees(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links within the distance that connect all fingerprints so linked."""
    rest = prints
    while len(rest) > 1:
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            parent = np.full(len(rest), -1)
            for i in range(0, len(front), 256):
                near = np.bitwise_count(front[i : i + 256, None] ^ rest[None, :]) <= distance
                hit = (parent < 0) & near.any(axis=0)
                parent[hit] = i + near[:, hit].argmax(axis=0)
            new = parent >= 0
            yield from zip(front[parent[new]].tolist(), rest[new].tolist(), strict=True)
            front, rest = rest[new], rest[~new]


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``print``) that join all within ``distance`` bits.

    Buckets with more than ``CELL`` fingerprints are split into parts, and every two parts meet in a
    cell of their own, so that no pair is lost and no task gets an unbounded group.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks(distance))])
    rows = prints.select("print", F.explode(tables).alias("x")).select("print", "x.t", "x.key")
    crowded = (
        rows.groupBy("t", "key").count().where(F.col("count") > CELL).select("t", "key", F.ceil(F.col("count") / CELL).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(j, part) * F.col("parts") + F.greatest(j, part))
    )
    dealt = rows.join(crowded, ["t", "key"], "left").select("print", "t", "key", F.explode(cells).alias("cell"))
    dealt = dealt.select("print", F.xxhash64("t", "key", "cell").alias("bucket"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the last bucket may go on in the next batch

        def links(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            sizes = np.diff(np.append(edges, len(bucket)))
            pairs = [p for a, n in zip(edges[sizes > 1], sizes[sizes > 1], strict=True) for p in _trees(prints[a : a + n], distance)]
            flat = np.array(pairs, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["a", "b"])

        for batch in batches:
            rows = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            rows = np.concatenate([*held, rows], axis=1)
            last = np.searchsorted(rows[1], rows[1, -1]) if rows.shape[1] else 0
            held = [rows[:, last:]]
            yield links(rows[1, :last], rows[0, :last])
        if held:
            yield links(held[0][1], held[0][0])

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """Return (id, fingerprint, component_id) for every row: groups of documents linked by near fingerprints.

    Documents link when their fingerprints differ in at most ``distance`` bits; a component holds all
    that links reach, and its id is the smallest document id in it. Fingerprints are 16 hex digits.
    A null or empty text has fingerprint zero and links like any other. Rows with the same id each
    get a row of the result; a component whose ids are all null has a null id.
    """

    @F.pandas_udf("long")
    def simhash(texts):
        return texts.map(lambda t: fingerprint(t, words))

    known = stored(docs.select(F.col(id_col).alias("id"), simhash(text_col).alias("print")), "fingerprints")
    groups = known.groupBy("print").agg(F.min("id").alias("least"))
    roots = connected_components(near_links(groups.select("print"), distance))
    linked = groups.join(roots, F.col("print") == F.col("node"))
    least = linked.groupBy("root").agg(F.min("least").alias("first"))
    named = linked.join(least, "root").select(F.col("print").alias("linked_print"), "first")
    joined = known.join(groups, "print").join(named, F.col("print") == F.col("linked_print"), "left")
    return joined.select(
        F.col("id").alias(id_col), _hex(F.col("print")).alias("fingerprint"), F.coalesce("first", "least").alias("component_id")
    )


def _hex(print_: Column) -> Column:
    return F.lower(F.lpad(F.hex(print_), 16, "0"))
