"""Documents in blocks, and the exchange of string identifiers between blocks.

Finding strings that repeat anywhere in a corpus needs every position compared
with every other one. Here each document's text is shuffled once, packed into
blocks of a few megabytes that follow the order of the ids. Blocks then send
only identifiers (hashes) of their strings to buckets, each at most once per
block, and buckets answer with those that other blocks hold too. So a string
that fills a third of the corpus still costs one identifier per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_QUANTILES = 1000
KEYS = "bucket int, block int, kind int, keys binary, more binary"


class Ranges:
    """Maps ids to block numbers that rise with the id; null ids come last."""

    def __init__(self, cuts: list[int], parts: int):
        self.cuts = np.unique(np.asarray(cuts, np.int64))
        self.parts = parts
        self.blocks = (len(self.cuts) + 1) * parts + 1

    def of(self, ids: pa.Array) -> np.ndarray:
        known = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        cell = np.searchsorted(self.cuts, known, "right")
        out = cell * self.parts
        if self.parts > 1 and len(self.cuts) > 1:
            low = self.cuts[np.clip(cell - 1, 0, None)].astype(float)
            high = self.cuts[np.clip(cell, None, len(self.cuts) - 1)].astype(float)
            inner = (cell > 0) & (cell < len(self.cuts))
            share = np.where(inner, (known - low) / np.maximum(high - low, 1), 0)
            out = out + np.minimum((share * self.parts).astype(int), self.parts - 1)
        return np.where(ids.is_null().to_numpy(zero_copy_only=False), self.blocks - 1, out)


def pack(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> tuple[DataFrame, int]:
    """Deal whole rows into blocks of about ``block_bytes`` of text by ranges of the id.

    Returns rows (block, rows), the second being Arrow data of whole input rows, and the number of
    buckets for keys: one for several blocks, so that each block sends a few large parcels. Quantiles of the ids set the ranges; their error only makes blocks a little uneven.
    """
    grid = [i / _QUANTILES for i in range(1, _QUANTILES)]
    total, cuts = docs.agg(
        F.sum(F.octet_length(text_col)), F.percentile_approx(F.col(id_col).cast("long"), F.lit(grid), F.lit(20_000))
    ).first()
    wanted = max(1, -(-(total or 0) // block_bytes))
    step = max(1, len(cuts or []) // wanted)
    ranges = Ranges((cuts or [])[step - 1 :: step], -(-wanted // _QUANTILES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            if not batch.num_rows:
                continue
            block = ranges.of(batch.column(batch.schema.names.index(id_col)).cast(pa.int64()))
            order = np.argsort(block, kind="stable")
            found, starts = np.unique(block[order], return_index=True)
            table = batch.take(pa.array(order))
            blobs = []
            for a, b in zip(starts, [*starts[1:], len(order)], strict=True):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                    writer.write_batch(table.slice(int(a), int(b - a)))
                blobs.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(blobs, pa.binary())], ["block", "rows"])

    return docs.mapInArrow(deal, "block int, rows binary").repartition("block"), max(min(ranges.blocks, 32), -(-ranges.blocks // 8))


class Block:
    """The rows of one block in the order of their ids, with all texts as one run of bytes."""

    def __init__(self, packed: pa.Table, id_col: str, text_col: str):
        parts = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in packed.column("rows")]
        rows = pa.concat_tables(parts).combine_chunks()
        ids = rows.column(id_col).cast(pa.int64())
        order = np.lexsort((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy()))
        self.rows = rows.take(pa.array(order)).combine_chunks()
        ids = self.rows.column(id_col).cast(pa.int64())
        known = ids.fill_null(-1).to_numpy()
        new = np.ones(len(known), bool)
        new[1:] = (known[1:] != known[:-1]) | (ids.is_null().to_numpy()[1:] != ids.is_null().to_numpy()[:-1])
        #: rank of each row's id; repeated ids share one
        self.rank = np.cumsum(new)
        texts = self.rows.column(text_col).fill_null("").cast(pa.large_binary()).combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        #: start of each text, then the end of the last
        self.bounds = offsets - offsets[0]


def key_rows(block: int, buckets: np.ndarray, keys: np.ndarray, n: int, kind: int = 0, more: np.ndarray | None = None) -> list[tuple]:
    """One row for each bucket that gets any of the keys."""
    order = np.argsort(buckets, kind="stable")
    edges = np.searchsorted(buckets[order], np.arange(n + 1))
    keys, more = keys[order], more[order] if more is not None else None
    return [
        (b, block, kind, keys[edges[b] : edges[b + 1]].tobytes(), more[edges[b] : edges[b + 1]].tobytes() if more is not None else None)
        for b in np.flatnonzero(edges[1:] > edges[:-1]).tolist()
    ]


def as_table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "block", "kind", "keys", "more"])


def keys_of(table: pa.Table, kind: int, dtype=np.uint64, column: str = "keys") -> tuple[np.ndarray, np.ndarray]:
    """All keys of a kind, and the block that sent (or gets) each."""
    chosen = table.filter(pc.equal(table.column("kind"), kind))
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in chosen.column(column)]
    if not parts:
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    return np.concatenate(parts), np.repeat(chosen.column("block").to_numpy(), [len(p) for p in parts])


def answers_for(blocks: np.ndarray, keys: np.ndarray, kind: int, bucket: int) -> list[tuple]:
    """Rows that take keys back to their blocks."""
    if not len(keys):
        return []
    order = np.argsort(blocks, kind="stable")
    found, starts = np.unique(blocks[order], return_index=True)
    keys = keys[order]
    return [
        (bucket, int(b), kind, keys[i:j].tobytes(), None)
        for b, i, j in zip(found, starts, [*starts[1:], len(order)], strict=True)
    ]


def member(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which values are among the chosen ones."""
    if not len(chosen):
        return np.zeros(len(values), bool)
    chosen = np.sort(chosen)
    return chosen[np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)] == values


def in_buckets(sent: DataFrame, answer: Callable[[int, pa.Table], list[tuple]]) -> DataFrame:
    """Let each bucket answer the keys it was sent."""
    return sent.groupBy("bucket").applyInArrow(lambda key, table: as_table(answer(key[0].as_py(), table)), KEYS)


def in_blocks(blocks: DataFrame, answers: DataFrame, step: Callable[[int, pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Hand each block its rows and the answers to its keys."""
    joined = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    return joined.applyInArrow(lambda key, rows, back: step(key[0].as_py(), rows, back), schema)


def from_blocks(blocks: DataFrame, step: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
    return blocks.groupBy("block").applyInArrow(lambda key, rows: step(key[0].as_py(), rows), KEYS)
