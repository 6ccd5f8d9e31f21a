"""Removal of byte strings that an earlier document holds too, by bucket-pointer refinement.

Suffixes start in buckets by a short string (q-gram). Only suffixes in buckets
with several members go on. A longer string's bucket identifier is made from
the identifiers of shorter ones at later offsets, so each level reuses what the
last one found. Refinement takes three levels: q-grams, runs of neighbouring
windows with the same q-gram (one identifier for all of them), and single
windows, where runs only partly agree. Blocks of texts follow the order of the
ids, so the number of a block tells which occurrence is the earlier one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tarifflow.llm import text_blocks as tb
from tarifflow.llm.repeats import Windows, shared_grams
from tarifflow.llm.rolling import mix

GRAM_BYTES = 20
_EARLIER, _MIXED = 1, 2


def _run_identifiers(w: Windows, runs: np.ndarray) -> np.ndarray:
    """From the identifiers of a run's first and last window, which cover it together."""
    ids, first = w.identifiers(), w.starts[runs]
    last = first + w.sizes[runs] - 1
    return mix(ids[first] * np.uint64(0xD6E8FEB86659FD93) + mix(ids[last] + w.sizes[runs].astype(np.uint64)))


def _refine_runs(bucket: int, sent: pa.Table) -> list[tuple]:
    """Tell blocks which runs an earlier block holds whole, and which need a look at single windows."""
    runs, blocks = tb.keys_of(sent, 0)
    grams, _ = tb.keys_of(sent, 0, np.uint32, "more")
    order = np.lexsort((blocks, runs, grams))
    grams, runs, blocks = grams[order], runs[order], blocks[order]
    new_gram = np.append(True, grams[1:] != grams[:-1])
    first = new_gram | np.append(True, runs[1:] != runs[:-1])
    of_gram = np.cumsum(new_gram) - 1
    mixed = first & (np.bincount(of_gram, first)[of_gram] > 1)
    return [*tb.answers_for(blocks[~first], runs[~first], _EARLIER, bucket), *tb.answers_for(blocks[mixed], runs[mixed], _MIXED, bucket)]


def _refine_windows(bucket: int, sent: pa.Table) -> list[tuple]:
    """Tell blocks which windows an earlier block holds, and hand on what they knew of runs."""
    windows, blocks = tb.keys_of(sent, 0)
    order = np.lexsort((blocks, windows))
    windows, blocks = windows[order], blocks[order]
    later = np.append(False, windows[1:] == windows[:-1]) if len(windows) else np.zeros(0, bool)
    known, owners = tb.keys_of(sent, _EARLIER)
    return [*tb.answers_for(blocks[later], windows[later], 0, bucket), *tb.answers_for(owners, known, _EARLIER, bucket)]


def remove_earlier_bytes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 50,
    block_bytes: int = 1 << 20,
    kept_col: str = "kept",
    spans_col: str = "removed_spans",
) -> DataFrame:
    """Remove bytes covered by a ``length``-byte string that also starts in a document with a smaller id.

    Texts count as UTF-8 and windows are judged on the input. Returns all columns of ``docs`` with the
    kept bytes (binary, as a cut may fall inside a character) and the removed spans as [start, end)
    offsets. A null text counts as empty. Rows with the same id don't remove anything from each other; a
    null id is larger than any other. ``length`` must be at least 20.
    """
    if {kept_col, spans_col} & set(docs.columns):
        raise ValueError(f"choose other names than {kept_col}, {spans_col}: the input has them")
    if length < GRAM_BYTES:
        raise ValueError(f"length must be at least {GRAM_BYTES}")
    blocks, n = tb.pack(docs, id_col, text_col, block_bytes)

    def windows(rows: pa.Table) -> tuple[tb.Block, Windows]:
        from tarifflow.llm.rolling import BYTE_CODES

        block = tb.Block(rows, id_col, text_col)
        return block, Windows(BYTE_CODES[block.data], block.bounds, length, GRAM_BYTES, n)

    def grams(block: int, rows: pa.Table) -> pa.Table:
        return tb.as_table(windows(rows)[1].gram_rows(block))

    def runs(block: int, rows: pa.Table, back: pa.Table) -> pa.Table:
        shared, _ = tb.keys_of(back, 0)
        if not len(shared):
            return tb.as_table([])
        _, w = windows(rows)
        live = np.flatnonzero(tb.member(w.grams, shared))
        ids, one = np.unique(_run_identifiers(w, live), return_index=True)
        live = live[one]
        return tb.as_table(tb.key_rows(block, w.bucket[live], ids, n, more=w.low[live]))

    def single(block: int, rows: pa.Table, back: pa.Table) -> pa.Table:
        earlier, _ = tb.keys_of(back, _EARLIER)
        mixed, _ = tb.keys_of(back, _MIXED)
        out = tb.key_rows(block, np.full(len(earlier), block % n), earlier, n, _EARLIER)
        if len(mixed):
            _, w = windows(rows)
            out += w.window_rows(block, tb.member(_run_identifiers(w, np.arange(len(w.starts))), mixed))
        return tb.as_table(out)

    def cut(_: int, rows: pa.Table, back: pa.Table) -> pa.Table:
        block, w = windows(rows)
        ids = w.identifiers()
        whole_runs = tb.member(_run_identifiers(w, np.arange(len(w.starts))), tb.keys_of(back, _EARLIER)[0])
        # within the block: windows that a row with a smaller id holds
        here = w.inside(w.twice_here() & ~whole_runs)
        rank = np.repeat(block.rank, np.diff(block.bounds))[here]
        order = np.argsort(ids[here], kind="stable")  # positions rise with the id
        sorted_ids, ranks = ids[here][order], rank[order]
        new = np.append(True, sorted_ids[1:] != sorted_ids[:-1])[: len(order)]
        least = ranks[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else ranks
        other = w.inside(~whole_runs)
        found = [w.inside(whole_runs), here[order[ranks > least]], other[tb.member(ids[other], tb.keys_of(back, 0)[0])]]
        gone = w.covered(np.unique(np.concatenate(found)))
        edge = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
        heads = block.bounds[1:-1]
        joined = heads[(heads > 0) & (heads < len(gone))]
        joined = np.unique(joined[gone[joined - 1] & gone[joined]]) if len(joined) else joined
        starts = np.sort(np.concatenate([np.flatnonzero(edge == 1), joined]))
        stops = np.sort(np.concatenate([np.flatnonzero(edge == -1), joined]))
        offsets = np.searchsorted(starts, block.bounds)
        shift = np.repeat(block.bounds[:-1], np.diff(offsets))
        spans = pa.StructArray.from_arrays([pa.array(starts - shift, pa.int64()), pa.array(stops - shift, pa.int64())], ["start", "end"])
        kept = block.data[~gone]
        ends = np.concatenate([[0], np.cumsum(~gone)])[block.bounds]
        column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(kept)])
        return block.rows.append_column(kept_col, column.cast(pa.binary())).append_column(
            spans_col, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
        )

    live = tb.in_buckets(tb.from_blocks(blocks, grams), shared_grams)
    refined = tb.in_buckets(tb.in_blocks(blocks, live, runs, tb.KEYS), _refine_runs)
    found = tb.in_buckets(tb.in_blocks(blocks, refined, single, tb.KEYS), _refine_windows)
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([*docs.schema.fields, T.StructField(kept_col, T.BinaryType()), T.StructField(spans_col, span)])
    return tb.in_blocks(blocks, found, cut, schema)
