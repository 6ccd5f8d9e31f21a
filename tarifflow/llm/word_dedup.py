"""Removal of word sequences that occur more than once in a corpus.

The suffixes of all texts (word sequences from every word on) are split by
their prefixes into groups that fit in memory. Each group sorts its suffixes;
neighbours that agree over ``window`` words meet in an internal node that deep
in the group's suffix tree, and every suffix below such a node starts a repeat.
Suffixes whose window holds a word sequence found nowhere else can't lie below
such a node and are left out before the split. Prefixes are taken as long as
the window, so that a frequent phrase with many continuations spreads over
groups; each block of texts sends a suffix once, however often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tarifflow.llm import text_blocks as tb
from tarifflow.llm.repeats import Windows, shared_grams
from tarifflow.llm.rolling import word_hashes

GRAM_WORDS = 8


def _words(block: tb.Block, window: int, groups: int) -> tuple[Windows, np.ndarray, np.ndarray, np.ndarray]:
    units, starts, stops = word_hashes(block.data, block.bounds)
    bounds = np.searchsorted(starts, block.bounds)
    return Windows(units, bounds, window, min(GRAM_WORDS, window), groups), starts, stops, bounds


def _deep_nodes(group: int, sent: pa.Table) -> list[tuple]:
    """Suffixes below an internal node of full depth, for the blocks that hold them."""
    suffixes, blocks = tb.keys_of(sent, 0)
    order = np.argsort(suffixes, kind="stable")
    suffixes, blocks = suffixes[order], blocks[order]
    same = suffixes[1:] == suffixes[:-1]
    below = np.zeros(len(suffixes), bool)
    below[1:] |= same
    below[:-1] |= same
    return tb.answers_for(blocks[below], suffixes[below], 0, group)


def remove_repeated_words(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 35,
    block_bytes: int = 2 << 20,
    words_col: str = "n_words",
    removed_col: str = "n_removed",
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts elsewhere.

    Words are runs of characters other than ASCII white space. All occurrences go, in whichever
    document; windows are judged on the input. White space after a removed word goes with it; texts
    without repeats stay as they are. Returns all columns of ``docs`` with the new text, and the
    number of words and of removed words. A null text stays null with no words; repeated rows count
    as occurrences of their own; ids must be integers, and null or repeated ids are allowed.
    """
    if {words_col, removed_col} & set(docs.columns):
        raise ValueError(f"choose other names than {words_col}, {removed_col}: the input has them")
    blocks, n = tb.pack(docs, id_col, text_col, block_bytes)

    def grams(block: int, rows: pa.Table) -> pa.Table:
        return tb.as_table(_words(tb.Block(rows, id_col, text_col), window, n)[0].gram_rows(block))

    def suffixes(block: int, rows: pa.Table, back: pa.Table) -> pa.Table:
        shared, _ = tb.keys_of(back, 0)
        if not len(shared):
            return tb.as_table([])
        words = _words(tb.Block(rows, id_col, text_col), window, n)[0]
        return tb.as_table(words.window_rows(block, tb.member(words.grams, shared)))

    def cut(_: int, rows: pa.Table, back: pa.Table) -> pa.Table:
        block = tb.Block(rows, id_col, text_col)
        words, starts, stops, bounds = _words(block, window, n)
        repeated, _ = tb.keys_of(back, 0)
        # all windows of the block: a phrase that repeats at once has equal ones in a single run
        here = words.inside(np.ones(len(words.starts), bool))
        ids = words.identifiers()
        _, place, count = np.unique(ids[here], return_inverse=True, return_counts=True)
        found = np.concatenate([here[count[place] > 1], np.flatnonzero(tb.member(ids, repeated))])
        whole = np.repeat(bounds[1:], np.diff(bounds))[found] - found >= window
        gone = words.covered(np.unique(found[whole]))
        removed = np.concatenate([[0], np.cumsum(gone)])[bounds]
        out = block.rows
        changed = np.flatnonzero(np.diff(removed))
        if len(changed):
            # a removed word takes the white space up to the next word or the end of its text
            nexts = np.append(starts[1:], len(block.data))
            nexts = np.minimum(nexts, np.repeat(block.bounds[1:], np.diff(bounds)))
            change = np.zeros(len(block.data) + 1, np.int8)
            np.add.at(change, starts[gone], 1)
            np.subtract.at(change, nexts[gone], 1)
            keep = np.cumsum(change[:-1], dtype=np.int8) == 0
            texts = out.column(text_col).to_pylist()
            for i in changed.tolist():
                a, b = block.bounds[i], block.bounds[i + 1]
                texts[i] = block.data[a:b][keep[a:b]].tobytes().decode()
            at = out.schema.get_field_index(text_col)
            out = out.set_column(at, out.schema.field(at), pa.array(texts, out.schema.field(at).type))
        return out.append_column(words_col, pa.array(np.diff(bounds), pa.int64())).append_column(
            removed_col, pa.array(np.diff(removed), pa.int64())
        )

    live = tb.in_buckets(tb.from_blocks(blocks, grams), shared_grams)
    deep = tb.in_buckets(tb.in_blocks(blocks, live, suffixes, tb.KEYS), _deep_nodes)
    schema = T.StructType([*docs.schema.fields, T.StructField(words_col, T.LongType()), T.StructField(removed_col, T.LongType())])
    return tb.in_blocks(blocks, deep, cut, schema)
