"""Exact ranked search for a set of queries over all documents, with hashed max-sketches.

A sketch folds what each term of a document adds to a score into a fixed number
of cells, by the term's hash, and keeps the maximum of each cell. The cells of a
query's terms then add up to at least the document's score. Documents are scored
exactly in descending order of this bound, until it falls below the worst score
that still counts. Queries are taken in blocks, so any number of them fits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.llm.components import stored

#: bytes that belong to no term become spaces, and A-Z become small; everything beyond ASCII is part of terms
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: bytes of texts and number of queries in a block: bounds what every task is sent and holds
BLOCK_BYTES, BLOCK_QUERIES = 1 << 21, 1 << 11
#: cells of a sketch
CELLS = 2048
#: documents whose bounds are computed together, and documents scored exactly at a time
BATCH, STEP = 2048, 32
#: groups in which the best documents of all tasks are merged first
MERGE_GROUPS = 64


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order: runs of ASCII letters, digits and other characters beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


@dataclass
class _Queries:
    """Queries of a block: which terms each holds, once each."""

    ids: list
    places: dict[bytes, int]
    own: list[np.ndarray]


def _blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[_Queries]:
    """Queries in blocks of bounded size; rows with the same id are one query with the terms of all of them."""
    rows = queries.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).distinct()
    size, number = rows.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    count = 1 + max((size or 0) // BLOCK_BYTES, number // BLOCK_QUERIES)
    for block in range(count):
        found: dict = {}
        mine = rows.where(F.pmod(F.xxhash64("id"), F.lit(count)) == block) if count > 1 else rows
        for row in mine.toLocalIterator():
            found.setdefault(row.id, set()).update(terms(row.text))
        places = {term: n for n, term in enumerate(sorted(set().union(*found.values())))}
        ids = sorted(found, key=lambda x: (x is not None, x))
        yield _Queries(ids, places, [np.array(sorted(places[t] for t in found[i]), np.int64) for i in ids])


def _term_counts(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """For every document the number of its terms, and which terms of the queries it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch.column("text").to_pylist():
                every = terms(text)
                known = np.fromiter((n for n in map(places.get, every) if n is not None), np.int32)
                own, often = np.unique(known, return_counts=True)
                sizes.append(len(every))
                held.append(own)
                times.append(often.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["id", "size", "terms", "times"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(count, f"id {kind}, size bigint, terms array<int>, times array<int>")


class _Best:
    """The best documents of each query so far: scores, then ids (nulls last)."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.found = k, [[] for _ in range(queries)]

    def least(self, query: int) -> int:
        """What a document must reach to count."""
        found = self.found[query]
        return found[-1][0] if len(found) == self.k else 1

    def add(self, query: int, scores: list[int], ids: list) -> None:
        least = self.least(query)
        new = [(s, i) for s, i in zip(scores, ids, strict=True) if s >= least]
        if new:
            self.found[query] = sorted(self.found[query] + new, key=lambda x: (-x[0], x[1] is None, x[1]))[: self.k]


def _search_batch(ids: list, sizes: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray, wanted: np.ndarray, own: list[np.ndarray], best: _Best) -> None:
    """Add the documents of one batch: ``row``, ``term`` and ``impact`` list their terms, sorted."""
    sketch = np.zeros((len(ids), wanted.shape[0]), np.float32)
    np.maximum.at(sketch, (row, term % len(wanted)), impact)
    # sums of rounded numbers may fall short of the true bound by less than this share
    bounds = (sketch @ wanted) * np.float32(1 + 1e-3)
    width = int(term.max()) + 1 if len(term) else 1
    keys = row * width + term
    for query, mine in enumerate(own):
        bound = bounds[:, query]
        near = np.flatnonzero(bound >= best.least(query))
        near = near[np.argsort(-bound[near], kind="stable")]
        mine = mine[mine < width]
        for at in range(0, len(near), STEP):
            some = near[at : at + STEP]
            if bound[some[0]] < best.least(query):
                break
            sought = some[:, None] * width + mine
            place = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
            scores = np.where(keys[place] == sought, impact[place], 0).sum(axis=1)
            best.add(query, scores.tolist(), [ids[i] for i in some])


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", doc_text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: (query id, rank, document id, score).

    A document's score adds, for each term that the query holds too, its weight
    floor(1000 ln((2N + 2) / (2 df + 1))) times 10^9 tf div (1000 tf + 8 m), where tf is how often
    the document holds it, df how many of the N documents with terms do, and m = 10 + 90 n N div L for
    a document of n terms among L in all. Equal scores go by document id, nulls last. Repeated rows of a
    document count as documents of their own. Texts without terms, and null ones, find nothing and
    are never found; queries or documents that have none give no rows.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(doc_text).alias("text"))
    id_kind, query_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, doc_id), (queries, query_id)))
    schema = f"query {query_kind}, id {id_kind}, score bigint, part int"
    found = None
    for block in _blocks(queries, query_id, query_text):
        counts = stored(_term_counts(texts, block.places), "term_counts")
        n_docs, n_terms = counts.where("size > 0").agg(F.count("*"), F.sum("size")).first()
        held = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(block.places))], np.int64)
        best = _best_of_parts(counts, block, weights, n_docs, n_terms or 1, k, schema)
        found = best if found is None else found.union(best)
    order = (F.desc("score"), F.asc_nulls_last("id"))
    # the best of a few tasks first, so that no task has to sort those of all
    some = found.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).where(F.col("rank") <= k)
    last = some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    return last.select(F.col("query").alias(query_id), "rank", F.col("id").alias(doc_id), "score")


def _best_of_parts(counts: DataFrame, block: _Queries, weights: np.ndarray, n_docs: int, n_terms: int, k: int, schema: str) -> DataFrame:
    """Each task's best documents for every query of a block."""
    own, query_ids = block.own, block.ids
    kinds = counts.sparkSession.createDataFrame([], schema).schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema

        wanted = np.zeros((CELLS, len(own)), np.float32)
        for query, mine in enumerate(own):
            np.add.at(wanted, (mine % CELLS, query), 1)
        best = _Best(len(own), k)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                sizes = batch.column("size").to_numpy()
                held, times = batch.column("terms"), batch.column("times")
                row = np.repeat(np.arange(len(sizes)), held.value_lengths().to_numpy(zero_copy_only=False))
                term, often = (c.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (held, times))
                length = 10 + 90 * sizes * n_docs // n_terms
                impact = weights[term] * (10**9 * often // (1000 * often + 8 * length[row]))
                if len(row):
                    _search_batch(batch.column("id").to_pylist(), sizes, row, term, impact, wanted, own, best)
        part = TaskContext.get().partitionId() % MERGE_GROUPS
        rows = [(q, i, s, part) for q, found in zip(query_ids, best.found, strict=True) for s, i in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, to_arrow_schema(kinds))], kinds.names)

    return counts.mapInArrow(search, schema)
