"""Ranked search against scores computed one by one, and odd tables."""

import math
import os
import random
import re
from collections import Counter

from tarifflow.llm import jobs, ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(SMALL))


def _brute(docs, queries, k=10):
    held = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for query, text in queries:
        scores = []
        for i, own in held:
            m = 10 + 90 * own.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in set(_terms(text)) & own.keys())
            scores += [(-score, i)] if score > 0 else []
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_matches_scores_computed_one_by_one(spark, monkeypatch):
    """Many ties, hot terms, empty, null and long texts, and more queries than one block takes."""
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "abcé漢Z" for b in range(40)]
    docs = [(i, rng.choice([" ", "-", "  "]).join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(800)]
    docs += [(900 + i, "a1 b2") for i in range(30)] + [(1000, None), (1001, ""), (1002, "?!"), (1003, "a1 " * 50_000)]
    rng.shuffle(docs)
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 12])))) for i in range(40)] + [(50, "A1, b2!"), (51, None), (52, "..."), (53, "unheard")]
    monkeypatch.setattr(search, "BLOCK_QUERIES", 30)
    monkeypatch.setattr(search, "BATCH", 100)
    monkeypatch.setattr(search, "CELLS", 16)
    tables = spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(map(tuple, search.ranked_search(*tables).collect())) == _brute(docs, queries)
    assert search.ranked_search(tables[0].where("false"), tables[1]).count() == 0
    assert search.ranked_search(tables[0], tables[1].where("false")).count() == 0


def test_benchmark_matches(spark, odd):
    docs, items = (spark.read.parquet(os.path.join(odd, f"{name}.parquet")) for name in ("documents", "benchmark"))
    want = _brute([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted(map(tuple, jobs.benchmark_matches(spark, odd).collect())) == want
