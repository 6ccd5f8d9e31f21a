"""Repeat removal against brute force, on small texts made here."""

import collections
import random
import re

import pytest

from tarifflow.llm.byte_dedup import remove_earlier_bytes
from tarifflow.llm.word_dedup import remove_repeated_words

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, block string"


def _texts() -> list[tuple]:
    rng = random.Random(3)
    vocabulary = "the of and a été to in über is that it zażółć for on with".split()
    docs: list[tuple] = []
    for i in range(80):
        text = " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 90)))
        if i > 10 and rng.random() < 0.6:
            other = docs[rng.randrange(len(docs))][1] or ""
            start = rng.randint(0, max(0, len(other) - 5))
            text = text[: rng.randint(0, len(text))] + other[start : start + rng.randint(20, 200)] + "\n" + text[:30]
        docs.append((i * 7 % 81 if i != 5 else 5_000_000, None if i == 50 else "aaaa" * 30 if i in (60, 61) else text, "x"))
    return docs


@pytest.fixture(scope="module")
def docs():
    return _texts()


@pytest.mark.parametrize("block_bytes", [400, 10**7])
def test_repeated_words_match_brute_force(spark, docs, block_bytes):
    window = 12
    words = {d: re.findall(WORD, t or "") for d, t, _ in docs}
    seen = collections.Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    expected = {}
    for d, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        expected[d] = (len(w), sum(gone), [x for x, g in zip(w, gone, strict=True) if not g])
    out = remove_repeated_words(spark.createDataFrame(docs, SCHEMA).repartition(3), window=window, block_bytes=block_bytes)
    assert {r.doc_id: (r.n_words, r.n_removed, re.findall(WORD, r.text or "")) for r in out.collect()} == expected
    assert out.columns == ["doc_id", "text", "block", "n_words", "n_removed"]


def test_phrases_that_repeat_at_once(spark):
    """One word 36 to 68 times and sentences pasted several times, each the only text of its kind."""
    texts = [" ".join([f"word{n}"] * n) for n in range(34, 70)]
    texts += [" ".join([f"s{size}x{times}w{i}" for i in range(size)] * times) for size, times in [(20, 3), (28, 3), (20, 2), (5, 9), (34, 2), (36, 2)]]
    expected = {}
    for d, text in enumerate(texts):
        words = text.split()
        windows = [tuple(words[i : i + 35]) for i in range(len(words) - 34)]
        seen = collections.Counter(windows)
        expected[d] = len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(35)})
    assert expected[6] == 40 and expected[36] == 60
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block_bytes in (100, 10**7):
        assert {r.doc_id: r.n_removed for r in remove_repeated_words(rows, block_bytes=block_bytes).collect()} == expected


@pytest.mark.parametrize(("block_bytes", "length"), [(400, 20), (3000, 50), (10**7, 50)])
def test_earlier_bytes_match_brute_force(spark, docs, block_bytes, length):
    first: dict[bytes, int] = {}
    for d, t, _ in docs:
        data = (t or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i : i + length]] = min(first.get(data[i : i + length], d), d)
    expected = {}
    for d, t, _ in docs:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < d:
                gone[i : i + length] = b"\1" * length
        expected[d] = (bytes(x for x, g in zip(data, gone, strict=True) if not g), [m.span() for m in re.finditer(b"\1+", bytes(gone))])
    out = remove_earlier_bytes(spark.createDataFrame(docs, SCHEMA).repartition(3), length=length, block_bytes=block_bytes)
    assert {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed_spans]) for r in out.collect()} == expected


def test_odd_tables(spark):
    """Empty tables, null and repeated ids, and column names that clash."""
    long = "one two three four five six seven eight nine ten eleven twelve"
    assert remove_repeated_words(spark.createDataFrame([], SCHEMA)).count() == 0
    assert remove_earlier_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, long, "a"), (1, long, "b"), (1, long, "b"), (2, None, "c")], SCHEMA)
    assert sorted(r.n_removed for r in remove_repeated_words(rows, window=12).collect()) == [0, 12, 12, 12]
    kept = {(r.doc_id, r.block): len(r.kept) for r in remove_earlier_bytes(rows).collect()}
    assert kept == {(None, "a"): 0, (1, "b"): len(long), (2, "c"): 0}
    with pytest.raises(ValueError, match="other names"):
        remove_repeated_words(rows.withColumnRenamed("block", "n_words"))
