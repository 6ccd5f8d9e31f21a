"""Byte-level BPE against the library whose rank files it reads."""

import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tarifflow.llm import jobs
from tarifflow.llm.byte_pairs import SPLIT, BytePairs, RankFile, decode_bytes, encode_bytes


@pytest.fixture(scope="module")
def file():
    return RankFile()


@pytest.fixture(scope="module")
def library(file):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=file.vocabulary.ranks, special_tokens={})


def test_ids_equal_the_library_s(file, library):
    rng = random.Random(3)
    letters = ["ab", "aeiou rst", "the an in on er", "éèüñß漢字かな😀 \n\t'", "  \n  ", "0123456789.,-", "\x00\x1c\x85‍́x"]
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.choice([0, 1, 2, 5, 20, 80, 300]))) for _ in range(3000)]
    texts += ["a" * 30_000, "ab" * 20_000, " " * 20_000, "".join(rng.choices("abcdefghij", k=50_000)), "<|endoftext|>"]
    for text in texts:
        ids = file.vocabulary.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert file.vocabulary.decode(ids) == text.encode()


def test_tokens_that_merging_never_gives_stand_for_whole_words_only():
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"ab": 257, b"abc": 258, b"cab": 259}
    own, library = BytePairs(ranks), tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for text in ["abc", "ab", "cab", "abcab", "cabc", "abcabcab", "xabc", "cabcab"]:
        assert own.encode(text).tolist() == library.encode_ordinary(text)


def test_columns(spark, file):
    texts = [None, "", "Hé 漢", "x" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", encode_bytes(F.col("text"), file).alias("ids"))
    assert [bytes(r.back).decode() for r in rows.select("i", decode_bytes(F.col("ids"), file).alias("back")).orderBy("i").collect()] == [t or "" for t in texts]


def test_document_tokens(spark, odd, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = jobs.document_tokens(spark, odd).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
