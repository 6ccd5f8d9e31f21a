"""Corpus jobs over a folder of tables: documents, labels, embeddings and benchmark as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm import labelled
from tarifflow.llm.byte_dedup import remove_earlier_bytes
from tarifflow.llm.byte_pairs import RankFile, encode_and_decode
from tarifflow.llm.language_id import identify_language, train_language_model
from tarifflow.llm.mixing import mix_sources
from tarifflow.llm.neighbours import nearest_neighbours
from tarifflow.llm.pieces import encode_and_check, load_pieces
from tarifflow.llm.ranked_search import ranked_search
from tarifflow.llm.simhash import near_duplicates
from tarifflow.llm.toxicity import ToxicityModel, toxicity, train_toxicity
from tarifflow.llm.word_dedup import remove_repeated_words

#: training texts for each label
TOXICITY_SAMPLE = 3000
LANGUAGE_SAMPLE = 1500


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3 in turn."""
    mix = mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0)).select("query_id", "rank", "vec_id", "score")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Learn toxicity from labelled documents that aren't held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return train_toxicity(labelled.sample(docs, labels, "doc_id", "toxic", TOXICITY_SAMPLE))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", labelled.held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), toxicity_model(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the documents that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train_language_model(labelled.sample(docs, docs, "doc_id", "lang", LANGUAGE_SAMPLE))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", labelled.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))


def without_earlier_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones, as counts and a digest."""
    kept = remove_earlier_bytes(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return kept.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated 35-word sequences, as counts and a digest of its words."""
    kept = remove_repeated_words(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to exactly its text."""
    docs = _table(spark, folder, "documents").select("doc_id", encode_and_check(F.col("text"), load_pieces()).alias("found"))
    return docs.select("doc_id", F.size("found.piece_ids").alias("n_pieces"), "found.piece_ids", "found.restored")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, to find leaked test questions."""
    return ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they spell, as counts and digests."""
    found = _table(spark, folder, "documents").select("doc_id", encode_and_decode(F.col("text"), RankFile()).alias("x")).select("doc_id", "x.*")
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
