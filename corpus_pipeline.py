"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage takes (spark, docs, folder) and returns documents; ``run`` writes
every stage's result as Parquet and reads it again as the next one's input, so a
lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm import labelled
from tarifflow.llm.components import stored
from tarifflow.llm.jobs import TOXICITY_SAMPLE
from tarifflow.llm.mixing import mix_sources
from tarifflow.llm.pieces import encode_pieces, load_pieces
from tarifflow.llm.simhash import fingerprint, near_duplicates
from tarifflow.llm.toxicity import drop_toxic, train_toxicity
from tarifflow.llm.word_dedup import remove_repeated_words


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on the folder's labels, finds toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return drop_toxic(docs, train_toxicity(labelled.sample(docs, labels, "doc_id", "toxic", TOXICITY_SAMPLE)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of the document with the smallest id of every group of near-duplicates.

    Where rows share an id, the kept one belongs to the group that has this id. Rows without an id are
    told apart by their fingerprints.
    """

    @F.pandas_udf("string")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: f"{fingerprint(text) & (1 << 64) - 1:016x}")

    own = F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.col("fingerprint"))
    nameless = F.when(F.col("doc_id").isNull(), F.col("fingerprint"))
    rows = near_duplicates(docs).groupBy(F.col("doc_id").alias("listed"), nameless.alias("nameless")).agg(F.count("*").alias("n"), F.min(own).alias("print"))
    # Most documents stay as they are. Only the ids of the others are listed, so that texts needn't move to meet them.
    others = stored(rows.where("n > 1 or listed is null or print is null").select("listed", "print"), "others")
    same_id = F.col("doc_id").eqNullSafe(F.col("listed"))
    once = docs.join(others.select("listed"), same_id, "left_anti")
    several = others.where("print is not null").withColumnRenamed("print", "kept_print")
    # Non-deterministic by declaration only: Spark would otherwise take fingerprints of all texts before it selects rows.
    again = docs.join(several.select("listed").distinct(), same_id, "left_semi").withColumn("print", simhash.asNondeterministic()("text"))
    again = again.join(several, same_id & (F.col("print") == F.col("kept_print")), "left_semi").dropDuplicates(["doc_id", "print"])
    return once.union(again.select(*docs.columns))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 35 words and more that occur more than once; documents stay, even without words."""
    cut = remove_repeated_words(docs)
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    copies = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("taken")).agg(F.max("copies").alias("copies"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("taken")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of every document."""
    return docs.withColumn("piece_ids", encode_pieces(F.col("text"), load_pieces()))


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
