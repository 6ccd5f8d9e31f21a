"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result into the session's shared folder and read it back.

    Later steps then start from files that every executor sees, and an executor that is lost costs
    none of the work before them.
    """
    path = new_run_folder(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (columns a, b), root being the smallest node reachable.

    Alternates two rewrites until nothing changes: every node first links its larger neighbours, then
    its smaller ones, to the smallest node next to it. Both keep components as they are, and the links end
    as stars around the smallest nodes. A node with very many links costs no more than a row for each:
    minima are pre-aggregated, and joins on a hot node can be split.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        larger = (
            links.join(least, F.col("b") == F.col("node"))
            .select("a", F.least("b", "least").alias("b"))
            .distinct()
        )
        # nodes that are smallest among their neighbours keep a link to each of them through the larger ones
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        smaller = (
            larger.join(least, F.col("a") == F.col("node"))
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
            .select("x.*")
            .where("a != b")
            .distinct()
        )
        links = stored(smaller, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
