"""Audit requests: deduplicating retries and answering each request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifflow import config


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with its values (copies are identical) and copy count."""
    return requests.groupBy("request_id").agg(
        F.first("requested_at").alias("requested_at"),
        F.first("as_of").alias("as_of"),
        F.first("label").alias("label"),
        F.first("countries").alias("countries"),
        F.count(F.lit(1)).alias("copies"),
    )


def effective_requests(requests: DataFrame, default_countries: Sequence[str] = config.LOAD_COUNTRIES) -> DataFrame:
    """Deduplicated requests with their effective date and country list."""
    d = dedup_requests(requests)
    defaults = F.array(*[F.lit(c) for c in default_countries])
    return d.select(
        "request_id",
        F.coalesce(F.col("as_of"), F.to_date("requested_at")).alias("as_of"),
        "label",
        F.array_distinct(F.coalesce(F.col("countries"), defaults)).alias("countries"),
    )


def end_date_counts(std_by_country: DataFrame) -> DataFrame:
    """Rows per (feed_country, end date d): a partial aggregation of the table."""
    return std_by_country.where(F.col("INV_PBL_RT_END").isNotNull()).groupBy(
        "feed_country", F.col("INV_PBL_RT_END").alias("d")
    ).agg(F.count(F.lit(1)).alias("n"))


def expired_counts_as_of(ends: DataFrame, points: DataFrame) -> DataFrame:
    """Rows with end date on or before each (feed_country, as_of) point.

    ``ends`` holds counts per (feed_country, d) from ``end_date_counts``.
    Points and end dates are stacked and a running total per country answers
    every point: the window holds one row per distinct date of a country,
    never the table's rows.
    """
    pts = points.select("feed_country", F.col("as_of").alias("d")).distinct()
    stacked = ends.select("feed_country", "d", F.lit(0).alias("kind"), "n").unionByName(
        pts.select("feed_country", "d", F.lit(1).alias("kind"), F.lit(0).cast("long").alias("n"))
    )
    w = Window.partitionBy("feed_country").orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, 0)
    run = stacked.withColumn("cum", F.sum("n").over(w))
    return run.where(F.col("kind") == 1).select("feed_country", F.col("d").alias("as_of"), F.col("cum").alias("expired"))


def answer_requests(effective: DataFrame, ends: DataFrame) -> DataFrame:
    """Each request's verdict over the newest deliveries of its countries.

    ``ends`` holds counts per (feed_country, d) from ``end_date_counts``.
    """
    per_country = effective.select("request_id", "as_of", F.explode("countries").alias("feed_country"))
    counts = expired_counts_as_of(ends, per_country)
    j = per_country.join(counts, ["feed_country", "as_of"], "left")
    totals = j.groupBy("request_id").agg(F.sum(F.coalesce("expired", F.lit(0))).alias("n"))
    out = effective.join(totals, "request_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        "request_id",
        "as_of",
        F.when(n > 0, F.lit(200)).otherwise(F.lit(204)).cast("int").alias("status_code"),
        F.concat(F.col("label"), F.when(n > 0, F.lit(" OUT OF DATE")).otherwise(F.lit(" UP TO DATE"))).alias("message"),
        n.alias("expired_rows"),
    )


# Reference SQL (DuckDB dialect) for deduplicating the request log.
REQUEST_LOG_DEDUP_SQL = """
SELECT request_id, first(requested_at) AS requested_at, first(as_of) AS as_of,
       first(label) AS label, first(countries) AS countries, count(*) AS copies
FROM audit_requests GROUP BY request_id
"""
