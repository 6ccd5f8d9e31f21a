"""The delivery history: every CSV delivery standardized, and what changes over it.

Tariffs are compared per key across consecutive deliveries of a country.
All per-key work is grouped by key (partial aggregation first); windows run
over one key's deliveries, whose number is bounded by the delivery count of
a country, never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.prices import price_number
from tarifflow.operators.csv_records import headers_and_data, lines_of, same_key, with_header
from tarifflow.operators.manifest import csv_candidates
from tarifflow.operators.standardize import standardize_fields

HISTORY_FRONT = ("source_key", "feed_country", "snapshot_date", "record_no")
HISTORY_COLUMNS = HISTORY_FRONT + config.STANDARD_COLUMNS
KEY = list(config.TARIFF_KEY)
VALUE = list(config.TARIFF_VALUE)


def delivery_records(manifest: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse every CSV delivery candidate.

    Returns (deliveries, headers, records): the candidate listing, one header
    row per delivery, and its data records with object_key, record_no and
    fields plus the raw values and structure details.
    """
    deliveries = csv_candidates(manifest)
    headers, data = headers_and_data(lines_of(lines, deliveries))
    return deliveries, headers, with_header(data, headers)


def standardize_history(
    deliveries: DataFrame, records: DataFrame, directory: DataFrame, keep_raw: tuple[str, ...] = ()
) -> DataFrame:
    """Standardize each delivery's records alone, tagged with their delivery."""
    listed = deliveries.select(F.col("object_key").alias("source_key"), "feed_country", F.col("name_date").alias("snapshot_date"))
    tagged = records.join(F.broadcast(listed), same_key(F.col("object_key"), F.col("source_key")))
    std = standardize_fields(tagged, directory, keep=HISTORY_FRONT, keep_raw=keep_raw)
    return std.select(*HISTORY_COLUMNS, *[f"raw_{s}" for s in keep_raw])


def delivery_history(
    manifest: DataFrame, lines: DataFrame, directory: DataFrame, keep_raw: tuple[str, ...] = ()
) -> DataFrame:
    """Every CSV delivery ever received, standardized, one row per record."""
    deliveries, _, records = delivery_records(manifest, lines)
    return standardize_history(deliveries, records, directory, keep_raw)


def delivery_order(deliveries: DataFrame) -> DataFrame:
    """Deliveries numbered per country by (snapshot date, key): feed_country,
    source_key, snapshot_date, ord, last_ord. Metadata-sized."""
    d = deliveries.select(
        "feed_country", F.col("object_key").alias("source_key"), F.col("name_date").alias("snapshot_date")
    )
    w = Window.partitionBy("feed_country").orderBy("snapshot_date", "source_key")
    d = d.withColumn("ord", F.row_number().over(w))
    return d.withColumn("last_ord", F.max("ord").over(Window.partitionBy("feed_country")))


def value_struct() -> Column:
    return F.struct(*[F.col(c) for c in VALUE])


def values_per_delivery(history: DataFrame) -> DataFrame:
    """Per tariff key and delivery: the value of the record with the largest record_no."""
    best = F.max(F.struct(F.col("record_no"), value_struct().alias("v")))
    return history.groupBy(*KEY, "source_key").agg(best.alias("b")).select(
        *KEY, "source_key", F.col("b.v").alias("v")
    )


def current_tariffs(history: DataFrame) -> DataFrame:
    """One row per tariff key: the row of the latest (snapshot_date, source_key, record_no)."""
    latest = F.max(
        F.struct(
            "snapshot_date",
            "source_key",
            "record_no",
            value_struct().alias("v"),
            F.col("SPLY_NM"),
        )
    )
    g = history.groupBy(*KEY).agg(latest.alias("b"))
    return g.select(
        *KEY,
        *[F.col(f"b.v.{c}").alias(c) for c in VALUE],
        F.col("b.SPLY_NM").alias("SPLY_NM"),
        F.col("b.source_key").alias("source_key"),
        F.col("b.snapshot_date").alias("snapshot_date"),
    )


def _ordered_values(history: DataFrame, order: DataFrame) -> DataFrame:
    """Values with their delivery's number, which is broadcast: dealing values out by delivery would put a huge one into one task."""
    v = values_per_delivery(history)
    return v.join(F.broadcast(order.select("source_key", "ord", "last_ord")), "source_key")


def tariff_versions(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Validity-dated versions: maximal runs of consecutive deliveries with one value."""
    order = delivery_order(deliveries)
    v = _ordered_values(history, order)
    w = Window.partitionBy(*KEY).orderBy("ord")
    prev_ord = F.lag("ord").over(w)
    prev_v = F.lag("v").over(w)
    starts = (prev_ord.isNull() | (prev_ord != F.col("ord") - 1) | ~prev_v.eqNullSafe(F.col("v"))).cast("int")
    v = v.withColumn("start", starts)
    v = v.withColumn("run", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = v.groupBy(*KEY, "run").agg(
        F.min("ord").alias("first_ord"),
        F.max("ord").alias("end_ord"),
        F.first("v").alias("v"),
        F.first("last_ord").alias("last_ord"),
    )
    o_from = order.select(
        F.col("feed_country").alias("f1"), F.col("ord").alias("o1"), F.col("snapshot_date").alias("valid_from")
    )
    o_to = order.select(
        F.col("feed_country").alias("f2"), F.col("ord").alias("o2"), F.col("snapshot_date").alias("valid_to")
    )
    j = runs.join(o_from, (runs["feed_country"] == o_from["f1"]) & (runs["first_ord"] == o_from["o1"])).join(
        o_to, (runs["feed_country"] == o_to["f2"]) & (runs["end_ord"] + 1 == o_to["o2"]), "left"
    )
    return j.select(
        *KEY,
        *[F.col(f"v.{c}").alias(c) for c in VALUE],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def delivery_pairs(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per key and compared pair: the later and earlier delivery's values.

    Each (key, delivery) value appears as 'cur' at its position and as 'prev'
    at the next position; grouping by (key, position) lines them up without
    a join on nullable keys. Columns: key, feed_country, source_key, prev_key,
    cur, prev (NULL when absent).
    """
    order = delivery_order(deliveries)
    v = _ordered_values(history, order)
    stacked = v.select(*KEY, F.col("ord"), F.col("last_ord"), F.lit(0).alias("side"), "v").unionByName(
        v.select(*KEY, (F.col("ord") + 1).alias("ord"), F.col("last_ord"), F.lit(1).alias("side"), "v")
    )
    stacked = stacked.where((F.col("ord") >= 2) & (F.col("ord") <= F.col("last_ord")))
    g = stacked.groupBy(*KEY, "ord").agg(
        F.max(F.when(F.col("side") == 0, F.struct(F.col("v").alias("x")))).alias("cur"),
        F.max(F.when(F.col("side") == 1, F.struct(F.col("v").alias("x")))).alias("prev"),
    )
    later = order.select(F.col("feed_country").alias("fa"), F.col("ord").alias("oa"), F.col("source_key"))
    earlier = order.select(F.col("feed_country").alias("fb"), F.col("ord").alias("ob"), F.col("source_key").alias("prev_key"))
    j = g.join(later, (g["feed_country"] == later["fa"]) & (g["ord"] == later["oa"])).join(
        earlier, (g["feed_country"] == earlier["fb"]) & (g["ord"] - 1 == earlier["ob"])
    )
    return j.select(*KEY, "source_key", "prev_key", F.col("cur.x").alias("cur"), F.col("prev.x").alias("prev"),
                    F.col("cur").isNotNull().alias("has_cur"), F.col("prev").isNotNull().alias("has_prev"))


def snapshot_diff(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keys added, removed or changed between consecutive deliveries of a country."""
    p = delivery_pairs(history, deliveries)
    change = (
        F.when(F.col("has_cur") & ~F.col("has_prev"), F.lit("added"))
        .when(~F.col("has_cur") & F.col("has_prev"), F.lit("removed"))
        .when(~F.col("cur").eqNullSafe(F.col("prev")), F.lit("changed"))
    )
    out = p.select(
        "feed_country", "source_key", "prev_key", "SPLY_NM_FULL", "RT", "TP_CHRG", "CNSMPT", change.alias("change")
    )
    return out.where(F.col("change").isNotNull())


def price_changes(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Energy price changes of keys present in both of two consecutive deliveries."""
    p = delivery_pairs(history, deliveries).where(F.col("has_cur") & F.col("has_prev"))
    old = price_number(F.col("prev.PRC_PER_KWH_WH_IVA_PBL_RT"))
    new = price_number(F.col("cur.PRC_PER_KWH_WH_IVA_PBL_RT"))
    q = p.select(
        "feed_country", "source_key", "prev_key", "SPLY_NM_FULL", "RT", "TP_CHRG", "CNSMPT",
        old.alias("old_kwh"), new.alias("new_kwh"),
    ).where(F.col("old_kwh").isNotNull() & F.col("new_kwh").isNotNull() & (F.col("old_kwh") != F.col("new_kwh")))
    pct = F.when(
        F.col("old_kwh") != 0,
        (F.col("new_kwh").cast("double") - F.col("old_kwh").cast("double")) / F.col("old_kwh").cast("double") * 100.0,
    )
    return q.withColumn("pct_change", pct)
