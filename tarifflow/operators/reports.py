"""Reports over the standardized table: profiles, calendars, validity and prices."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.prices import price_number

END = "INV_PBL_RT_END"
START = "INV_PBL_RT_START"


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULL values and distinct non-NULL values.

    The table is unpivoted to (column, value text) and counted per distinct
    value first, so each column's distinct count is a shuffle-friendly
    two-level aggregation rather than one task per column.
    """
    cols = df.columns
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v"))
                    for c in cols
                ]
            )
        ).alias("e")
    ).select("e.*")
    per_value = long.groupBy("column_name", "v").count()
    stats = per_value.groupBy("column_name").agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("count")).otherwise(0)).alias("nulls"),
        F.count("v").alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
    )


def expiry_calendar(std: DataFrame) -> DataFrame:
    """Rows per country and month of the end date (NULL month for NULL ends)."""
    return std.groupBy(
        "CTRY_CD", F.trunc(F.col(END), "month").alias("end_month")
    ).agg(F.count(F.lit(1)).alias("rows"))


def active_as_of(std: DataFrame, as_of: _dt.date) -> DataFrame:
    """Rows in force on ``as_of``: started on or before it and ending after it."""
    d = F.lit(as_of)
    return std.where((F.col(START) <= d) & (F.col(END) > d))


def expired_by_supplier(std: DataFrame, as_of: _dt.date) -> DataFrame:
    """Rows, expired rows and rows without end date per country and supplier code."""
    return std.groupBy("CTRY_CD", "SPLY_NM").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(END) <= F.lit(as_of)).alias("expired"),
        F.count_if(F.col(END).isNull()).alias("no_end"),
    )


def day_range(spark, first: _dt.date, last: _dt.date) -> DataFrame:
    """One row per day from ``first`` to ``last`` (column day)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("day")
    )


def verdict_history(
    std: DataFrame,
    first: _dt.date,
    last: _dt.date,
    label: str = config.DEFAULT_LABEL,
) -> DataFrame:
    """The verdict the audit would give on each day of a range.

    Rows are first counted per end date (a partial aggregation over the whole
    table); the running total then runs over that calendar-sized table.
    """
    from tarifflow.operators.audit import verdict_columns

    spark = std.sparkSession
    # An end date before the range counts from its first day on.
    ends = (
        std.where(F.col(END).isNotNull() & (F.col(END) <= F.lit(last)))
        .groupBy(F.greatest(F.col(END), F.lit(first)).alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    days = day_range(spark, first, last)
    per_day = days.join(ends, days["day"] == ends["d"], "left").select(
        "day", F.coalesce("n", F.lit(0)).alias("n")
    )
    w = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    per_day = per_day.withColumn("in_year", F.sum("n").over(w))
    years = per_day.groupBy(F.year("day").alias("y")).agg(F.sum("n").alias("yn"))
    wy = Window.orderBy("y").rowsBetween(Window.unboundedPreceding, -1)
    years = years.withColumn("before", F.coalesce(F.sum("yn").over(wy), F.lit(0)))
    out = per_day.join(years, F.year(per_day["day"]) == years["y"])
    total = F.col("in_year") + F.col("before")
    return out.select("day", *verdict_columns(total, label))


def overlap_depth(std: DataFrame) -> DataFrame:
    """Per tariff key, the most rows in force on one day and the first such day.

    Each row adds +1 on its start and -1 the day after its end. Deltas are
    summed per (key, day) before the running sum, so the window runs over
    distinct days of a key, never over its raw rows.
    """
    key = ["CTRY_CD", "SPLY_NM", "RT", "TP_CHRG", "CNSMPT"]
    valid = std.where(F.col(START).isNotNull() & F.col(END).isNotNull() & (F.col(START) <= F.col(END)))
    ev = valid.select(
        *key,
        F.explode(
            F.array(
                F.struct(F.col(START).alias("day"), F.lit(1).alias("delta")),
                F.struct(F.date_add(F.col(END), 1).alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select(*key, "e.day", "e.delta")
    per_day = ev.groupBy(*key, "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    depth = per_day.withColumn("depth", F.sum("delta").over(w))
    best = depth.groupBy(*key).agg(
        F.max("depth").alias("max_in_force"),
        F.min(F.struct((-F.col("depth")).alias("neg"), F.col("day").alias("day"))).alias("b"),
    )
    return best.where(F.col("max_in_force") > 1).select(
        *key, F.col("max_in_force").cast("long"), F.col("b.day").alias("first_day")
    )


def price_stats(std: DataFrame) -> DataFrame:
    """Energy price statistics per country, category and charge type."""
    kwh = price_number(F.col("PRC_PER_KWH_WH_IVA_PBL_RT"))
    return (
        std.select("CTRY_CD", "RT", "TP_CHRG", kwh.alias("kwh"))
        .groupBy("CTRY_CD", "RT", "TP_CHRG")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("kwh").alias("priced"),
            F.min("kwh").alias("min_kwh"),
            F.max("kwh").alias("max_kwh"),
            F.avg("kwh").cast("double").alias("avg_kwh"),
        )
    )
