"""Expiry audit: which tariffs have reached their end date, and the verdict."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifflow import config

END = "INV_PBL_RT_END"


def expired(std: DataFrame, as_of: _dt.date) -> DataFrame:
    """Rows whose end date is on or before ``as_of``; NULL end dates never match.

    A plain comparison with a literal, so the predicate reaches the Parquet
    scan as a pushed filter.
    """
    return std.where(F.col(END) <= F.lit(as_of))


def verdict_columns(expired_rows: Column, label: str) -> list[Column]:
    n = F.coalesce(expired_rows, F.lit(0)).cast("long")
    return [
        F.when(n > 0, F.lit(200)).otherwise(F.lit(204)).cast("int").alias("status_code"),
        F.when(n > 0, F.lit(f"{label} OUT OF DATE"))
        .otherwise(F.lit(f"{label} UP TO DATE"))
        .alias("message"),
        n.alias("expired_rows"),
    ]


def freshness_verdict(std: DataFrame, as_of: _dt.date, label: str = config.DEFAULT_LABEL) -> DataFrame:
    """One row: 200 '<label> OUT OF DATE' when any row is expired, else 204.

    A global count with map-side partial counts; only one number per
    partition moves.
    """
    counted = std.agg(F.count_if(F.col(END) <= F.lit(as_of)).alias("n"))
    return counted.select(*verdict_columns(F.col("n"), label))


def alert_payload(
    verdict: dict, expired_rows: DataFrame, limit: int = config.ALERT_SAMPLE_LIMIT
) -> DataFrame:
    """The JSON alert for an out-of-date verdict; no row for 204.

    ``verdict`` is the collected one-row verdict (status_code, message,
    expired_rows). The sample is the first ``limit`` expired rows ordered by
    the end date and then every other column (ascending, NULL first): a top-k
    that keeps at most ``limit`` rows per partition before the final merge.
    """
    cols = expired_rows.columns
    order_cols = [END] + [c for c in cols if c != END]
    top = expired_rows.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order_cols]).limit(limit)
    packed = top.select(
        F.struct(
            F.struct(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(order_cols)]).alias("k"),
            F.struct(*[F.col(f"`{c}`") for c in cols]).alias("row"),
        ).alias("e")
    )
    sample = packed.agg(F.sort_array(F.collect_list("e")).alias("s"))
    payload = sample.select(
        F.to_json(
            F.struct(
                F.lit(verdict["message"]).alias("message"),
                F.lit(int(verdict["status_code"])).alias("status_code"),
                F.lit(int(verdict["expired_rows"])).cast("long").alias("expired_rows"),
                F.transform("s", lambda e: e["row"]).alias("rows"),
            ),
            {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
        ).alias("payload")
    )
    return payload.where(F.lit(int(verdict["status_code"]) == 200))
