"""What a daily refresh and audit would have said on past days."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators.audit import verdict_columns
from tarifflow.operators.history import delivery_history
from tarifflow.operators.listing_reports import refresh_inputs_by_arrival

END = "INV_PBL_RT_END"


def end_totals(history: DataFrame) -> DataFrame:
    """For each delivery its rows, and by end date how many rows had ended: source_key, n_rows, ended.

    One row per delivery; its array has an entry for each different end date.
    """
    by_end = history.groupBy("source_key", END).agg(F.count("*").alias("n"))
    return by_end.groupBy("source_key").agg(
        F.sum("n").alias("n_rows"),
        F.collect_list(F.when(F.col(END).isNotNull(), F.struct(F.col(END).alias("end"), "n"))).alias("ended"),
    )


def replay_daily_refreshes(
    manifest: DataFrame,
    lines: DataFrame,
    directory: DataFrame,
    first: _dt.date,
    last: _dt.date,
    countries: Sequence[str] = config.LOAD_COUNTRIES,
    label: str = config.DEFAULT_LABEL,
) -> DataFrame:
    """The audit verdict of every day from ``first`` to ``last``, counting only deliveries that had arrived.

    Each delivery that any refresh would have read is parsed once and reduced to its end dates; days
    then look up the totals of their deliveries. Days before any arrival have an empty table.
    """
    inputs = refresh_inputs_by_arrival(manifest, countries, first, last).select("day", "object_key")
    used = manifest.join(inputs.select("object_key").distinct(), "object_key", "left_semi")
    totals = end_totals(delivery_history(used, lines, directory))
    expired = F.aggregate(
        F.filter("ended", lambda e: e["end"] <= F.col("day")), F.lit(0).cast("long"), lambda total, e: total + e["n"]
    )
    per_day = inputs.join(totals, F.col("object_key") == F.col("source_key")).groupBy("day").agg(
        F.sum(expired).alias("expired"), F.sum("n_rows").alias("n_rows")
    )
    days = manifest.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return days.join(per_day, "day", "left").select(
        "day", *verdict_columns(F.col("expired"), label), F.coalesce("n_rows", F.lit(0)).cast("long").alias("table_rows")
    )
