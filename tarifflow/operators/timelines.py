"""Energy prices over time, from all deliveries together."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.prices import PRICE_TYPE, price_number
from tarifflow.operators.csv_records import TASK_ROWS, shuffle_partitions

TARIFF = ("feed_country", "SPLY_NM_FULL", "RT", "TP_CHRG", "CNSMPT")


def runs_per_tariff(spans: DataFrame, order: str, find: Callable[..., list[np.ndarray]], run: dict[str, str]) -> DataFrame:
    """Runs of days that ``find`` reads off all spans of a tariff.

    ``spans`` has the columns that tell tariffs apart, ``start``, ``end`` and, unless NULL, ``arrived`` (dates),
    ``kwh`` and ``order``, a column that puts newer rows later. ``find`` takes the spans in that order as four
    arrays (day numbers, and prices in millionths) and returns one array for each column of ``run``, which names
    them with their types, date or price.
    """
    parts = {"start": F.unix_date("start"), "end": F.unix_date("end"), "arrived": F.unix_date("arrived"), "kwh": (F.col("kwh") * 1000000).cast("long")}
    lists = F.array_sort(F.collect_list(F.struct(order, *[c.alias(name) for name, c in parts.items()])))
    tariffs = spans.groupBy(*TARIFF).agg(lists.alias("_spans"))
    tariffs = tariffs.select(*TARIFF, *[F.col(f"_spans.{name}").alias(f"_{name}") for name in parts])
    names = list(run)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [batch.column(f"_{name}") for name in ("start", "end", "arrived", "kwh")]
            for first in range(0, batch.num_rows, 200):  # a few tariffs at a time, as their runs can be many
                some = range(first, min(first + 200, batch.num_rows))
                found = [find(*[x[i].values.to_numpy(zero_copy_only=False) for x in lists]) for i in some]
                ends = np.cumsum([0, *[len(f[0]) for f in found]]).astype(np.int32)
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)]
                runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, names))
                keys = [batch.column(c).slice(first, len(some)) for c in TARIFF]
                yield pa.RecordBatch.from_arrays([*keys, runs], [*TARIFF, "_runs"])

    text = ", ".join(f"{c} string" for c in TARIFF)
    fields = ", ".join(f"{name}: bigint" for name in names)
    found = tariffs.mapInArrow(read, f"{text}, _runs array<struct<{fields}>>").select(*TARIFF, F.inline("_runs"))
    kinds = {"date": lambda c: F.date_from_unix_date(c.cast("int")), "price": lambda c: (c.cast("decimal(18,0)") * F.lit("0.000001").cast("decimal(6,6)")).cast(PRICE_TYPE)}
    return found.select(*TARIFF, *[kinds[kind](F.col(name)).alias(name) for name, kind in run.items()])


def newest_prices(start: np.ndarray, end: np.ndarray, _: np.ndarray, kwh: np.ndarray) -> list[np.ndarray]:
    """First day, day after the last, and price of every run of days whose newest span has one price."""
    days = np.unique(np.concatenate([start, end]))
    price = np.full(len(days), -1, np.int64)
    for i, j, k in zip(np.searchsorted(days, start).tolist(), np.searchsorted(days, end).tolist(), kwh.tolist()):
        price[i:j] = k
    turns = np.flatnonzero(np.diff(price, prepend=-1))
    held = price[turns] >= 0  # the last turn always ends a run
    return [days[turns][held], days[np.append(turns[1:], 0)][held], price[turns][held]]


def effective_price_timeline(history: DataFrame, n_rows: int = 0) -> DataFrame:
    """One price per tariff and day, as intervals [valid_from, valid_to) of equal price.

    Deliveries overlap and correct each other: on every day the row of the
    newest delivery in force counts. Rows with the same dates are reduced to
    the newest first, so a tariff's list is bounded by the calendar, not by
    how often it was delivered. Its spans are then laid over each other from
    the oldest to the newest, once each.

    Rows move once, to their tariff's task, and are sorted there. ``n_rows``, about how many rows the
    history has, gives more tasks to a large one.
    """
    read = history.select(
        *TARIFF,
        F.col("INV_PBL_RT_START").alias("start"),
        F.col("INV_PBL_RT_END").alias("end"),
        "snapshot_date",
        "source_key",
        "record_no",
        price_number(F.col("PRC_PER_KWH_WH_IVA_PBL_RT")).alias("kwh"),
    )
    # Not a filter: Spark would put that before parsing, and so parse every date and price twice.
    row = F.when((F.col("start") < F.col("end")) & F.col("kwh").isNotNull(), F.struct("snapshot_date", "source_key", "record_no", "kwh"))
    read = read.repartition(max(shuffle_partitions(history), -(-n_rows // TASK_ROWS)), *TARIFF)
    spans = read.groupBy(*TARIFF, "start", "end").agg(F.max(row).alias("row")).where("row is not null")
    spans = spans.withColumn("kwh", F.col("row.kwh")).withColumn("arrived", F.lit(None).cast("date"))
    return runs_per_tariff(spans, "row", newest_prices, {"valid_from": "date", "valid_to": "date", "kwh": "price"})


def monthly_price_index(timeline: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Mean energy price per country, category, charge type and month, and its ratio to the month before.

    A price counts once for every day a tariff held it. ``first`` and ``last``
    are days in the first and last month of the index.
    """
    groups = ["feed_country", "RT", "TP_CHRG"]
    begin = F.greatest("valid_from", F.trunc(F.lit(first), "month"))
    stop = F.least("valid_to", F.add_months(F.trunc(F.lit(last), "month"), 1))
    held = timeline.select(*groups, "kwh", begin.alias("begin"), stop.alias("stop")).where("begin < stop")
    months = F.sequence(F.trunc("begin", "month"), F.trunc(F.date_sub("stop", 1), "month"), F.expr("interval 1 month"))
    held = held.withColumn("month", F.explode(months))
    days = F.datediff(F.least("stop", F.add_months("month", 1)), F.greatest("begin", "month"))
    by_month = (
        held.withColumn("days", days.cast("long"))
        .groupBy(*groups, "month")
        .agg(F.sum("days").alias("tariff_days"), F.sum(F.col("kwh") * F.col("days")).alias("total"))
        .withColumn("avg_kwh", F.col("total").cast("double") / F.col("tariff_days"))
    )
    before = Window.partitionBy(*groups).orderBy("month")  # at most one row a month
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    mean_before = F.when(follows, F.lag("avg_kwh").over(before))
    return by_month.select(
        *groups, "month", "tariff_days", "avg_kwh", F.when(mean_before != 0, F.col("avg_kwh") / mean_before).alias("ratio")
    )


def coverage_gaps(history: DataFrame, last: _dt.date) -> DataFrame:
    """Periods up to ``last`` in which a known tariff has no version in force, from its first day on.

    ``history`` has repaired codes. Rows without both dates or a known supplier are left out. Versions with
    equal dates are merged before a tariff's periods are put in order, so repeats cost nothing there.
    """
    key = ["feed_country", "SPLY_NM", "RT", "TP_CHRG", "CNSMPT"]
    start, end = F.col("INV_PBL_RT_START"), F.col("INV_PBL_RT_END")
    periods = (
        history.where((start < end) & (F.col("SPLY_NM") != config.UNKNOWN_SUPPLIER) & (start <= F.lit(last)))
        .groupBy(*key, start.alias("start"))
        .agg(F.max(end).alias("end"))
    )
    order = Window.partitionBy(*key).orderBy("start")
    after_last = F.date_add(F.lit(last), 1)
    gaps = periods.select(
        *key,
        F.max("end").over(order).alias("gap_from"),
        F.coalesce(F.lead("start").over(order), after_last).alias("gap_to"),
        F.lead("start").over(order).isNull().alias("still_open"),
    )
    return gaps.where("gap_from < gap_to")
