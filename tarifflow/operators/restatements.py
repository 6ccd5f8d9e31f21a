"""Prices of past days that later deliveries changed, and what bills cost under the prices in force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.functions.prices import price_number
from tarifflow.operators.csv_records import same_key
from tarifflow.operators.timelines import TARIFF, runs_per_tariff

DAILY_TOTAL = "decimal(38,6)"


def changed_prices(start: np.ndarray, end: np.ndarray, arrived: np.ndarray, kwh: np.ndarray) -> list[np.ndarray]:
    """Runs of earlier days whose price changed on an arrival date: that date, first day, day after the last, both prices.

    Each piece of the calendar remembers its newest span so far. An arrival looks only at the pieces that it covers.
    """
    days = np.unique(np.concatenate([start, end, arrived]))
    first, stop = np.searchsorted(days, start), np.searchsorted(days, end)
    newest = np.full(len(days), -1)
    price = np.append(kwh, -1)  # place -1: no price yet
    order = np.argsort(arrived, kind="stable")
    found = [np.empty((5, 0), np.int64)]
    for spans in np.split(order, np.flatnonzero(np.diff(arrived[order])) + 1):
        today = arrived[spans[0]]
        low, high = first[spans].min(), stop[spans].max()
        old = price[newest[low:high]]
        for i in spans.tolist():
            covered = newest[first[i] : stop[i]]
            np.maximum(covered, i, out=covered)
        new = price[newest[low:high]]
        changed = (old >= 0) & (old != new) & (days[low:high] < today)
        if changed.any():
            before = np.zeros(len(old), bool)
            before[1:] = changed[:-1] & (old[1:] == old[:-1]) & (new[1:] == new[:-1])
            begins = np.flatnonzero(changed & ~before)
            after = np.append(before[1:] & changed[1:], False)
            ends = np.flatnonzero(changed & ~after)
            found.append(np.stack([np.full(len(begins), today), days[low + begins], days[low + ends + 1], old[begins], new[begins]]))
    return list(np.concatenate(found, axis=1))


def price_restatements(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Known energy prices of past days that a newly arrived delivery changed.

    ``arrivals`` (source_key, arrived) dates each delivery of ``history``. One row per tariff, arrival date and
    run of days [valid_from, valid_to) whose price was ``old_kwh`` before that date and is ``new_kwh`` since.

    Each tariff replays its arrivals one by one, so the work follows the deliveries and the changes found.
    """
    row = F.struct("snapshot_date", "source_key", "record_no", price_number(F.col("PRC_PER_KWH_WH_IVA_PBL_RT")).alias("kwh"))
    start, end = F.col("INV_PBL_RT_START"), F.col("INV_PBL_RT_END")
    dated = arrivals.select(F.col("source_key").alias("_listed"), "arrived")
    priced = (
        history.join(F.broadcast(dated), same_key(F.col("source_key"), F.col("_listed")))
        .select(*TARIFF, start.alias("start"), end.alias("end"), "arrived", row.alias("row"))
        .where((F.col("start") < F.col("end")) & F.col("row.kwh").isNotNull())
    )
    spans = priced.groupBy(*TARIFF, "start", "end", "arrived").agg(F.max("row").alias("row"))
    spans = spans.withColumn("kwh", F.col("row.kwh"))
    run = {"arrived": "date", "valid_from": "date", "valid_to": "date", "old_kwh": "price", "new_kwh": "price"}
    return runs_per_tariff(spans, "row", changed_prices, run)


def expected_costs(bills: DataFrame, timeline: DataFrame) -> DataFrame:
    """What each bill should cost: its energy, used evenly over its days, at the price of each day.

    ``bills`` has the columns that tell tariffs apart, ``first_day``, ``last_day`` and ``energy`` (kWh), and any
    others. Added are ``priced_days``, the days on which the tariff has a price in ``timeline``, and
    ``expected_cost``, which is NULL if there are none. Days without a price cost nothing. A tariff's
    prices travel as one list, so each bill moves once and stays one row.
    """
    same = [F.col(f"bill.{c}").eqNullSafe(F.col(f"tariff.{c}")) for c in TARIFF]
    prices = timeline.groupBy(*TARIFF).agg(F.collect_list(F.struct("valid_from", "valid_to", "kwh")).alias("_prices"))
    joined = bills.alias("bill").join(prices.alias("tariff"), same, "left").select("bill.*", "tariff._prices")
    stop = F.date_add("last_day", 1)
    shares = F.transform(
        F.filter(F.coalesce("_prices", F.array()), lambda p: (p["valid_from"] < stop) & (p["valid_to"] > F.col("first_day"))),
        lambda p: F.struct(F.datediff(F.least(p["valid_to"], stop), F.greatest(p["valid_from"], "first_day")).alias("days"), p["kwh"].alias("kwh")),
    )
    total = F.aggregate("_shares", F.lit(0).cast(DAILY_TOTAL), lambda sum_, s: (sum_ + s["kwh"] * s["days"]).cast(DAILY_TOTAL))
    length = F.datediff(stop, F.col("first_day"))
    return (
        joined.withColumn("_shares", shares)
        .withColumn("priced_days", F.aggregate("_shares", F.lit(0), lambda n, s: n + s["days"]))
        .withColumn("expected_cost", F.when(F.col("priced_days") > 0, F.col("energy") / length * total.cast("double")))
        .drop("_prices", "_shares")
    )
