"""Restated prices, bill costs and the merged table of current tariffs against plain Python and full rebuilds."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tarifflow.functions.paths import manifest_columns
from tarifflow.operators.history import current_tariffs, delivery_history
from tarifflow.operators.restatements import expected_costs, price_restatements
from tarifflow.plans.upsert import upsert_current_tariffs
from tarifflow.session import list_children
from tarifflow.sources.landing import landing

HISTORY = (
    "feed_country string, SPLY_NM_FULL string, RT string, TP_CHRG string, CNSMPT string, snapshot_date date, source_key string,"
    " record_no long, PRC_PER_KWH_WH_IVA_PBL_RT string, INV_PBL_RT_START date, INV_PBL_RT_END date"
)
DAYS = 80


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def prices_by_day(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r[5:8]):
        for n in range((r[9] - day(0)).days, min((r[10] - day(0)).days, DAYS)):
            out[r[:5], n] = float(r[8])
    return out


@pytest.mark.parametrize("seed", range(3))
def test_restated_days_match_a_daily_comparison(spark, seed):
    # Made-up deliveries: some arrive late or on the same day, tariffs have null keys and open ends.
    rng = random.Random(seed)
    arrivals = {f"f{i}": rng.randrange(5, DAYS) // 6 * 6 for i in range(9)}
    rows = []
    for i in range(70):
        start, source = rng.randrange(60), f"f{rng.randrange(9)}"
        end = dt.date(9999, 12, 31) if i % 9 == 0 else day(start + rng.randrange(30))
        rows.append((rng.choice(["gt", "bo"]), None, "R", "E", rng.choice(["x", None]), day(int(source[1:]) // 2), source, i, str(rng.randrange(1, 4)), day(start), end))
    want = {}
    for a in sorted(set(arrivals.values())):
        old = prices_by_day([r for r in rows if arrivals[r[6]] < a])
        new = prices_by_day([r for r in rows if arrivals[r[6]] <= a])
        want |= {(key, a, n): (old[key, n], new[key, n]) for key, n in old if n < a and old[key, n] != new[key, n]}
    dated = spark.createDataFrame([(k, day(n)) for k, n in arrivals.items()], "source_key string, arrived date")
    found = price_restatements(spark.createDataFrame(rows, HISTORY), dated).collect()
    got = {}
    for r in found:
        for n in range((r.valid_from - day(0)).days, (r.valid_to - day(0)).days):
            place = (tuple(r[:5]), (r.arrived - day(0)).days, n)
            assert place not in got
            got[place] = (float(r.old_kwh), float(r.new_kwh))
    assert want and got == want
    ends = {(tuple(r[:5]), r.arrived, r.valid_to, r.old_kwh, r.new_kwh) for r in found}
    assert not any((tuple(r[:5]), r.arrived, r.valid_from, r.old_kwh, r.new_kwh) in ends for r in found)  # runs are maximal


def test_restatements_never_multiply_rows_by_pieces_of_the_calendar(spark):
    dated = spark.createDataFrame([], "source_key string, arrived date")
    plan = price_restatements(spark.createDataFrame([], HISTORY), dated)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode(" not in plan


def test_bills_cost_the_price_of_each_day(spark):
    # Made-up bills of 300 kWh over 30 days; the second tariff has a null name, the last one no price at all.
    tariff = "feed_country string, SPLY_NM_FULL string, RT string, TP_CHRG string, CNSMPT string"
    a, b, c = ("gt", "A", "R", "E", "x"), ("gt", None, "R", "E", None), ("gt", "C", "R", "E", "x")
    timeline = spark.createDataFrame(
        [(*a, day(0), day(10), "1.5"), (*a, day(20), dt.date(9999, 12, 31), "2"), (*b, day(5), day(6), "4")],
        f"{tariff}, valid_from date, valid_to date, kwh string",
    ).withColumn("kwh", F.col("kwh").cast("decimal(18,6)"))
    bills = spark.createDataFrame([(n, *t, day(0), day(29), 300.0) for n, t in enumerate([a, a, b, c])], f"id int, {tariff}, first_day date, last_day date, energy double")
    got = {r.id: (r.priced_days, r.expected_cost) for r in expected_costs(bills, timeline).collect()}
    assert got == {0: (20, pytest.approx(350)), 1: (20, pytest.approx(350)), 2: (1, pytest.approx(40)), 3: (0, None)}


def test_merged_current_tariffs_equal_a_rebuild(spark, odd, tmp_path):
    land, root = landing(spark, odd), str(tmp_path)
    listing = land.objects
    keys = [r[0] for r in land.manifest.where("format = 'csv' and feed_country is not null").select("object_key").orderBy("last_modified").collect()]

    def load(objects):
        manifest = manifest_columns(objects).where("listed")
        table = upsert_current_tariffs(spark, manifest, land.lines, land.directory, root, bucket_rows=40)
        full = current_tariffs(delivery_history(manifest, land.lines, land.directory))
        assert sorted(map(str, table.collect())) == sorted(map(str, full.select(table.columns).collect()))
        return len(list_children(spark, f"{root}/data"))

    assert load(listing.where(~F.col("object_key").isin(keys[-2:]))) == 1
    assert load(listing) == 2
    assert load(listing) == 2  # nothing new, nothing written
    changed = listing.withColumn("etag", F.when(F.col("object_key") == keys[0], "other").otherwise(F.col("etag")))
    assert load(changed) == 3
    assert load(changed.where(F.col("object_key") != keys[-1])) == 4  # older rows come back
