"""Price timelines, closest suppliers and unreadable workbook dates against plain Python."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from tarifflow.operators.suppliers import fuzzy_supplier_match
from tarifflow.operators.timelines import effective_price_timeline, monthly_price_index, newest_prices
from tarifflow.operators.workbooks import date_rejects, normalize_workbook_dates
from tarifflow.plans.convert import Conversion, UnreadableDates, write_conversions

HISTORY = (
    "feed_country string, SPLY_NM_FULL string, RT string, TP_CHRG string, CNSMPT string, snapshot_date date, source_key string,"
    " record_no long, PRC_PER_KWH_WH_IVA_PBL_RT string, INV_PBL_RT_START date, INV_PBL_RT_END date"
)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def history_rows():
    # Made-up tariffs with overlaps, corrections, gaps, empty spans, junk prices and null keys.
    rows = []
    for i in range(60):
        start, length = (i * 37) % 90, (i * 11) % 40 - 3
        price = ["1.5", "2", "$1.50", "n/a", "3"][i % 5]
        rows.append(("gt", None if i % 3 else "ACME", "R", "E", None, day(i % 7), f"f{i % 4}", i, price, day(start), day(start + length)))
    return rows + [("sv", "B", None, "E", "x", day(0), "g", 1, "4", day(5), dt.date(9999, 12, 31))]


def daily_prices(rows, last):
    out = {}
    for r in sorted(rows, key=lambda r: r[5:8]):
        price = {"n/a": None}.get(r[8], r[8].strip("$"))
        if price is not None:
            for n in range((last - dt.date(2024, 1, 1)).days):
                if r[9] <= day(n) < r[10]:
                    out[r[:5], day(n)] = Decimal(price)
    return out


def test_timeline_gives_the_newest_price_of_every_day(spark):
    rows, last = history_rows(), dt.date(2024, 7, 1)
    found = effective_price_timeline(spark.createDataFrame(rows, HISTORY)).collect()
    got = {}
    for r in found:
        for n in range((last - dt.date(2024, 1, 1)).days):
            if r.valid_from <= day(n) < r.valid_to:
                assert (tuple(r[:5]), day(n)) not in got
                got[tuple(r[:5]), day(n)] = r.kwh
    assert got == daily_prices(rows, last)
    ends = {(tuple(r[:5]), r.valid_to): r.kwh for r in found}
    assert all(ends.get((tuple(r[:5]), r.valid_from)) != r.kwh for r in found)  # runs are maximal
    assert max(r.valid_to for r in found) == dt.date(9999, 12, 31)


def test_monthly_index_weighs_prices_by_days(spark):
    rows, last = history_rows(), dt.date(2024, 7, 1)
    timeline = effective_price_timeline(spark.createDataFrame(rows, HISTORY))
    got = {tuple(r[:4]): r for r in monthly_price_index(timeline, dt.date(2024, 1, 1), dt.date(2024, 6, 1)).collect()}
    want = {}
    for (key, d), price in daily_prices(rows, last).items():
        want.setdefault((key[0], key[2], key[3], d.replace(day=1)), []).append(float(price))
    assert got.keys() == want.keys()
    for key, prices in want.items():
        mean = sum(prices) / len(prices)
        before = want.get((*key[:3], (key[3] - dt.timedelta(days=1)).replace(day=1)))
        assert got[key].tariff_days == len(prices)
        assert got[key].avg_kwh == pytest.approx(mean)
        assert got[key].ratio == (pytest.approx(mean * len(before) / sum(before)) if before else None)


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_closest_supplier_whatever_the_block(spark, block):
    texts = spark.createDataFrame([("acme  corp", "Unknown"), ("Volta", "Unknown"), ("Volta", "Unknown"), (None, "Unknown"), ("X", "X")], "SPLY_NM_FULL string, SPLY_NM string")
    entries = spark.createDataFrame([("ACME CORP", "A"), ("Bolta", "B"), ("Nolta", "N")], "full_name string, code string")
    got = sorted(tuple(r) for r in fuzzy_supplier_match(texts, entries, block).collect())
    assert got == [("Volta", "Bolta", "B", 1, False), ("acme  corp", "ACME CORP", "A", 0, True)]
    assert {tuple(r)[1:] for r in fuzzy_supplier_match(texts, entries.limit(0), block).collect()} == {(None,) * 4}


def test_unreadable_dates_are_listed_and_refused_in_strict_mode(spark, tmp_path):
    # Made-up workbook rows; the second workbook has two dates that don't exist.
    rows = spark.createDataFrame(
        [("a.xlsx", 1, {"inicio_tarifa": "2024-01-02", "note": "junk"}), ("b.xlsx", 1, {"inicio_tarifa": "2024-02-30", "fin_tarifa": None}), ("b.xlsx", 2, {"inicio_tarifa": "soon"})],
        "object_key string, row_index int, fields map<string,string>",
    )
    rejects = date_rejects(rows)
    assert sorted(tuple(r) for r in rejects.collect()) == [("b.xlsx", 1, "inicio_tarifa", "2024-02-30"), ("b.xlsx", 2, "inicio_tarifa", "soon")]
    normal, errors = normalize_workbook_dates(rows)
    assert [tuple(r) for r in errors.collect()] == [("b.xlsx", 2)]
    assert normal.where("object_key = 'a.xlsx'").first().fields == {"inicio_tarifa": "01/02/2024", "note": "junk"}
    report = spark.createDataFrame([("gt", "a.xlsx", "a.csv", 1), ("bo", "b.xlsx", "b.csv", 2)], "feed_country string, source_key string, target_key string, rows long")
    lines = spark.createDataFrame([("a.csv", 1, "h"), ("b.csv", 1, "h")], "target_key string, line_no long, line string")
    with pytest.raises(UnreadableDates, match="b.xlsx, row 1, inicio_tarifa: '2024-02-30'"):
        write_conversions(spark, Conversion(report, lines, rejects, None), str(tmp_path), strict=True)
    assert [p.name for p in tmp_path.glob("*.csv")] == ["a.csv"]


def test_many_spans_of_one_tariff_are_laid_over_each_other():
    rng = np.random.default_rng(1)
    start = rng.integers(0, 5000, 20000)
    end, kwh = start + rng.integers(1, 40, 20000), rng.integers(1, 4, 20000)
    want = {}
    for s, e, k in zip(start.tolist(), end.tolist(), kwh.tolist()):
        want |= dict.fromkeys(range(s, e), k)
    first, stop, price = newest_prices(start, end, None, kwh)
    assert {d: k for s, e, k in zip(first.tolist(), stop.tolist(), price.tolist()) for d in range(s, e)} == want
    assert not any((stop[:-1] == first[1:]) & (price[:-1] == price[1:]))


def test_timeline_moves_rows_once(spark, capsys):
    effective_price_timeline(spark.createDataFrame(history_rows(), HISTORY)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
