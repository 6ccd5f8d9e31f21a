"""Price outliers against medians counted by hand, and how often deliveries are read for them."""

from decimal import Decimal

from tarifflow.operators.suppliers import price_outliers, priced_rows
from tarifflow.plans import folder_jobs as jobs


def _lower_median(values):
    return sorted(values)[(len(values) + 1) // 2 - 1]


def test_outliers_match_counted_medians(spark):
    groups = {("bo", "a", None): ["1", "1", "1.1", "1,2", "1.3", "9", "N/A", None], (None, None, None): ["2", "3", "4", "50"], ("gt", "b", "c"): ["7", "7", "7", "8"]}
    rows = [("k", 0, *g, text) for g, texts in groups.items() for text in texts]
    rows = [(k, i, *rest) for i, (k, _, *rest) in enumerate(rows)]
    history = spark.createDataFrame(rows, "source_key string, record_no long, CTRY_CD string, RT string, TP_CHRG string, PRC_PER_KWH_WH_IVA_PBL_RT string")
    want = set()
    for g in groups:
        prices = {r[1]: Decimal(r[5].replace(",", ".")) for r in rows if r[2:5] == g and r[5] not in (None, "N/A")}
        median = _lower_median(prices.values())
        mad = _lower_median([abs(p - median) for p in prices.values()])
        want |= {(i, p, median, mad) for i, p in prices.items() if mad > 0 and abs(p - median) > 5 * mad}
    assert len(want) == 2
    assert {(r.record_no, r.kwh, r.median, r.mad) for r in price_outliers(priced_rows(history)).collect()} == want


def test_deliveries_are_parsed_once(spark, small):
    assert not [f for f in jobs.price_outliers(spark, small).inputFiles() if "delivery_lines" in f]
