"""Past verdicts and repaired codes against plain Python over the whole history."""

import datetime as dt
from collections import Counter

from tarifflow.operators.repair import repair_codes
from tarifflow.plans import folder_jobs as jobs


def test_replay_matches_counting_every_day(spark, odd):
    rows = {}
    for r in jobs.standardize_all_deliveries(spark, odd).select("source_key", "INV_PBL_RT_END").collect():
        rows.setdefault(r.source_key, []).append(r.INV_PBL_RT_END)
    inputs = {}
    for r in jobs.refresh_inputs_by_arrival(spark, odd).collect():
        inputs.setdefault(r.day, []).append(r.object_key)
    found = {r.day: r for r in jobs.replay_daily_refreshes(spark, odd).collect()}
    assert len(found) == 731
    for day, r in found.items():
        ends = [end for key in inputs.get(day, []) for end in rows.get(key, [])]
        expired = sum(end is not None and end <= day for end in ends)
        verdict = (200, "PUBLIC_RATES OUT OF DATE") if expired else (204, "PUBLIC_RATES UP TO DATE")
        assert tuple(r) == (day, *verdict, expired, len(ends))
    assert found[dt.date(2023, 1, 1)].table_rows == 0 or inputs[dt.date(2023, 1, 1)]


def test_codes_are_filled_in_but_never_changed(spark):
    texts = [
        ("BO", "Bolivia", "X", "S"), (None, " bolivia\t", "X", "Unknown"), (None, "sv", None, "Unknown"), (None, "EL  SALVADOR", "Y", "Unknown"),
        (None, "salvador", "Y", "S"), (None, None, "X", "Unknown"), (None, "Panamá", "Z", "Unknown"),
    ]
    columns = {"CTRY_CD": 0, "raw_pais": 1, "SPLY_NM_FULL": 2, "SPLY_NM": 3}
    schema = "source_key string, feed_country string, snapshot_date date, record_no long, RPRT_DT date, CTRY_CD string, SPLY_NM_FULL string, RT string, TP_CHRG string, CNSMPT string, PRC_PER_KWH_WH_IVA_PBL_RT string, PRC_PER_KW_WH_IVA_POT string, PRC_PER_TRF_CHRG string, INV_PBL_RT_START date, INV_PBL_RT_END date, SPLY_NM string, raw_pais string"
    names = [c.split()[0] for c in schema.split(", ")]
    rows = [[n if c == "record_no" else t[columns[c]] if c in columns else None for c in names] for n, t in enumerate(texts)]
    clusters = spark.createDataFrame([("X", "c", "CX"), ("Y", "c", None)], "name string, cluster string, code string")
    out = repair_codes(spark.createDataFrame(rows, schema), clusters).orderBy("record_no").collect()
    assert [(r.CTRY_CD, r.SPLY_NM, r.country_repaired, r.supplier_repaired) for r in out] == [
        ("BO", "S", False, False), ("BO", "CX", True, True), ("SV", "Unknown", True, False), (None, "Unknown", False, False),
        ("SV", "S", True, False), (None, "CX", False, True), (None, "Unknown", False, False),
    ]


def test_repaired_history_keeps_every_row(spark, odd):
    before = jobs.standardize_all_deliveries(spark, odd).collect()
    after = jobs.repair_history_codes(spark, odd).collect()
    plain = Counter((r.source_key, r.record_no, r.SPLY_NM_FULL, r.RT, r.INV_PBL_RT_END) for r in before)
    assert plain == Counter((r.source_key, r.record_no, r.SPLY_NM_FULL, r.RT, r.INV_PBL_RT_END) for r in after)
    old = {(r.source_key, r.record_no): r for r in before}
    for r in after:
        was = old[r.source_key, r.record_no]
        assert r.country_repaired == (r.CTRY_CD != was.CTRY_CD) and r.supplier_repaired == (r.SPLY_NM != was.SPLY_NM)
        assert was.CTRY_CD in (None, r.CTRY_CD) and was.SPLY_NM in ("Unknown", r.SPLY_NM)
