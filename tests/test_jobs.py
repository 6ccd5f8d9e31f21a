"""Jobs on small landing tables built by the tests, and on the given tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.codes import default_directory
from tarifflow.functions.paths import manifest_columns
from tarifflow.operators import audit, history, reports
from tarifflow.plans import folder_jobs as jobs
from tarifflow.plans.audit import expiry_audit
from tarifflow.plans.build import build_rate_tables
from tarifflow.session import new_run_folder
from tarifflow.sources.tables import read_layer, register_table

OBJ = "object_key string, size_bytes long, last_modified timestamp_ntz, etag string, storage_class string"
LINES = "object_key string, line_no long, line string"
T = dt.datetime(2023, 11, 5, 8, 0)


def landing(spark, files):
    """Made-up deliveries for the tests: {key: [lines]}."""
    objs, lines = [], []
    for key, text in files.items():
        objs.append((key, sum(len(l.encode()) + 1 for l in text), T, "e" * 32, "STANDARD"))
        lines += [(key, i + 1, l) for i, l in enumerate(text)]
    return spark.createDataFrame(objs, OBJ), spark.createDataFrame(lines, LINES)


FULL = ",".join(config.EXPECTED_HEADER)


def sample_files():
    # Made-up tariff rows: a reversed header, a missing column, an extra
    # column, an older snapshot and an unreadable file-name date.
    rev = ",".join(reversed(config.EXPECTED_HEADER))
    no_pot = ",".join(c for c in config.EXPECTED_HEADER if c != "precio_potencia")
    return {
        "sftp/public_rates_bo/up-a/public_rate_bo_20231001.csv": [FULL, "10/01/2023,Bolivia,OLD,,,,,,,,"],
        "sftp/public_rates_bo/up-b/public_rate_bo_20231101.csv": [
            FULL,
            "11/01/2023,Bolivia,COMPAÑIA ELECTRICA SUCRE S A,General 1,Energia,0-300,0.9,45.1,12.5,10/01/2023,10/31/2023",
            "11/01/2023,Bolivia,COMPAÑIA ELECTRICA SUCRE S A,General 1,Energia,0-300,0.9,45.1,12.5,10/01/2023,10/31/2023",
        ],
        "sftp/public_rates_hn/up-c/public_rate_hn_20231015.csv": [
            no_pot,
            "10/15/2023,Honduras,ENEE,R,E,,0.1,1,10/01/2023,11/01/2023",
        ],
        "sftp/public_rates_gt/up-d/public_rate_gt_20231105.csv": [
            rev,
            "12/31/2023,10/01/2023,1,2,3,4,E,R,EMPRESA ELECTRICA DE GUATEMALA SA,Guatemala,11/05/2023",
        ],
        "sftp/public_rates_sv/up-e/public_rate_sv_20231103.csv": [
            FULL + ",nota",
            '11/03/2023,El Salvador,CAESS S A DE C V,R,E,1,2,3,4,10/01/2023,,"nota, con coma"',
        ],
        "sftp/public_rates_sv/up-f/public_rate_sv_20231341.csv": [FULL, "x,y,z,,,,,,,,"],
    }


@pytest.fixture(scope="module")
def built(spark):
    objs, lines = landing(spark, sample_files())
    root = new_run_folder(spark, "test-build")
    return build_rate_tables(
        spark,
        manifest_columns(objs).where("listed"),
        lines,
        default_directory(spark),
        f"{root}/raw",
        f"{root}/std",
    )


def test_build_aligns_by_name(built):
    raw = built.raw
    assert raw.columns == list(config.EXPECTED_HEADER) + ["nota"]
    rows = {r["proveedor"]: r.asDict() for r in raw.collect()}
    assert raw.count() == 5  # repeats kept, older snapshot ignored
    assert rows["EMPRESA ELECTRICA DE GUATEMALA SA"]["fin_tarifa"] == "12/31/2023"
    assert rows["ENEE"]["precio_potencia"] is None
    assert rows["CAESS S A DE C V"]["nota"] == "nota, con coma"
    assert [d.object_key for d in built.deliveries.skipped.collect()] == ["sftp/public_rates_sv/up-f/public_rate_sv_20231341.csv"]


def test_standardized_values(built):
    std = built.standardized
    assert std.columns == list(config.STANDARD_COLUMNS[:-1]) + ["nota", "SPLY_NM"]
    by = {r["SPLY_NM_FULL"]: r for r in std.collect()}
    assert by["EMPRESA ELECTRICA DE GUATEMALA SA"]["SPLY_NM"] == "EEGSA"
    assert by["EMPRESA ELECTRICA DE GUATEMALA SA"]["CTRY_CD"] == "GT"
    assert by["CAESS S A DE C V"]["INV_PBL_RT_END"] is None
    assert by["COMPAÑIA ELECTRICA SUCRE S A"]["SPLY_NM"] == "CESSA"
    assert by["ENEE"]["INV_PBL_RT_END"] == dt.date(2023, 11, 1)


def test_missing_country_fails(spark):
    files = {k: v for k, v in sample_files().items() if "_hn_" not in k}
    objs, lines = landing(spark, files)
    root = new_run_folder(spark, "test-build")
    with pytest.raises(ValueError, match="hn"):
        build_rate_tables(spark, manifest_columns(objs).where("listed"), lines, default_directory(spark), f"{root}/r", f"{root}/s")


def test_verdicts(spark, built):
    register_table(spark, "test_rates", built.std_path)
    root = new_run_folder(spark, "test-audit")
    on_day = expiry_audit(spark, "test_rates", root, dt.date(2023, 10, 31), "X")
    assert on_day.verdict_row == {"status_code": 200, "message": "X OUT OF DATE", "expired_rows": 2}
    assert on_day.payload is not None
    early = expiry_audit(spark, "test_rates", root, dt.date(2023, 1, 1), "X")
    assert early.verdict_row == {"status_code": 204, "message": "X UP TO DATE", "expired_rows": 0}
    assert early.payload is None
    assert on_day.export_path != early.export_path
    with pytest.raises(LookupError):
        expiry_audit(spark, "no_such_table", root, dt.date(2023, 1, 1))


def test_alert_payload_order(spark, built):
    import json

    std = built.standardized
    v = {"status_code": 200, "message": "X OUT OF DATE", "expired_rows": 4}
    rows = json.loads(audit.alert_payload(v, audit.expired(std, dt.date(2023, 12, 31)), limit=3).collect()[0][0])["rows"]
    assert len(rows) == 3
    assert [r["INV_PBL_RT_END"] for r in rows] == ["2023-10-31", "2023-10-31", "2023-11-01"]
    assert "RPRT_DT" in rows[0] and rows[0]["PRC_PER_KW_WH_IVA_POT"] == "45.1"


def test_expiry_filter_is_pushed_to_scan(spark, built):
    plan = audit.expired(built.standardized, dt.date(2023, 1, 1))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "INV_PBL_RT_END" in plan


def test_standardizing_uses_no_python(built):
    plan = built.standardized._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_refresh_fails_without_workbook(spark, small):
    # The smallest folder has no Guatemala workbook: conversion must name it.
    with pytest.raises(ValueError, match="gt"):
        jobs._refresh(spark, small)


def test_rerun_replaces_not_appends(spark, data_root):
    folder = f"{data_root}/sf0.01"
    base = new_run_folder(spark, "test-refresh")
    try:
        jobs._refresh(spark, folder, stop_after="build", base=base)
    except Exception as e:
        assert type(e).__name__ == "RefreshStopped"
    first = jobs._refresh(spark, folder, base=base)
    again = jobs._refresh(spark, folder, base=base)
    assert first.audit.verdict_row == again.audit.verdict_row
    std = read_layer(spark, f"{base}/standardized")
    assert std.count() == first.build.standardized.count()


def test_versions_match_brute_force(spark, small):
    _, deliveries, _, _, hist = jobs._history_parts(spark, small)
    got = history.tariff_versions(hist, deliveries).toPandas()
    h = hist.toPandas()
    key = list(config.TARIFF_KEY)
    val = list(config.TARIFF_VALUE)
    order = deliveries.select("feed_country", "object_key", "name_date").toPandas().sort_values(["feed_country", "name_date", "object_key"])
    expected = 0
    for c, ds in order.groupby("feed_country"):
        seq = list(ds["object_key"])
        per = {}
        for i, k in enumerate(seq):
            part = h[h["source_key"] == k].sort_values("record_no")
            for _, r in part.iterrows():
                per.setdefault(tuple(None if (x != x) else x for x in r[key]), {})[i] = tuple(r[val])
        for vals in per.values():
            prev_i, prev_v = None, None
            for i in sorted(vals):
                if prev_i is None or i != prev_i + 1 or repr(vals[i]) != repr(prev_v):
                    expected += 1
                prev_i, prev_v = i, vals[i]
    assert len(got) == expected


def test_verdict_history_matches_direct_counts(spark, built):
    std = built.standardized
    got = {r["day"]: r["expired_rows"] for r in reports.verdict_history(std, dt.date(2023, 10, 30), dt.date(2023, 11, 2)).collect()}
    for day, n in got.items():
        assert n == std.where(F.col("INV_PBL_RT_END") <= F.lit(day)).count()
