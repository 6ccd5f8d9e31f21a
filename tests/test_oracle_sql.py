"""Listing, request and workbook reports against independent DuckDB SQL."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from tarifflow.operators import listing_reports, manifest, requests, workbook_reports
from tarifflow.plans import folder_jobs as jobs

TABLES = ("landing_objects", "delivery_lines", "sheet_cells", "workbook_info", "supplier_directory", "audit_requests", "inbox_listing", "inbox_files")

CASES = {
    "landing_manifest": manifest.LANDING_MANIFEST_SQL,
    "latest_snapshot_per_country": manifest.LATEST_SNAPSHOT_SQL,
    "name_date_rules_disagree": listing_reports.NAME_DATE_RULES_DISAGREE_SQL,
    "landing_inventory_summary": listing_reports.LANDING_INVENTORY_SUMMARY_SQL,
    "delivery_gaps": listing_reports.DELIVERY_GAPS_SQL,
    "delivery_size_check": listing_reports.DELIVERY_SIZE_CHECK_SQL,
    "redelivered_snapshots": listing_reports.REDELIVERED_SNAPSHOTS_SQL,
    "request_log_dedup": requests.REQUEST_LOG_DEDUP_SQL,
    "workbook_sheet_inventory": workbook_reports.SHEET_INVENTORY_SQL,
    "workbook_cell_errors": workbook_reports.CELL_ERRORS_SQL,
}


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_matches_duckdb(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    want = con.execute(CASES[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert multiset(got) == multiset(want)
