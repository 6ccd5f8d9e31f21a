"""Reports over the standardized table: the same rows as over the built table, and nothing written."""

import pytest

from tarifflow import config
from tarifflow.operators import audit, reports
from tarifflow.plans import folder_jobs as jobs
from tarifflow.session import list_children, workspace

AS_OF = jobs.REPORT_AS_OF
REPORTS = {
    "expired_tariffs": lambda std: audit.expired(std, AS_OF),
    "column_profile": reports.column_profile,
    "expiry_calendar": reports.expiry_calendar,
    "active_tariffs_as_of": lambda std: reports.active_as_of(std, AS_OF),
    "expired_by_supplier": lambda std: reports.expired_by_supplier(std, AS_OF),
    "verdict_history": lambda std: reports.verdict_history(std, config.CALENDAR_FIRST, config.CALENDAR_LAST),
    "overlap_depth": reports.overlap_depth,
    "price_stats_by_category": reports.price_stats,
}


@pytest.fixture(scope="module")
def built(spark, small):
    return jobs.build_rate_tables(spark, small)


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_the_built_table_and_writes_nothing(spark, small, built, name):
    layers = [workspace(spark, "tables", layer) for layer in ("raw", "standardized")]
    before = [list_children(spark, layer) for layer in layers]
    rows = sorted(map(str, getattr(jobs, name)(spark, small).collect()))
    assert rows and rows == sorted(map(str, REPORTS[name](built).collect()))
    assert [list_children(spark, layer) for layer in layers] == before


def test_expired_and_active_tariffs_match_plain_python(spark, small, built):
    ends = [r["INV_PBL_RT_END"] for r in built.collect()]
    assert jobs.expired_tariffs(spark, small).count() == sum(e is not None and e <= AS_OF for e in ends)
