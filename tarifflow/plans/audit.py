"""The expiry audit job: verdict, full export of expired rows, and the alert."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarifflow import config
from tarifflow.operators.audit import alert_payload, expired, freshness_verdict
from tarifflow.session import run_token
from tarifflow.sources.tables import export_csv, read_table_by_name


@dataclass
class AuditResult:
    verdict: DataFrame
    verdict_row: dict
    export_path: str
    payload: DataFrame | None


def expiry_audit(
    spark: SparkSession,
    table: str,
    export_root: str,
    as_of: _dt.date,
    label: str = config.DEFAULT_LABEL,
    limit: int = config.ALERT_SAMPLE_LIMIT,
) -> AuditResult:
    """Audit the registered table ``table`` as of ``as_of``.

    Exports every expired row as headed CSV into a new folder per run under
    ``export_root``, computes the verdict, and builds the alert payload only
    for a 200 verdict. A missing table raises.
    """
    std = read_table_by_name(spark, table)
    rows = expired(std, as_of)
    export_path = f"{export_root.rstrip('/')}/run={run_token()}"
    export_csv(rows, export_path)
    verdict = freshness_verdict(rows, as_of, label)
    vrow = verdict.collect()[0].asDict()
    payload = alert_payload(vrow, rows, limit) if vrow["status_code"] == 200 else None
    return AuditResult(verdict, vrow, export_path, payload)
