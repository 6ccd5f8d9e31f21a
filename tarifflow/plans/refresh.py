"""The whole refresh: convert workbooks, build both tables, register, audit."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarifflow import config
from tarifflow.functions.paths import manifest_columns
from tarifflow.plans.audit import AuditResult, expiry_audit
from tarifflow.plans.build import BuildResult, build_rate_tables
from tarifflow.plans.convert import Conversion, converted_lines, converted_objects, merge_landing, write_conversions
from tarifflow.session import new_run_folder, run_token
from tarifflow.sources.tables import register_table

STEPS = ("convert", "build", "register", "audit")


class RefreshStopped(RuntimeError):
    """Raised when a refresh is told to stop after a step."""


@dataclass
class RefreshResult:
    conversion: Conversion
    build: BuildResult
    audit: AuditResult

    @property
    def verdict(self) -> DataFrame:
        return self.audit.verdict


@dataclass
class RefreshPaths:
    """Where a refresh writes: converted CSVs, both layers, exports and alerts."""

    converted: str
    raw: str
    standardized: str
    exports: str
    alerts: str


def full_refresh(
    spark: SparkSession,
    objects: DataFrame,
    lines: DataFrame,
    cells: DataFrame,
    workbooks: DataFrame,
    directory: DataFrame,
    paths: RefreshPaths,
    as_of: _dt.date,
    label: str = config.DEFAULT_LABEL,
    table: str = config.DEFAULT_TABLE_NAME,
    load_countries: Sequence[str] = config.LOAD_COUNTRIES,
    convert_countries: Sequence[str] = config.CONVERT_COUNTRIES,
    input_paths: Sequence[str] = (),
    stop_after: str | None = None,
) -> RefreshResult:
    """Run the refresh steps in order; a failing step stops the run.

    Converted CSVs join the landing area under their '.csv' key (replacing an
    object of that key) before the build. Every write is a new committed
    version, so a run stopped at any point leaves the previous state visible
    and a rerun ends in the state of one clean run.
    """
    manifest = manifest_columns(objects).where("listed")
    decoded = new_run_folder(spark, "conversions")
    conv = write_conversions(
        spark, converted_lines(manifest, cells, workbooks, convert_countries, work_root=decoded), paths.converted
    )
    new_objects, new_lines = converted_objects(conv, _dt.datetime.now())
    all_objects, all_lines = merge_landing(objects, lines, new_objects, new_lines)
    if stop_after == "convert":
        raise RefreshStopped("stopped after convert")
    build = build_rate_tables(
        spark,
        manifest_columns(all_objects).where("listed"),
        all_lines,
        directory,
        paths.raw,
        paths.standardized,
        load_countries,
        input_paths=input_paths,
    )
    if stop_after == "build":
        raise RefreshStopped("stopped after build")
    register_table(spark, table, build.std_path)
    if stop_after == "register":
        raise RefreshStopped("stopped after register")
    audit = expiry_audit(spark, table, paths.exports, as_of, label)
    if audit.payload is not None:
        audit.payload.write.mode("errorifexists").text(f"{paths.alerts.rstrip('/')}/run={run_token()}")
    return RefreshResult(conv, build, audit)
