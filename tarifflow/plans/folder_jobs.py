"""Every job of the library, run over a folder of landing tables with defaults.

Each function takes ``(spark, folder)``: the folder holds the landing tables
(``landing_objects``, ``delivery_lines``, ``sheet_cells``, ``workbook_info``,
``supplier_directory``, ``audit_requests``) as Parquet. Jobs that write
tables write them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.dates import as_of_date
from tarifflow.operators import audit as audit_ops
from tarifflow.operators import history as history_ops
from tarifflow.operators import listing_reports, quality, reports, workbook_reports
from tarifflow.operators import requests as requests_ops
from tarifflow.operators import full_history, repair, replay, restatements, suppliers, timelines
from tarifflow.operators import workbooks as workbook_ops
from tarifflow.plans import convert, incremental, refresh, upsert
from tarifflow.operators.csv_records import dealt, headers_and_data, with_header
from tarifflow.operators.csv_records import parse_delivery_csv as parse_lines
from tarifflow.operators.manifest import landing_manifest as manifest_of
from tarifflow.operators.manifest import latest_snapshots, require_countries
from tarifflow.operators.standardize import standardize_rows as standardize_raw
from tarifflow.operators.standardize import union_by_name as union_records
from tarifflow.plans.audit import expiry_audit as run_audit
from tarifflow.plans.build import BuildResult, build_rate_tables as run_build, choose_latest
from tarifflow.session import new_run_folder, run_token, workspace
from tarifflow.sources.landing import landing, read_table
from tarifflow.sources.tables import export_csv, publish_layer, read_export_csv, read_layer, register_table, restore_version
from tarifflow.streaming import jobs as streaming

# Audit date of the reports that take one and have no natural default.
REPORT_AS_OF = config.CALENDAR_LAST

# Name that shows a chosen version of the standardized table.
VERSIONED_TABLE = f"{config.DEFAULT_TABLE_NAME}_versions"

# New files that one batch of a stream takes, in bytes.
STREAM_BATCH_BYTES = 512 << 20


def _build(spark: SparkSession, folder: str) -> BuildResult:
    land = landing(spark, folder)
    return run_build(
        spark,
        land.manifest,
        land.lines,
        land.directory,
        raw_root=workspace(spark, "tables", "raw"),
        std_root=workspace(spark, "tables", "standardized"),
        input_paths=[folder],
    )


# --- listing -----------------------------------------------------------------


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The landing listing as a manifest with feed country, format and name dates."""
    return manifest_of(landing(spark, folder).objects)


def latest_snapshot_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each default country's newest CSV delivery by the date in its file name."""
    land = landing(spark, folder)
    chosen = latest_snapshots(land.manifest, config.LOAD_COUNTRIES)
    require_countries(chosen.collect(), config.LOAD_COUNTRIES, "CSV delivery")
    return chosen


# --- parsing and the table build ---------------------------------------------


def parse_delivery_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered CSV object parsed into records keyed by its header names."""
    return parse_lines(landing(spark, folder).lines)


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The newest deliveries of the default countries stacked by column name."""
    land = landing(spark, folder)
    d = choose_latest(land.manifest, land.lines, config.LOAD_COUNTRIES)
    return union_records(d.records, d.headers)


def standardize_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The union of the newest deliveries, renamed, date-parsed and coded."""
    land = landing(spark, folder)
    d = choose_latest(land.manifest, land.lines, config.LOAD_COUNTRIES)
    return standardize_raw(union_records(d.records, d.headers), land.directory)


def build_rate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw and standardized tables; return the standardized rows."""
    return _build(spark, folder).standardized


def register_rate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build, then register the standardized table by name and read it back."""
    b = _build(spark, folder)
    return register_table(spark, config.DEFAULT_TABLE_NAME, b.std_path)


def expired_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized tariffs whose end date has arrived by the report date."""
    return audit_ops.expired(standardize_rows(spark, folder), REPORT_AS_OF)


def expiry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build and register the table, then audit it as of today (fixed per run)."""
    b = _build(spark, folder)
    register_table(spark, config.DEFAULT_TABLE_NAME, b.std_path)
    res = run_audit(
        spark,
        config.DEFAULT_TABLE_NAME,
        workspace(spark, "exports", "expired"),
        as_of_date(None),
    )
    if res.payload is not None:
        res.payload.write.mode("errorifexists").text(workspace(spark, "alerts", run_token()))
    return res.verdict


def alert_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON alert of an out-of-date verdict on the report date (no row for 204)."""
    std = _build(spark, folder).standardized
    verdict = audit_ops.freshness_verdict(std, REPORT_AS_OF).collect()[0].asDict()
    return audit_ops.alert_payload(verdict, audit_ops.expired(std, REPORT_AS_OF))


def export_expired_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all expired tariffs as headed CSV in a new folder; read them back."""
    std = _build(spark, folder).standardized
    target = new_run_folder(spark, "exports", "expired")
    export_csv(audit_ops.expired(std, REPORT_AS_OF), target)
    return read_export_csv(spark, target, std.schema)


# --- reports over the standardized table -------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values of each standardized column."""
    return reports.column_profile(standardize_rows(spark, folder))


def expiry_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized tariffs per country and month of their end date."""
    return reports.expiry_calendar(standardize_rows(spark, folder))


def active_tariffs_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized tariffs in force on the report date."""
    return reports.active_as_of(standardize_rows(spark, folder), REPORT_AS_OF)


def expired_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Expired, undated and total tariffs per country and supplier code."""
    return reports.expired_by_supplier(standardize_rows(spark, folder), REPORT_AS_OF)


def verdict_history(spark: SparkSession, folder: str) -> DataFrame:
    """The audit verdict for each day of the default calendar."""
    return reports.verdict_history(standardize_rows(spark, folder), config.CALENDAR_FIRST, config.CALENDAR_LAST)


def overlap_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Tariff keys whose validity intervals overlap, by the deepest overlap."""
    return reports.overlap_depth(standardize_rows(spark, folder))


def price_stats_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Energy price statistics per country, category and charge type."""
    return reports.price_stats(standardize_rows(spark, folder))


# --- listing reports ---------------------------------------------------------


def name_date_rules_disagree(spark: SparkSession, folder: str) -> DataFrame:
    """Objects whose two file-name date rules give different dates."""
    return listing_reports.name_date_rules_disagree(landing(spark, folder).manifest.where("listed"))


def unconverted_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks that never reach the tables, with the reason."""
    m = manifest_of(landing(spark, folder).objects)
    return listing_reports.unconverted_workbooks(m, config.CONVERT_COUNTRIES)


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that arrived over a week late or after a newer one."""
    return listing_reports.late_deliveries(manifest_of(landing(spark, folder).objects))


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than 31 days between consecutive snapshot dates per country."""
    return listing_reports.delivery_gaps(manifest_of(landing(spark, folder).objects))


def stale_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Countries whose newest arrived snapshot is over 35 days old on the report date."""
    return listing_reports.stale_feeds(
        manifest_of(landing(spark, folder).objects), REPORT_AS_OF, config.LOAD_COUNTRIES
    )


def snapshot_in_force_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """For each country and calendar day, the delivery chosen by name date."""
    return listing_reports.snapshot_in_force_by_day(
        manifest_of(landing(spark, folder).objects),
        config.LOAD_COUNTRIES,
        config.CALENDAR_FIRST,
        config.CALENDAR_LAST,
    )


def refresh_inputs_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """For each country and day, the delivery a daily refresh actually found."""
    return listing_reports.refresh_inputs_by_arrival(
        manifest_of(landing(spark, folder).objects),
        config.LOAD_COUNTRIES,
        config.CALENDAR_FIRST,
        config.CALENDAR_LAST,
    )


def landing_inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Objects, bytes and dates per country folder and file format."""
    return listing_reports.landing_inventory_summary(landing(spark, folder).objects)


def ignored_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects no job would read, with every reason."""
    return listing_reports.ignored_objects(landing(spark, folder).objects)


def redelivered_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots delivered more than once, whether the copies are identical, and the winner."""
    return listing_reports.redelivered_snapshots(landing(spark, folder).objects)


def delivery_size_check(spark: SparkSession, folder: str) -> DataFrame:
    """Listed sizes against delivered bytes, to find truncated uploads."""
    land = landing(spark, folder)
    return listing_reports.delivery_size_check(
        land.objects, land.lines, read_table(spark, folder, "inbox_listing"), read_table(spark, folder, "inbox_files")
    )


# --- delivery history ----------------------------------------------------------


def _history_parts(spark: SparkSession, folder: str, keep_raw: tuple[str, ...] = ()):
    land = landing(spark, folder)
    deliveries, headers, records = history_ops.delivery_records(land.manifest.where("listed"), land.lines)
    hist = history_ops.standardize_history(deliveries, records, land.directory, keep_raw)
    return land, deliveries, headers, records, hist


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return _history_parts(spark, folder)[-1]


def _history_by(spark: SparkSession, folder: str, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The deliveries, and their history dealt out by ``keys`` for jobs that group all of it by them."""
    land, deliveries, _, _, hist = _history_parts(spark, folder)
    return deliveries, dealt(hist, land.lines.count(), *keys)


def _stored_history(spark: SparkSession, folder: str, keep_raw: tuple[str, ...] = ()):
    """The history written once and read back, for jobs that pass over it repeatedly."""
    land, deliveries, headers, records, hist = _history_parts(spark, folder, keep_raw)
    path = publish_layer(spark, hist, workspace(spark, "tables", "history"))
    return land, spark.read.parquet(path)


def _first_half(manifest: DataFrame) -> DataFrame:
    """Objects that arrived up to the median arrival."""
    arrival = F.unix_micros(F.col("last_modified").cast("timestamp"))
    return manifest.where(arrival <= F.lit(manifest.agg(F.percentile_approx(arrival, 0.5)).first()[0]))


def standardize_all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize every CSV delivery ever received into the history table."""
    hist = _history(spark, folder)
    path = publish_layer(spark, hist, workspace(spark, "tables", "history"))
    return spark.read.parquet(path)


def current_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    """The latest row of every tariff key: the first half of the deliveries, then the others merged in by key."""
    land = landing(spark, folder)
    state = new_run_folder(spark, "tables", "current")
    upsert.upsert_current_tariffs(spark, _first_half(land.manifest), land.lines, land.directory, state)
    return upsert.upsert_current_tariffs(spark, land.manifest, land.lines, land.directory, state)


def tariff_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Validity-dated versions of each tariff across consecutive deliveries."""
    deliveries, hist = _history_by(spark, folder, config.TARIFF_KEY)
    return history_ops.tariff_versions(hist, deliveries)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Tariffs added, removed or changed against the country's previous delivery."""
    deliveries, hist = _history_by(spark, folder, config.TARIFF_KEY)
    return history_ops.snapshot_diff(hist, deliveries)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Energy price changes between consecutive deliveries of a country."""
    deliveries, hist = _history_by(spark, folder, config.TARIFF_KEY)
    return history_ops.price_changes(hist, deliveries)


def _timeline(spark: SparkSession, folder: str) -> DataFrame:
    land, _, _, _, hist = _history_parts(spark, folder)
    return timelines.effective_price_timeline(hist, land.lines.count())


def effective_price_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """One energy price per tariff and day over all deliveries, as date intervals; writes the table."""
    return spark.read.parquet(publish_layer(spark, _timeline(spark, folder), workspace(spark, "tables", "price_timeline")))


def monthly_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """How average energy prices move from month to month in 2023 and 2024."""
    return timelines.monthly_price_index(_timeline(spark, folder), _dt.date(2023, 1, 1), _dt.date(2024, 12, 1))


def price_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Energy prices of past days that a later delivery changed."""
    land, _, _, _, hist = _history_parts(spark, folder)
    arrivals = land.manifest.select(F.col("object_key").alias("source_key"), F.to_date("last_modified").alias("arrived"))
    return restatements.price_restatements(hist, arrivals)


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery's header against the expected column list."""
    _, deliveries, headers, _, _ = _history_parts(spark, folder)
    return quality.header_drift(deliveries, headers)


def header_names_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Every header name that arrived, with when, how often and from where."""
    _, deliveries, headers, _, _ = _history_parts(spark, folder)
    return quality.header_names_seen(deliveries, headers)


def csv_structure_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Records with too few or too many fields, and files ending inside quotes."""
    lines = landing(spark, folder).lines
    headers, data = headers_and_data(lines)
    return quality.csv_structure_errors(headers, data)


def text_hygiene_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line endings, BOMs, padded fields, non-NFC text and multi-line records per object."""
    lines = landing(spark, folder).lines
    headers, data = headers_and_data(lines)
    return quality.text_hygiene(lines, with_header(data, headers))


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split the history into valid rows and a quarantine with failed checks."""
    hist = quality.with_reasons(_history(spark, folder))
    staged = publish_layer(spark, hist, workspace(spark, "tables", "checked_history"))
    checked = spark.read.parquet(staged)
    publish_layer(spark, checked.where(F.size("reasons") == 0).drop("reasons"), workspace(spark, "tables", "valid"))
    bad = checked.where(F.size("reasons") > 0).select(
        *config.STANDARD_COLUMNS, "source_key", "record_no", "reasons"
    )
    path = publish_layer(spark, bad, workspace(spark, "tables", "quarantine"))
    return spark.read.parquet(path)


def unknown_supplier_names(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier texts that map to no code, to grow the dictionary."""
    return quality.unknown_supplier_names(_history(spark, folder))


def unmapped_country_values(spark: SparkSession, folder: str) -> DataFrame:
    """Country texts that map to no country code."""
    hist = _history_parts(spark, folder, keep_raw=("pais",))[-1]
    return quality.unmapped_country_values(hist)


def unparsable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty date texts that did not parse, per column and text."""
    hist = _history_parts(spark, folder, keep_raw=config.SOURCE_DATE_COLUMNS)[-1]
    return quality.unparsable_dates(hist)


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized records occurring more than once, within or across deliveries."""
    return quality.duplicate_records(_history_by(spark, folder, config.STANDARD_COLUMNS)[1])


def numeric_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price texts of every history row as exact decimals."""
    return quality.numeric_prices(_history(spark, folder))


def consumption_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct consumption text as a band with bounds."""
    return quality.consumption_bands(_history(spark, folder))


def supplier_country_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose supplier code belongs to another country."""
    land, _, _, _, hist = _history_parts(spark, folder)
    return quality.supplier_country_mismatch(hist, land.directory)


def supplier_directory_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each dictionary entry is matched; unused entries flagged."""
    land, _, _, _, hist = _history_parts(spark, folder)
    return quality.supplier_directory_usage(hist, land.directory)


# --- requests ------------------------------------------------------------------


def request_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged audit request once, with the number of copies received."""
    return requests_ops.dedup_requests(landing(spark, folder).requests)


def audit_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged audit request answered with its own date, label and countries."""
    land = landing(spark, folder)
    eff = requests_ops.effective_requests(land.requests)
    rows = incremental.newest_rows_by_country(land.manifest.where("listed"), land.lines, land.directory, None)
    return requests_ops.answer_requests(eff, requests_ops.end_date_counts(rows))


def replay_daily_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of a refresh and audit on every day of the calendar, with what had arrived by then."""
    land = landing(spark, folder)
    return replay.replay_daily_refreshes(
        land.manifest, land.lines, land.directory, config.CALENDAR_FIRST, config.CALENDAR_LAST, config.LOAD_COUNTRIES
    )


def repair_history_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery history republished with the codes that exact matching missed."""
    land, hist = _stored_history(spark, folder, keep_raw=("pais",))
    fixed = repair.repair_codes(hist, suppliers.supplier_name_clusters(hist, land.directory))
    return spark.read.parquet(publish_layer(spark, fixed, workspace(spark, "tables", "repaired_history")))


def complete_history(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery history with every workbook that has no CSV delivery of its own; writes the table."""
    land = landing(spark, folder)
    hist = full_history.complete_history(land.manifest, land.lines, land.cells, land.workbooks, land.directory)
    return spark.read.parquet(publish_layer(spark, hist, workspace(spark, "tables", "complete_history")))


def tariff_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods without a version in force, for every tariff known by the end of the calendar."""
    return timelines.coverage_gaps(repair_history_codes(spark, folder), config.CALENDAR_LAST)


def restore_earlier_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the table as of mid-2024 and as of now, then go back to the earlier version."""
    land = landing(spark, folder)
    base = new_run_folder(spark, "versions")
    early = land.manifest.where(F.col("last_modified") < F.lit("2024-07-01").cast(land.manifest.schema["last_modified"].dataType))
    built = [
        run_build(spark, m, land.lines, land.directory, f"{base}/raw", f"{base}/standardized", allow_missing=True, input_paths=[folder])
        for m in (early, land.manifest)
    ]
    register_table(spark, VERSIONED_TABLE, built[-1].std_path)
    return restore_version(spark, VERSIONED_TABLE, f"{base}/standardized", built[0].std_path)


# --- incremental tables ----------------------------------------------------------


def replace_country_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """A run for bo, hn, gt, sv then a run for gt, co over a table partitioned by country."""
    land = landing(spark, folder)
    m = land.manifest.where("listed")
    path = new_run_folder(spark, "tables", "by_country")
    for countries in (list(config.LOAD_COUNTRIES), ["gt", "co"]):
        rows = incremental.newest_rows_by_country(m, land.lines, land.directory, countries)
        incremental.replace_country_partitions(rows, path)
    return spark.read.parquet(path).select(*config.STANDARD_COLUMNS, "feed_country")


def incremental_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history from a listing cut at mid-arrival, then bring it current.

    The second run reads only deliveries that arrived after the cut.
    """
    land = landing(spark, folder)
    m = land.manifest.where("listed")
    state = new_run_folder(spark, "state", "history")
    incremental.incremental_history_load(spark, _first_half(m), land.lines, land.directory, state)
    return incremental.incremental_history_load(spark, m, land.lines, land.directory, state)


# --- whole refresh -------------------------------------------------------------------


def _refresh(spark: SparkSession, folder: str, stop_after: str | None = None, base: str | None = None):
    land = landing(spark, folder)
    base = base or new_run_folder(spark, "refresh")
    paths = refresh.RefreshPaths(
        converted=f"{base}/landing",
        raw=f"{base}/raw",
        standardized=f"{base}/standardized",
        exports=f"{base}/exports",
        alerts=f"{base}/alerts",
    )
    return refresh.full_refresh(
        spark,
        land.objects,
        land.lines,
        land.cells,
        land.workbooks,
        land.directory,
        paths,
        as_of_date(None),
        input_paths=[folder],
        stop_after=stop_after,
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Convert workbooks, build both tables, register the table and audit it today."""
    return _refresh(spark, folder).verdict


def rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh stopped after its build, then run again to completion."""
    base = new_run_folder(spark, "refresh")
    try:
        _refresh(spark, folder, stop_after="build", base=base)
    except refresh.RefreshStopped:
        pass
    return _refresh(spark, folder, base=base).verdict


# --- workbooks ---------------------------------------------------------------------


def decode_workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook's first sheet as rows of text cells under its header."""
    land = landing(spark, folder)
    return workbook_ops.decode_workbook_rows(land.cells, land.workbooks)[0]


def normalize_workbook_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded workbook rows with the three date fields as month/day/year text.

    How many dates each workbook lost goes into a table of its own.
    """
    normal, errors = workbook_ops.normalize_workbook_dates(decode_workbook_rows(spark, folder))
    publish_layer(spark, errors, workspace(spark, "tables", "dates_nulled"))
    return normal


def workbook_date_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook date that conversion can't read."""
    return workbook_ops.date_rejects(decode_workbook_rows(spark, folder))


def converted_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The exact CSV lines conversion writes for each chosen workbook."""
    land = landing(spark, folder)
    return convert.converted_lines(land.manifest.where("listed"), land.cells, land.workbooks).lines


def convert_latest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each default country's newest workbook; report what was written."""
    land = landing(spark, folder)
    conv = convert.converted_lines(land.manifest.where("listed"), land.cells, land.workbooks, work_root=new_run_folder(spark, "conversions"))
    done = convert.write_conversions(spark, conv, workspace(spark, "converted"))
    return done.report


def workbook_sheet_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook sheet: name, extent and date system."""
    land = landing(spark, folder)
    return workbook_reports.sheet_inventory(land.cells, land.workbooks)


def workbook_cell_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error and formula cells per first-sheet column."""
    return workbook_reports.cell_errors(landing(spark, folder).cells)


def workbook_csv_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each workbook's converted CSV still matches a fresh conversion."""
    land = landing(spark, folder)
    return workbook_reports.csv_equivalence(land.objects, land.lines, land.cells, land.workbooks)


def workbook_dates_check(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook report dates against the file-name date, catching date-system slips."""
    land = landing(spark, folder)
    return workbook_reports.dates_check(land.manifest.where("listed"), land.cells, land.workbooks)


# --- sketches, matching and outliers ------------------------------------------------


def approx_distinct_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct supplier texts per country, with exact row counts."""
    return suppliers.approx_distinct_suppliers(_history(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile energy price per country code."""
    return suppliers.approx_price_quantiles(_history(spark, folder))


def approx_top_supplier_names(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent supplier texts per country."""
    return suppliers.top_supplier_names(_history(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Energy prices more than five MADs from their group's median."""
    path = publish_layer(spark, suppliers.priced_rows(_history(spark, folder)), workspace(spark, "tables", "priced_rows"))
    return suppliers.price_outliers(spark.read.parquet(path))


def supplier_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier spellings grouped into connected components with their code."""
    land, hist = _stored_history(spark, folder)
    return suppliers.supplier_name_clusters(hist, land.directory)


def fuzzy_supplier_match(spark: SparkSession, folder: str) -> DataFrame:
    """The closest dictionary supplier for every unknown supplier text."""
    land, _, _, _, hist = _history_parts(spark, folder)
    return suppliers.fuzzy_supplier_match(hist, land.directory)


# --- streams ---------------------------------------------------------------------------


def _stream_of(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A file stream over one table. The file source watches a path pattern,
    so the table's file is named by a glob that matches only itself. Batches
    follow the size of new files, not their number."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", STREAM_BATCH_BYTES).parquet(path[:-1] + "[t]")


def stream_landing_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The standardized table kept current while the landing listing streams in."""
    land = landing(spark, folder)
    work = new_run_folder(spark, "streams", "landing_refresh")
    std_root = streaming.stream_landing_refresh(
        spark, _stream_of(spark, folder, "landing_objects"), land.lines, land.directory, work
    )
    return read_layer(spark, std_root)


def stream_history_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery history appended delivery by delivery as lines stream in."""
    land = landing(spark, folder)
    work = new_run_folder(spark, "streams", "history_ingest")
    out = streaming.stream_history_ingest(
        spark, _stream_of(spark, folder, "delivery_lines"), land.objects, land.directory, work
    )
    schema = _history(spark, folder).schema
    return streaming.read_history_batches(spark, out, schema)


def stream_audit_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Audit requests answered as they stream in, once per request."""
    land = landing(spark, folder)
    work = new_run_folder(spark, "streams", "audit_requests")
    rows = incremental.newest_rows_by_country(land.manifest, land.lines, land.directory, None)
    out = streaming.stream_audit_requests(
        spark, _stream_of(spark, folder, "audit_requests"), rows.select("feed_country", "INV_PBL_RT_END"), work
    )
    return spark.read.parquet(out).select("request_id", "as_of", "status_code", "message", "expired_rows")


def supplier_code_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier codes predicted for unmatched supplier texts, learned from matched ones."""
    land, hist = _stored_history(spark, folder)
    return suppliers.supplier_code_classifier(hist, land.directory)
