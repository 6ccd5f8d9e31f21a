"""The whole refresh on a landing folder of real CSV files and workbooks."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.dates import as_of_date
from tarifflow.functions.paths import manifest_columns
from tarifflow.operators.manifest import latest_snapshots, latest_workbooks
from tarifflow.plans.audit import expiry_audit
from tarifflow.plans.build import build_rate_tables
from tarifflow.plans.convert import converted_lines, converted_objects, write_conversions
from tarifflow.session import run_token
from tarifflow.sources.files import folder_lines, list_folder
from tarifflow.sources.tables import publish_layer, read_table_by_name, register_table
from tarifflow.sources.workbook_files import scan_workbooks, unreadable_workbooks, workbook_cells, workbook_properties


def refresh_landing_folder(
    spark: SparkSession,
    root: str,
    directory: DataFrame,
    base: str,
    as_of: _dt.date | None = None,
    label: str = config.DEFAULT_LABEL,
    table: str = config.DEFAULT_TABLE_NAME,
    load_countries: Sequence[str] = config.LOAD_COUNTRIES,
    convert_countries: Sequence[str] = config.CONVERT_COUNTRIES,
) -> DataFrame:
    """Refresh the published table from the files below ``root``; return it by its registered name.

    The folder is listed once, before anything is written. The newest workbook of each country of
    ``convert_countries`` becomes a CSV file beside it, which then competes with the delivered files. Only
    the chosen workbooks and CSV files are read. A chosen workbook that can't be read stops the refresh
    before it writes anything there. Tables, exports and alerts go below ``base``.
    """
    listing = spark.read.parquet(publish_layer(spark, list_folder(spark, root), f"{base}/listing"))
    manifest = manifest_columns(listing).where("listed")
    books = [r["object_key"] for r in latest_workbooks(manifest, convert_countries).collect()]
    scan = spark.read.parquet(publish_layer(spark, scan_workbooks(spark, root, books), f"{base}/workbooks"))
    broken = unreadable_workbooks(scan).collect()
    if broken:
        raise ValueError("unreadable workbooks: " + "; ".join(f"{r['object_key']} ({r['error']})" for r in broken))
    conv = converted_lines(manifest, workbook_cells(scan), workbook_properties(scan), convert_countries, work_root=f"{base}/decoded")
    conv = write_conversions(spark, conv, root)
    new, _ = converted_objects(conv, _dt.datetime.now())
    objects = listing.join(new.select("object_key"), "object_key", "left_anti").unionByName(new.withColumn("last_modified", F.col("last_modified").cast("timestamp")))
    manifest = manifest_columns(objects).where("listed")
    chosen = [r["object_key"] for r in latest_snapshots(manifest, load_countries).collect()]
    build = build_rate_tables(
        spark, manifest, folder_lines(spark, root, chosen), directory, f"{base}/raw", f"{base}/standardized", load_countries, input_paths=[root]
    )
    register_table(spark, table, build.std_path)
    audit = expiry_audit(spark, table, f"{base}/exports", as_of_date(as_of), label)
    if audit.payload is not None:
        audit.payload.write.mode("errorifexists").text(f"{base}/alerts/run={run_token()}")
    return read_table_by_name(spark, table)
