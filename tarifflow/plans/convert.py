"""Workbook conversion: each country's newest workbook becomes a CSV delivery."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.paths import sibling_csv_path
from tarifflow.operators.manifest import latest_workbooks, require_countries
from tarifflow.operators.workbooks import csv_lines, date_rejects, decode_workbook_rows, normalize_workbook_dates
from tarifflow.session import new_run_folder, write_text_file
from tarifflow.sources.tables import publish_layer


#: unreadable dates that the error of a strict conversion names; the run's table has all of them
NAMED_REJECTS = 20


class UnreadableDates(ValueError):
    """Raised by a strict conversion after the workbooks without unreadable dates were written."""


@dataclass
class Conversion:
    report: DataFrame  # feed_country, source_key, target_key, rows
    lines: DataFrame  # target_key, line_no, line: the exact text written
    rejects: DataFrame  # object_key, row_index, column_name, text: dates that became NULL
    folder: str | None  # folder of this run's tables: lines, report, rejects


def converted_lines(
    manifest: DataFrame,
    cells: DataFrame,
    workbooks: DataFrame,
    countries: Sequence[str] = config.CONVERT_COUNTRIES,
    allow_missing: bool = False,
    work_root: str | None = None,
) -> Conversion:
    """The CSV lines and report of converting each country's newest workbook.

    With ``work_root`` the decoded rows are stored there, so that lines, report and rejects share them.
    """
    chosen = latest_workbooks(manifest, countries)
    rows = chosen.collect()
    if not allow_missing:
        require_countries(rows, countries, "workbook")
    spark = manifest.sparkSession
    picked = spark.createDataFrame(
        [(r["feed_country"], r["object_key"]) for r in rows], "feed_country string, object_key string"
    )
    mine = cells.join(picked.select("object_key"), "object_key", "left_semi")
    decoded, headers = decode_workbook_rows(mine, workbooks)
    if work_root:
        decoded, headers = (spark.read.parquet(publish_layer(spark, df, f"{work_root}/{name}")) for df, name in ((decoded, "decoded"), (headers, "headers")))
    normal, _ = normalize_workbook_dates(decoded)
    lines = csv_lines(normal, headers).join(
        picked.select("object_key", sibling_csv_path(F.col("object_key")).alias("target_key")), "object_key"
    ).select("target_key", "line_no", "line")
    counts = decoded.groupBy("object_key").agg(F.count(F.lit(1)).alias("rows"))
    report = picked.join(counts, "object_key", "left").select(
        "feed_country",
        F.col("object_key").alias("source_key"),
        sibling_csv_path(F.col("object_key")).alias("target_key"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )
    return Conversion(report, lines, date_rejects(decoded), None)


def write_conversions(spark: SparkSession, conv: Conversion, landing_root: str, strict: bool = False) -> Conversion:
    """Write each converted CSV as a file at ``<landing_root>/<target_key>``, in place of an earlier one.

    Lines, report and rejects are stored in a folder of this run, so that the files and every later step
    reuse them. Dates that became NULL are listed in its ``rejects``. With ``strict``, workbooks that have
    any get no file, and the call fails once the others are written.
    """
    folder = new_run_folder(spark, "conversions")
    tables = []
    for name, df in (("lines", conv.lines), ("report", conv.report), ("rejects", conv.rejects)):
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        tables.append(spark.read.parquet(f"{folder}/{name}"))
    lines, report, rejects = tables
    refused = {r["object_key"] for r in rejects.select("object_key").distinct().collect()} if strict else set()
    targets = [r["target_key"] for r in report.collect() if r["source_key"] not in refused]
    for key in targets:
        write_text_file(spark, lines.where(F.col("target_key") == key), f"{landing_root.rstrip('/')}/{key}")
    if refused:
        first = rejects.orderBy("object_key", "row_index", "column_name").limit(NAMED_REJECTS).collect()
        named = "; ".join(f"{r['object_key']}, row {r['row_index']}, {r['column_name']}: {r['text']!r}" for r in first)
        raise UnreadableDates(f"unreadable dates (all are in {folder}/rejects): {named}")
    return Conversion(report, lines, rejects, folder)


def converted_objects(conv: Conversion, when) -> tuple[DataFrame, DataFrame]:
    """The converted CSVs as landing rows: (objects, lines) to merge into the area.

    ``when`` is the conversion time recorded as their arrival.
    """
    lines = conv.lines.select(F.col("target_key").alias("object_key"), "line_no", "line")
    objects = lines.groupBy("object_key").agg(
        F.sum(F.octet_length("line") + 1).cast("long").alias("size_bytes"),
        F.lpad(F.hex(F.bit_xor(F.xxhash64("line_no", "line"))), 32, "0").alias("etag"),
    ).select(
        "object_key",
        "size_bytes",
        F.lit(when).cast("timestamp_ntz").alias("last_modified"),
        "etag",
        F.lit("STANDARD").alias("storage_class"),
    )
    return objects, lines


def merge_landing(
    objects: DataFrame, lines: DataFrame, new_objects: DataFrame, new_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The landing area with converted objects added; a converted key replaces
    an existing object of the same key."""
    keys = new_objects.select("object_key")
    objs = objects.join(keys, "object_key", "left_anti").unionByName(new_objects.select(*objects.columns))
    lns = lines.join(keys, "object_key", "left_anti").unionByName(new_lines.select(*lines.columns))
    return objs, lns
