"""The delivery history with workbooks beside CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.functions.paths import sibling_csv_path
from tarifflow.operators.csv_records import headers_and_data, lines_of, with_header
from tarifflow.operators.history import standardize_history
from tarifflow.operators.manifest import csv_candidates
from tarifflow.operators.workbooks import csv_lines, decode_workbook_rows, normalize_workbook_dates
from tarifflow.session import new_run_folder
from tarifflow.sources.tables import publish_layer


def workbook_deliveries(manifest: DataFrame) -> DataFrame:
    """Workbooks named like deliveries that weren't converted: no CSV delivery has their key's CSV form."""
    books = manifest.where(
        F.col("feed_country").isNotNull() & F.col("matches_name") & F.col("object_key").endswith(".xlsx") & F.col("name_date").isNotNull()
    )
    converted = csv_candidates(manifest).select(F.col("object_key").alias("csv_key"))
    return books.join(converted, sibling_csv_path(F.col("object_key")) == F.col("csv_key"), "left_anti")


def complete_history(manifest: DataFrame, lines: DataFrame, cells: DataFrame, workbooks: DataFrame, directory: DataFrame) -> DataFrame:
    """Every CSV and workbook delivery, standardized, one row per record.

    A workbook passes through the text that conversion would write for it, so its records are those
    that it would have had as a CSV delivery; source_key stays the workbook's key. That text is stored, as
    parsing reads its lines more than once.
    """
    spark = lines.sparkSession
    csvs, books = csv_candidates(manifest), workbook_deliveries(manifest)
    rows, headers = decode_workbook_rows(cells.join(books.select("object_key"), "object_key", "left_semi"), workbooks)
    written = csv_lines(normalize_workbook_dates(rows)[0], headers)
    written = spark.read.parquet(publish_layer(spark, written, new_run_folder(spark, "workbook_lines")))
    names, data = headers_and_data(lines_of(lines, csvs).select("object_key", "line_no", "line").unionByName(written))
    return standardize_history(csvs.unionByName(books), with_header(data, names), directory)
