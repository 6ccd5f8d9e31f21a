"""Reports over workbooks: sheets, error cells, date systems and CSV equivalence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.functions.paths import manifest_columns, sibling_csv_path
from tarifflow.operators.csv_records import headers_and_data, lines_of, with_header
from tarifflow.operators.workbooks import csv_lines, decode_workbook_rows, normalize_workbook_dates


def sheet_inventory(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Per workbook sheet: name, cells, rows, last row, date system, first-sheet flag."""
    g = cells.groupBy("object_key", "sheet_index").agg(
        F.min("sheet_name").alias("sheet_name"),
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("row_index").alias("rows"),
        F.max("row_index").alias("last_row"),
    )
    j = g.join(workbooks.select("object_key", "date_system"), "object_key", "left")
    return j.select(
        "object_key", "sheet_index", "sheet_name", "cells", "rows", "last_row", "date_system",
        (F.col("sheet_index") == 0).alias("first_sheet"),
    )


def cell_errors(cells: DataFrame) -> DataFrame:
    """Per first-sheet column with error or formula data cells: header and counts."""
    s0 = cells.where(F.col("sheet_index") == 0)
    hdr = s0.where(F.col("row_index") == 0).select("object_key", "col_index", F.col("value").alias("header"))
    data = s0.where((F.col("row_index") >= 1) & F.col("cell_type").isin("e", "f"))
    g = data.groupBy("object_key", "col_index").agg(
        F.count_if(F.col("cell_type") == "e").alias("errors"),
        F.count_if(F.col("cell_type") == "f").alias("formulas"),
    )
    return g.join(hdr, ["object_key", "col_index"], "left").select(
        "object_key", "col_index", "header", "errors", "formulas"
    )


def _records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    headers, data = headers_and_data(lines)
    recs = with_header(data, headers).select(
        "object_key", F.to_json(F.array_sort(F.map_entries("fields"))).alias("rec")
    )
    return headers.select("object_key", "names"), recs


def csv_equivalence(objects: DataFrame, lines: DataFrame, cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Compare each workbook's existing CSV twin with a fresh conversion.

    Records are compared as multisets: both sides are counted per record
    (a canonical text of its field map) and the counts joined.
    """
    keys = objects.select("object_key")
    line_keys = lines.select("object_key").distinct()
    books = keys.where(F.col("object_key").endswith(".xlsx")).select(
        F.col("object_key").alias("workbook_key"), sibling_csv_path(F.col("object_key")).alias("csv_key")
    )
    pairs = books.join(keys.withColumnRenamed("object_key", "csv_key"), "csv_key", "left_semi").join(
        line_keys.withColumnRenamed("object_key", "csv_key"), "csv_key", "left_semi"
    )
    mine = cells.join(pairs.select(F.col("workbook_key").alias("object_key")), "object_key", "left_semi")
    decoded, headers = decode_workbook_rows(mine, workbooks)
    normal, _ = normalize_workbook_dates(decoded)
    wb_lines = csv_lines(normal, headers)
    wb_headers, wb_recs = _records(wb_lines)
    csv_lines_ = lines_of(lines, pairs.select(F.col("csv_key").alias("object_key")))
    c_headers, c_recs = _records(csv_lines_)

    wb_count = wb_recs.groupBy(F.col("object_key").alias("workbook_key"), "rec").agg(F.count(F.lit(1)).alias("a"))
    c_count = c_recs.groupBy(F.col("object_key").alias("csv_key"), "rec").agg(F.count(F.lit(1)).alias("b"))
    wb_side = wb_count.join(pairs, "workbook_key")
    cmp = wb_side.join(c_count, ["csv_key", "rec"], "full_outer").select(
        F.coalesce("csv_key", "csv_key").alias("csv_key"), "a", "b"
    )
    diffs = cmp.where(~F.coalesce(F.col("a"), F.lit(0)).eqNullSafe(F.coalesce(F.col("b"), F.lit(0)))).groupBy(
        "csv_key"
    ).agg(F.count(F.lit(1)).alias("diffs"))
    wb_rows = wb_recs.groupBy(F.col("object_key").alias("workbook_key")).agg(F.count(F.lit(1)).alias("workbook_rows"))
    c_rows = c_recs.groupBy(F.col("object_key").alias("csv_key")).agg(F.count(F.lit(1)).alias("csv_rows"))
    hw = wb_headers.select(F.col("object_key").alias("workbook_key"), F.col("names").alias("wn"))
    hc = c_headers.select(F.col("object_key").alias("csv_key"), F.col("names").alias("cn"))
    j = (
        pairs.join(wb_rows, "workbook_key", "left")
        .join(c_rows, "csv_key", "left")
        .join(hw, "workbook_key", "left")
        .join(hc, "csv_key", "left")
        .join(diffs, "csv_key", "left")
    )
    return j.select(
        "workbook_key",
        "csv_key",
        F.coalesce("workbook_rows", F.lit(0)).cast("long").alias("workbook_rows"),
        F.coalesce("csv_rows", F.lit(0)).cast("long").alias("csv_rows"),
        F.coalesce(F.col("wn") == F.col("cn"), F.lit(False)).alias("same_header"),
        F.col("diffs").isNull().alias("matching"),
    )


def dates_check(manifest: DataFrame, cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Per workbook: rows, dated rows, rows matching the name date, rows 1462 days off."""
    decoded, _ = decode_workbook_rows(cells, workbooks)
    normal, _ = normalize_workbook_dates(decoded)
    names = manifest.select("object_key", "digits_date")
    report = F.try_to_date(F.element_at(F.col("fields"), F.lit("fecha_de_reporte")), "MM/dd/yyyy")
    j = normal.join(names, "object_key", "left").select("object_key", report.alias("rd"), "digits_date")
    diff = F.abs(F.datediff(F.col("rd"), F.col("digits_date")))
    return j.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rd").alias("dated"),
        F.count_if(F.col("rd") == F.col("digits_date")).alias("matching"),
        F.count_if(diff == 1462).alias("off_by_1462"),
    )


# Reference SQL (DuckDB dialect) for the sheet and cell reports; cells are
# deduplicated on their key first, as the tables may repeat a cell.
_CELLS_SQL = """
WITH cells AS (
  SELECT DISTINCT ON (object_key, sheet_index, row_index, col_index) * FROM sheet_cells
)
"""

SHEET_INVENTORY_SQL = _CELLS_SQL + """
SELECT c.object_key, c.sheet_index, min(c.sheet_name) AS sheet_name, count(*) AS cells,
       count(DISTINCT c.row_index) AS rows, max(c.row_index) AS last_row,
       any_value(w.date_system) AS date_system, c.sheet_index = 0 AS first_sheet
FROM cells c LEFT JOIN workbook_info w USING (object_key)
GROUP BY c.object_key, c.sheet_index
"""

CELL_ERRORS_SQL = _CELLS_SQL + """
SELECT d.object_key, d.col_index, any_value(h.value) AS header,
       count(*) FILTER (WHERE d.cell_type = 'e') AS errors,
       count(*) FILTER (WHERE d.cell_type = 'f') AS formulas
FROM cells d
LEFT JOIN (SELECT object_key, col_index, value FROM cells WHERE sheet_index = 0 AND row_index = 0) h
  USING (object_key, col_index)
WHERE d.sheet_index = 0 AND d.row_index >= 1 AND d.cell_type IN ('e', 'f')
GROUP BY d.object_key, d.col_index
"""
