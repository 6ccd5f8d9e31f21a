"""Workbooks as tables: decoded cells -> rows -> normalized dates -> CSV lines.

Cells arrive one row per stored cell. Rows are assembled by grouping the
cells of one sheet row (bounded by the column count); headers are one small
row per workbook. A worksheet has at most 1,048,576 rows, which bounds the
per-workbook line numbering window.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType

from tarifflow import config
from tarifflow.functions.csvtext import encode_record
from tarifflow.functions.dates import read_date_text, serial_datetime_text, us_date_text


@pandas_udf(StringType())
def shortest_decimal(values: pd.Series) -> pd.Series:
    """Shortest plain decimal that reads back as the same double ('100' for 100.0)."""
    import numpy as np

    def render(v):
        if v is None:
            return None
        try:
            x = float(v)
        except ValueError:
            return v
        if not np.isfinite(x):
            return v
        return np.format_float_positional(x, unique=True, trim="-")

    return values.map(render)


def render_number(value: Column) -> Column:
    """Number text of a numeric cell.

    Plain decimals of at most 15 significant digits are already the shortest
    form of their double once trailing zeros go, so they stay on the JVM;
    only exponents and longer digit strings go to the Python helper.
    """
    plain = value.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    digits = F.regexp_replace(F.regexp_replace(value, r"[-.]", ""), r"^0+", "")
    short = plain & (F.length(digits) <= 15)
    s = F.when(value.contains("."), F.regexp_replace(F.regexp_replace(value, r"0+$", ""), r"\.$", "")).otherwise(value)
    s = F.regexp_replace(s, r"^(-?)0+(?=[0-9])", "$1")
    s = F.when(s == "-0", F.lit("0")).otherwise(s)
    return F.when(short, s).otherwise(shortest_decimal(value))


def render_cell(cell_type: Column, value: Column, number_format: Column, date_system: Column) -> Column:
    """Text of one cell, independent of its column."""
    is_date = number_format.rlike("[ymdh]")
    numeric = (
        F.when(is_date, serial_datetime_text(value.try_cast("double"), date_system))
        .otherwise(render_number(value))
    )
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(cell_type.isin("s", "str", "inlineStr"), value)
        .when(cell_type == "b", F.when(value == "1", "True").when(value == "0", "False").otherwise(value))
        .when(cell_type == "e", F.lit(None).cast("string"))
        .when(cell_type.isin("n", "f"), numeric)
        .otherwise(value)
    )


def first_sheet_cells(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Rendered cells of each workbook's first sheet: object_key, row_index, col_index, text."""
    info = workbooks.select("object_key", "date_system")
    c = cells.where(F.col("sheet_index") == 0).join(info, "object_key", "left")
    ds = F.coalesce(F.col("date_system"), F.lit(1900))
    return c.select(
        "object_key",
        "row_index",
        "col_index",
        render_cell(F.col("cell_type"), F.col("value"), F.col("number_format"), ds).alias("text"),
    )


def workbook_headers(rendered: DataFrame) -> DataFrame:
    """One row per workbook: header names for columns 0..last used column.

    A blank, missing or repeated header cell gets the name ``_c<index>``.
    """
    hdr = rendered.where(F.col("row_index") == 0).groupBy("object_key").agg(
        F.map_from_entries(F.collect_list(F.struct("col_index", "text"))).alias("h")
    )
    width = rendered.groupBy("object_key").agg(F.max("col_index").alias("last_col"))
    j = width.join(hdr, "object_key", "left")
    raw = F.transform(
        F.sequence(F.lit(0), F.col("last_col")),
        lambda i: F.struct(i.alias("i"), F.element_at(F.coalesce(F.col("h"), F.create_map().cast("map<int,string>")), i).alias("t")),
    )
    j = j.withColumn("raw", raw)
    texts = F.transform("raw", lambda e: e["t"])
    names = F.transform(
        "raw",
        lambda e: F.when(
            (F.coalesce(F.trim(e["t"]), F.lit("")) != "")
            & (F.array_position(texts, e["t"]) == e["i"] + 1),
            e["t"],
        ).otherwise(F.concat(F.lit("_c"), e["i"].cast("string"))),
    )
    return j.select("object_key", names.alias("names"))


def decode_workbook_rows(cells: DataFrame, workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Data rows of each workbook's first sheet as fields keyed by header names.

    Returns (rows, headers). rows: object_key, row_index, fields. Every header
    name is a key; a missing cell or NULL value is NULL.
    """
    rendered = first_sheet_cells(cells, workbooks)
    headers = workbook_headers(rendered)
    per_row = rendered.where(F.col("row_index") >= 1).groupBy("object_key", "row_index").agg(
        F.map_from_entries(F.collect_list(F.struct("col_index", "text"))).alias("cells")
    )
    j = per_row.join(headers, "object_key")
    fields = F.map_from_arrays(
        F.col("names"),
        F.transform(F.col("names"), lambda n, i: F.element_at(F.col("cells"), i)),
    )
    return j.select("object_key", F.col("row_index").cast("int"), fields.alias("fields")), headers


def date_rejects(rows: DataFrame, date_fields=config.SOURCE_DATE_COLUMNS) -> DataFrame:
    """Every date field that conversion can't read: object_key, row_index, column_name, text."""
    fields = F.array(*[F.struct(F.lit(n).alias("column_name"), F.element_at("fields", F.lit(n)).alias("text")) for n in date_fields])
    return (
        rows.select("object_key", "row_index", F.inline(fields))
        .where(F.col("text").isNotNull() & read_date_text(F.col("text")).isNull())
    )


def normalize_workbook_dates(rows: DataFrame, date_fields=config.SOURCE_DATE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Rewrite the date fields as MM/dd/yyyy; unreadable non-NULL text becomes NULL.

    Returns (rows, errors): the rewritten rows and, for each workbook that lost
    some, how many date fields were turned NULL.
    """
    names = F.array(*[F.lit(n) for n in date_fields])

    def fix(k: Column, v: Column) -> Column:
        return F.when(F.array_contains(names, k), us_date_text(read_date_text(v))).otherwise(v)

    errors = date_rejects(rows, date_fields).groupBy("object_key").agg(F.count(F.lit(1)).alias("dates_nulled"))
    return rows.select("object_key", "row_index", F.transform_values("fields", fix).alias("fields")), errors


def csv_lines(rows: DataFrame, headers: DataFrame, key_col: str = "target_key") -> DataFrame:
    """The CSV text conversion writes, one row per physical line.

    Header first, then data rows by ascending row_index; fields in header
    order, quoted when needed; a field with a line break spans lines.
    Input rows carry ``key_col``; headers carry object_key and names.
    """
    hdr_rec = headers.select(
        "object_key", F.lit(0).alias("row_index"), encode_record(F.col("names")).alias("rec")
    )
    data_rec = rows.join(headers, "object_key").select(
        "object_key",
        "row_index",
        encode_record(F.transform("names", lambda n: F.element_at(F.col("fields"), n))).alias("rec"),
    )
    recs = hdr_rec.unionByName(data_rec).withColumn("parts", F.split("rec", "\n", -1))
    w = Window.partitionBy("object_key").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    recs = recs.withColumn("offset", F.coalesce(F.sum(F.size("parts")).over(w), F.lit(0)))
    lines = recs.select(
        "object_key", "offset", F.posexplode("parts").alias("pos", "line")
    ).select("object_key", (F.col("offset") + F.col("pos") + 1).cast("long").alias("line_no"), "line")
    return lines
