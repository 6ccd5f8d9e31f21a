"""Distributed RFC 4180 parsing of delivered CSV text stored one row per line.

A record may span lines when a quoted field holds a line break. Whether a
line starts a record depends on the parity of all quote characters before it
in the same object. That is a running sum over the object's lines, and one
object may hold a large share of all lines, so the sum is computed in two
levels: within fixed blocks of line numbers (bounded windows), then over the
much smaller table of block totals. No task ever holds a whole object.

Text is shuffled once, by block. What is known of a block or an object comes to
its lines by broadcast. Only lines of multi-line records are grouped to be joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.csvtext import empty_to_null, quote_count, split_record, without_cr

# Lines per block of the two-level running sums. A block is one bounded
# window partition; block totals are one row per block.
BLOCK_LINES = 1 << 15

# Rows that one task gets at most where rows are dealt out by key.
TASK_ROWS = 1 << 18

BOM = "﻿"


def dealt(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Rows dealt out by ``keys`` if the session's number of shuffle partitions is too small for ``n_rows``.

    A task's share then stays the same however much there is. Grouping by these keys needs no other shuffle.
    """
    tasks = -(-n_rows // TASK_ROWS)
    return rows.repartition(tasks, *keys) if tasks > shuffle_partitions(rows) else rows


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _numbered(lines: DataFrame) -> DataFrame:
    """Lines without copies, with running counts inside their block.

    p_local: parity of the quotes before the line in its block. c0 and c1: records begun up to the line if
    the block begins outside quotes (0) or inside (1).
    """
    w = Window.partitionBy("object_key", "block").orderBy("line_no")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lines.withColumn("prev_no", F.lag("line_no").over(w))
        .where(F.col("prev_no").isNull() | (F.col("prev_no") != F.col("line_no")))
        .drop("prev_no")
        .withColumn("cq", F.sum("q").over(run))
        .withColumn("p_local", ((F.col("cq") - F.col("q")) % 2).cast("int"))
        .withColumn("c0", F.sum((F.col("p_local") == 0).cast("long")).over(run))
        .withColumn("c1", F.sum((F.col("p_local") == 1).cast("long")).over(run))
    )


def _block(block_lines: int) -> Column:
    return F.floor(F.col("line_no") / F.lit(block_lines)).cast("long").alias("block")


def _blocks(lines: DataFrame, block_lines: int) -> DataFrame:
    """How each block of lines begins: object_key, block, in_parity, start_offset (records begun before it)
    and first_until, the last of its lines that belong to the object's first record. Moves no text."""
    odd = (quote_count(F.col("line")) % 2).cast("int")
    blocks = _numbered(lines.select("object_key", "line_no", _block(block_lines), odd.alias("q"))).groupBy("object_key", "block").agg(
        (F.sum("q") % 2).alias("bq"),
        F.count_if(F.col("p_local") == 0).alias("n0"),
        F.count_if(F.col("p_local") == 1).alias("n1"),
        F.max(F.when(F.col("c0") == 1, F.col("line_no"))).alias("begins_until"),
        F.max(F.when(F.col("c1") == 0, F.col("line_no"))).alias("goes_on_until"),
    )
    before = Window.partitionBy("object_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first_until = F.when((F.col("in_parity") == 0) & (F.col("start_offset") == 0), F.col("begins_until")).when(
        (F.col("in_parity") == 1) & (F.col("start_offset") == 1), F.col("goes_on_until")
    )
    return (
        blocks.withColumn("in_parity", (F.coalesce(F.sum("bq").over(before), F.lit(0)) % 2).cast("int"))
        .withColumn("starts", F.when(F.col("in_parity") == 0, F.col("n0")).otherwise(F.col("n1")))
        .withColumn("start_offset", F.coalesce(F.sum("starts").over(before), F.lit(0)))
        .select("object_key", "block", "in_parity", "start_offset", first_until.alias("first_until"))
    )


def csv_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Assemble physical lines into CSV records.

    Input columns: object_key, line_no, line. Copies of a (object_key, line_no)
    row are identical and are kept once. A single carriage return ending a
    line is dropped. Output: object_key, record_seq (1 for the header record),
    text (lines joined by line feeds), n_lines, closed (false when the text
    ends inside an open quote), first_line_no.
    """
    text = lines.select(
        "object_key",
        "line_no",
        _block(block_lines),
        without_cr(F.col("line")).alias("line"),
        (quote_count(F.col("line")) % 2).cast("int").alias("q"),
    )
    blocks = _blocks(lines, block_lines).drop("first_until")
    l = (
        _numbered(dealt(text, lines.count(), "object_key", "block"))
        .join(F.broadcast(blocks), ["object_key", "block"])
        .withColumn("open_before", (F.col("in_parity") + F.col("p_local")) % 2)
        .withColumn(
            "record_seq",
            F.col("start_offset")
            + F.when(F.col("in_parity") == 0, F.col("c0")).otherwise(F.col("c1")),
        )
        .withColumn("open_after", (F.col("open_before") + F.col("q")) % 2)
        .withColumn("alone", (F.col("open_before") == 0) & (F.col("open_after") == 0))
    )

    single = l.where("alone").select(
        "object_key",
        "record_seq",
        F.col("line").alias("text"),
        F.lit(1).alias("n_lines"),
        F.lit(True).alias("closed"),
        F.col("line_no").alias("first_line_no"),
    )
    parts = (
        l.where(~F.col("alone"))
        .groupBy("object_key", "record_seq")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line", "open_after"))).alias("p"))
    )
    multi = parts.select(
        "object_key",
        "record_seq",
        F.array_join(F.transform("p", lambda x: x["line"]), "\n").alias("text"),
        F.size("p").alias("n_lines"),
        (F.element_at("p", -1)["open_after"] == 0).alias("closed"),
        F.element_at("p", 1)["line_no"].alias("first_line_no"),
    )
    return single.unionByName(multi)


def first_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The first record of every object, as ``csv_records`` gives it, from a look at its own lines only."""
    until = _blocks(lines, block_lines).groupBy("object_key").agg(F.max("first_until").alias("until"))
    own = lines.join(F.broadcast(until), "object_key").where("line_no <= until").dropDuplicates(["object_key", "line_no"])
    line = without_cr(F.col("line")).alias("line")
    return (
        own.groupBy("object_key")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", line))).alias("p"), F.sum(quote_count(F.col("line"))).alias("quotes"))
        .select(
            "object_key",
            F.lit(1).cast("long").alias("record_seq"),
            F.array_join(F.transform("p", lambda x: x["line"]), "\n").alias("text"),
            F.size("p").alias("n_lines"),
            (F.col("quotes") % 2 == 0).alias("closed"),
            F.element_at("p", 1)["line_no"].alias("first_line_no"),
        )
    )


def headers_and_data(lines: DataFrame, block_lines: int = BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """The headers and data records of all objects, split into fields as by ``split_headers``."""
    return split_headers(csv_records(lines, block_lines), first_records(lines, block_lines))


def split_headers(records: DataFrame, first: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Separate header records from data records and split both into fields.

    ``first`` may give the header records apart, which spares a pass over all records.

    headers (one row per object, small): object_key, names (a leading U+FEFF
    removed from the first name, empty names kept as ''), bom, header_closed,
    low_names (lower-cased), keep_idx and keep_names (first occurrence of each
    name), places (position of each name of ``config.RENAMES``, -1 if absent).
    Name resolution happens here once per object, not per record.
    data: object_key, record_no (data records numbered from 1), raw (field
    texts), values (the same, NULL for empty), n_fields (count before padding), n_lines, closed.
    """
    head = records.where(F.col("record_seq") == 1) if first is None else first
    headers = head.select(
        "object_key",
        split_record(F.regexp_replace("text", "^" + BOM, "")).alias("names"),
        F.col("text").startswith(BOM).alias("bom"),
        F.col("closed").alias("header_closed"),
    )
    idx = F.sequence(F.lit(0), F.size("names") - 1)
    keep = F.filter(idx, lambda i: F.array_position(F.col("names"), F.get(F.col("names"), i)) == i + 1)
    headers = (
        headers.withColumn("low_names", F.transform("names", F.lower))
        .withColumn("keep_idx", keep)
        .withColumn("keep_names", F.transform(keep, lambda i: F.get(F.col("names"), i)))
        .withColumn("places", F.array(*[(F.array_position("low_names", n.lower()) - 1).cast("int") for n in config.RENAMES]))
    )
    data = records.where(F.col("record_seq") > 1).select(
        "object_key",
        (F.col("record_seq") - 1).alias("record_no"),
        split_record(F.col("text")).alias("raw"),
        "n_lines",
        "closed",
    ).select(
        "object_key",
        "record_no",
        "raw",
        empty_to_null(F.col("raw")).alias("values"),
        F.size("raw").alias("n_fields"),
        "n_lines",
        "closed",
    )
    return headers, data


def with_header(data: DataFrame, headers: DataFrame, extra: list | None = None) -> DataFrame:
    """Attach each record's header and build its fields map from precomputed positions.

    Headers are broadcast: dealing records out by object would put a huge file into one task."""
    h = headers.select("object_key", "keep_idx", "keep_names", "low_names", "places", *(extra or []))
    j = data.join(F.broadcast(h), "object_key")
    fields = F.map_from_arrays(
        F.col("keep_names"), F.transform("keep_idx", lambda i: F.get(F.col("values"), i))
    )
    return j.withColumn("fields", fields)


def field_by_name(name: str) -> Column:
    """Value of the first header name equal to ``name`` ignoring case, else NULL.

    Expects a record joined with its header (values, low_names).
    """
    pos = F.array_position(F.col("low_names"), F.lit(name.lower()))
    return F.when(pos > 0, F.get(F.col("values"), (pos - 1).cast("int")))


def parse_delivery_csv(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every data record of every CSV object, keyed by its own header names.

    Output: object_key, record_no, fields map<string,string>. Empty fields
    are NULL; text is otherwise verbatim. Short records are padded with NULL,
    fields beyond the header dropped, and repeated records all kept.
    """
    headers, data = headers_and_data(lines, block_lines)
    return with_header(data, headers).select("object_key", "record_no", "fields")


def lines_of(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """The lines of the objects listed in ``objects`` (column object_key).

    A semi join with the object list, which is broadcast: it is metadata, and lines stay where they are.
    """
    listed = objects.select(F.col("object_key").alias("_listed")).distinct()
    return lines.join(F.broadcast(listed), same_key(F.col("object_key"), F.col("_listed")), "left_semi")


def same_key(row_key: Column, listed_key: Column) -> Column:
    """Join condition of rows with listed objects.

    Null-safe, though keys are never null: from a plain equality Spark infers that the patterns which selected
    the objects hold for the rows too, and would match them against the key of every single row.
    """
    return row_key.eqNullSafe(listed_key)
