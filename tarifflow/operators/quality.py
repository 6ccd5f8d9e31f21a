"""Data-quality reports over deliveries and the standardized history."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType

from tarifflow import config
from tarifflow.functions.dates import parse_us_date
from tarifflow.functions.prices import price_number
from tarifflow.operators.csv_records import BOM


def header_drift(deliveries: DataFrame, headers: DataFrame, expected: Sequence[str] = config.EXPECTED_HEADER) -> DataFrame:
    """Per delivery: expected names missing, unexpected names, order and BOM."""
    exp = F.array(*[F.lit(n) for n in expected])
    h = headers.join(deliveries.select("object_key"), "object_key", "left_semi")
    names = F.col("names")
    present_in_header_order = F.array_distinct(F.filter(names, lambda n: F.array_contains(exp, n)))
    present_in_expected_order = F.filter(exp, lambda e: F.array_contains(names, e))
    return h.select(
        "object_key",
        F.array_sort(F.array_except(exp, names)).alias("missing"),
        F.array_sort(F.array_except(names, exp)).alias("extra"),
        (present_in_header_order != present_in_expected_order).alias("reordered"),
        F.col("bom"),
    )


def header_names_seen(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Every header name that arrived: first and last snapshot, deliveries, countries."""
    h = headers.join(
        deliveries.select("object_key", "feed_country", "name_date"), "object_key"
    ).select("object_key", "feed_country", "name_date", F.explode(F.array_distinct("names")).alias("header_name"))
    return h.groupBy("header_name").agg(
        F.min("name_date").alias("first_seen"),
        F.max("name_date").alias("last_seen"),
        F.count_distinct("object_key").alias("deliveries"),
        F.array_sort(F.collect_set("feed_country")).alias("countries"),
    )


def csv_structure_errors(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Records whose field count differs from the header's, and unclosed quotes.

    ``records`` needs object_key, record_no, n_fields and closed.
    """
    j = records.join(headers.select("object_key", F.size("names").alias("expected")), "object_key")
    found = F.col("n_fields")
    problem = (
        F.when(~F.col("closed"), F.lit("unclosed_quote"))
        .when(found < F.col("expected"), F.lit("short"))
        .when(found > F.col("expected"), F.lit("long"))
    )
    out = j.select(
        "object_key", "record_no", found.alias("found"), F.col("expected").cast("int"), problem.alias("problem")
    )
    return out.where(F.col("problem").isNotNull())


@pandas_udf(LongType())
def _count_not_nfc(values: pd.Series) -> pd.Series:
    """Number of strings in each array that differ from their NFC form."""
    import unicodedata

    def n(arr) -> int:
        if arr is None:
            return 0
        return sum(1 for v in arr if v is not None and unicodedata.normalize("NFC", v) != v)

    return values.map(n).astype("int64")


@pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """NFC normal form of each text."""
    import unicodedata

    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def text_hygiene(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Per object: line count, CR-terminated lines, BOM, padded and non-NFC fields,
    and records spanning lines. Python runs only on records with non-ASCII text.
    Lines are reduced to what is counted before copies are dropped, so their text isn't moved for it."""
    marks = lines.select("object_key", "line_no", F.col("line").endswith("\r").alias("crlf"), F.col("line").startswith(BOM).alias("bom"))
    per_line = marks.dropDuplicates(["object_key", "line_no"]).groupBy("object_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("crlf").alias("crlf_lines"),
        F.min_by("bom", "line_no").alias("bom"),
    )
    vals = F.filter(F.map_values("fields"), lambda v: v.isNotNull())
    non_ascii = F.exists(vals, lambda v: v.rlike("[^\\x00-\\x7F]"))
    per_rec = records.select(
        "object_key",
        F.size(F.filter(vals, lambda v: v.rlike(r"^\s|\s$"))).alias("padded"),
        F.when(non_ascii, _count_not_nfc(vals)).otherwise(F.lit(0)).alias("non_nfc"),
        (F.col("n_lines") > 1).cast("int").alias("multi"),
    ).groupBy("object_key").agg(
        F.sum("padded").alias("padded_fields"),
        F.sum("non_nfc").alias("non_nfc_fields"),
        F.sum("multi").alias("multiline_records"),
    )
    j = per_line.join(per_rec, "object_key", "left")
    return j.select(
        "object_key",
        "lines",
        "crlf_lines",
        "bom",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("padded_fields", "non_nfc_fields", "multiline_records")],
    )


def unparsable_dates(history_raw: DataFrame) -> DataFrame:
    """Non-empty date texts that the date rule cannot read, per column and text."""
    long = history_raw.select(
        "source_key",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column"), F.col(f"raw_{c}").alias("text")) for c in config.SOURCE_DATE_COLUMNS]
            )
        ).alias("e"),
    ).select("source_key", "e.column", "e.text")
    bad = long.where(F.col("text").isNotNull() & parse_us_date(F.col("text")).isNull())
    return bad.groupBy("column", "text").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_key").alias("deliveries")
    )


def unknown_supplier_names(history: DataFrame) -> DataFrame:
    """Supplier texts with no code: rows, deliveries and countries."""
    u = history.where(F.col("SPLY_NM") == config.UNKNOWN_SUPPLIER)
    return u.groupBy("SPLY_NM_FULL").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_key").alias("deliveries"),
        F.array_sort(F.collect_set("feed_country")).alias("countries"),
    )


def unmapped_country_values(history_raw: DataFrame) -> DataFrame:
    """Country texts that got no country code: rows and feed countries."""
    u = history_raw.where(F.col("CTRY_CD").isNull())
    return u.groupBy(F.col("raw_pais").alias("pais")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("feed_country")).alias("feed_countries"),
    )


def duplicate_records(history: DataFrame) -> DataFrame:
    """Groups of equal standardized records with two or more members."""
    cols = list(config.STANDARD_COLUMNS)
    g = history.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("source_key").alias("deliveries")
    )
    return g.where(F.col("occurrences") >= 2)


def quarantine_checks() -> tuple:
    """The named required-field checks, in reporting order."""
    return (
        ("no_report_date", F.col("RPRT_DT").isNull()),
        ("no_country", F.col("CTRY_CD").isNull()),
        ("no_supplier", F.col("SPLY_NM_FULL").isNull()),
        ("unknown_supplier", (F.col("SPLY_NM") == config.UNKNOWN_SUPPLIER) & F.col("SPLY_NM_FULL").isNotNull()),
        ("no_start", F.col("INV_PBL_RT_START").isNull()),
        ("no_end", F.col("INV_PBL_RT_END").isNull()),
        (
            "end_before_start",
            F.col("INV_PBL_RT_START").isNotNull()
            & F.col("INV_PBL_RT_END").isNotNull()
            & (F.col("INV_PBL_RT_END") < F.col("INV_PBL_RT_START")),
        ),
    )


def with_reasons(history: DataFrame) -> DataFrame:
    """History rows with the names of every failed required-field check."""
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in quarantine_checks()])
    return history.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def numeric_prices(history: DataFrame) -> DataFrame:
    """The three price texts of every history row as decimal(18,6)."""
    return history.select(
        "source_key",
        "record_no",
        price_number(F.col("PRC_PER_KWH_WH_IVA_PBL_RT")).alias("kwh"),
        price_number(F.col("PRC_PER_KW_WH_IVA_POT")).alias("kw"),
        price_number(F.col("PRC_PER_TRF_CHRG")).alias("charge"),
    )


def consumption_bands(history: DataFrame) -> DataFrame:
    """Each distinct consumption text as a band kind with bounds, and its rows."""
    counts = history.groupBy("CNSMPT").agg(F.count(F.lit(1)).alias("rows"))
    t = F.regexp_replace(F.col("CNSMPT"), r"^\s+|\s+$", "")
    rng = r"^([0-9]+)-([0-9]+)$"
    a = F.regexp_extract(t, rng, 1).try_cast("long")
    b = F.regexp_extract(t, rng, 2).try_cast("long")
    above = F.regexp_extract(t, r"^>([0-9]+)$", 1).try_cast("long")
    single = F.regexp_extract(t, r"^([0-9]+)$", 1).try_cast("long")
    is_range = t.rlike(rng) & a.isNotNull() & b.isNotNull() & (a <= b)
    is_above = t.rlike(r"^>[0-9]+$") & above.isNotNull()
    is_single = t.rlike(r"^[0-9]+$") & single.isNotNull()
    is_all = F.lower(t) == "todo consumo"
    kind = (
        F.when(is_range, "range").when(is_above, "above").when(is_single, "single").when(is_all, "all").otherwise("unknown")
    )
    lower = F.when(is_range, a).when(is_above, above).when(is_single, single).when(is_all, F.lit(0).cast("long"))
    upper = F.when(is_range, b).when(is_single, single)
    return counts.select(
        "CNSMPT",
        F.coalesce(kind, F.lit("unknown")).alias("kind"),
        lower.cast("long").alias("lower_kwh"),
        upper.cast("long").alias("upper_kwh"),
        "rows",
    )


def supplier_country_mismatch(history: DataFrame, directory: DataFrame) -> DataFrame:
    """Rows whose supplier code belongs to other countries than the row's."""

    per_code = directory.groupBy("code").agg(
        F.collect_set("country_code").alias("countries"), F.min("country_code").alias("supplier_country")
    )
    lookup = per_code
    rows = history.where((F.col("SPLY_NM") != config.UNKNOWN_SUPPLIER) & F.col("CTRY_CD").isNotNull())
    j = rows.join(lookup, rows["SPLY_NM"] == lookup["code"])
    return j.where(~F.array_contains("countries", F.col("CTRY_CD"))).select(
        "source_key", "record_no", "CTRY_CD", "SPLY_NM", "supplier_country"
    )


def supplier_directory_usage(history: DataFrame, directory: DataFrame) -> DataFrame:
    """How often each directory entry is matched and when it was last seen."""
    used = history.groupBy("SPLY_NM_FULL").agg(
        F.count(F.lit(1)).alias("rows"), F.max("snapshot_date").alias("last_seen")
    )
    j = directory.join(used, directory["full_name"] == used["SPLY_NM_FULL"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return j.select("full_name", "code", rows.alias("rows"), "last_seen", (rows == 0).alias("unused"))
