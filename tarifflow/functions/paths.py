"""Column functions over object keys: feed country, format and file-name dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segment(key: Column | str) -> Column:
    """The text after the key's last '/'."""
    return F.regexp_extract(_c(key), r"([^/]*)$", 1)


def feed_country(key: Column | str) -> Column:
    """``<cc>`` when the key's second segment is ``public_rates_<cc>``, else NULL."""
    cc = F.regexp_extract(_c(key), r"^[^/]*/public_rates_([^/]+)/", 1)
    return F.when(cc != "", cc)


def file_format(key: Column | str) -> Column:
    """Lower-cased text after the last '.' of the last segment; NULL without a '.'."""
    seg = last_segment(key)
    return F.when(seg.contains("."), F.lower(F.substring_index(seg, ".", -1)))


def is_hidden(key: Column | str) -> Column:
    """Last segment starts with '_' or '.', as markers and temporary files do."""
    return last_segment(key).rlike(r"^[_.]")


def suffix_date(key: Column | str) -> Column:
    """Date named by the text after the key's last '_' up to the next '.'.

    NULL unless that text is exactly eight digits forming a real yyyyMMdd date.
    """
    token = F.substring_index(F.substring_index(_c(key), "_", -1), ".", 1)
    return F.when(token.rlike(r"^[0-9]{8}$"), F.try_to_date(token, "yyyyMMdd"))


def embedded_date(key: Column | str) -> Column:
    """Date named by the leftmost eight consecutive digits after the first segment."""
    k = _c(key)
    rest = F.substring(k, F.instr(k, "/") + 1, F.length(k) + 1)
    token = F.regexp_extract(rest, r"([0-9]{8})", 1)
    return F.when(token != "", F.try_to_date(token, "yyyyMMdd"))


def matches_name(key: Column | str, country: Column | str) -> Column:
    """Last segment contains ``public_rate_<country>_``; false without a country."""
    pattern = F.concat(F.lit("public_rate_"), _c(country), F.lit("_"))
    return F.coalesce(last_segment(key).contains(pattern), F.lit(False))


def sibling_csv_path(key: Column | str) -> Column:
    """The key with every '.xlsx' replaced by '.csv'."""
    return F.replace(_c(key), F.lit(".xlsx"), F.lit(".csv"))


def manifest_columns(objects: DataFrame) -> DataFrame:
    """Add feed_country, format, name_date, digits_date, matches_name and listed.

    ``listed`` marks objects a file listing would return: non-empty and not
    hidden. The input keeps all its columns.
    """
    k = F.col("object_key")
    return (
        objects.withColumn("feed_country", feed_country(k))
        .withColumn("format", file_format(k))
        .withColumn("name_date", suffix_date(k))
        .withColumn("digits_date", embedded_date(k))
        .withColumn("matches_name", matches_name(k, F.col("feed_country")))
        .withColumn("listed", (F.col("size_bytes") > 0) & ~is_hidden(k))
    )
