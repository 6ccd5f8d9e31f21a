"""Union of deliveries by column name and standardization of tariff rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.codes import country_code, with_supplier_code
from tarifflow.operators.csv_records import field_by_name
from tarifflow.functions.dates import parse_us_date


def union_columns(headers: Sequence[Sequence[str]]) -> list[str]:
    """Column list of a union by name: the first input's names, then names new in
    each later input in its order. Names equal but for case are one column,
    spelled as first seen."""
    seen: dict[str, str] = {}
    for names in headers:
        for n in names:
            seen.setdefault(n.lower(), n)
    return list(seen.values())


def union_by_name(records: DataFrame, headers: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Stack the records of ordered deliveries into one all-string table.

    ``records`` are parsed records joined with their header (values,
    low_names); ``headers`` is the ordered list of (object_key, header names)
    of the deliveries, which is metadata. Every record is kept; a column a
    delivery lacks is NULL.
    """
    keys = [k for k, _ in headers]
    cols = union_columns([names for _, names in headers])
    rows = records.where(F.col("object_key").isin(keys))
    return rows.select(*[field_by_name(c).alias(c) for c in cols])


def standardize_rows(
    raw: DataFrame,
    directory: DataFrame,
    renames: Mapping[str, str] | None = None,
    countries: Mapping[str, str] | None = None,
    require_dates: bool = True,
) -> DataFrame:
    """Rename raw tariff columns, parse their dates and map names to codes.

    One output row per input row, in one projection plus a broadcast lookup.
    Renames go by exact name and skip absent sources; other columns pass
    through. The three date columns are parsed as month/day/year; country
    names become codes or NULL; SPLY_NM (last) is the directory code or
    'Unknown'. A missing date source column is an error when ``require_dates``.
    """
    renames = dict(config.RENAMES if renames is None else renames)
    src = raw.columns
    targets = {renames[c] for c in src if c in renames}
    clash = [c for c in src if c not in renames and c in targets | {config.SUPPLIER_CODE}]
    if clash:
        raise ValueError(f"input columns collide with standardized names: {clash}")
    date_targets = set(config.DATE_COLUMNS)
    if require_dates:
        missing = [s for s, t in renames.items() if t in date_targets and s not in src]
        if missing:
            raise ValueError(f"date source columns absent from every delivery: {missing}")

    out = []
    for c in src:
        t = renames.get(c, c)
        v = F.col(f"`{c}`")
        if t in date_targets:
            v = parse_us_date(v)
        elif t == "CTRY_CD":
            v = country_code(v, countries)
        out.append(v.alias(t))
    projected = raw.select(*out)
    return with_supplier_code(projected, directory)


def standardize_fields(
    parsed: DataFrame,
    directory: DataFrame,
    keep: Sequence[str] = (),
    keep_raw: Sequence[str] = (),
) -> DataFrame:
    """Standardize parsed records with a fixed schema.

    ``parsed`` are records joined with their header (raw, values, places, low_names).
    Header names match ignoring case; a column the delivery lacks gives NULL
    and other headers are dropped. ``keep`` columns of ``parsed`` are carried
    in front; ``keep_raw`` source names are carried as ``raw_<name>``.
    """
    # All texts are taken in one step: Spark would copy a lookup of its own into every use of a column.
    taken = F.transform("places", lambda place: F.nullif(F.get("raw", place), F.lit("")))
    texts = {s: F.get("_texts", F.lit(i)) for i, s in enumerate(config.RENAMES)}
    other = {s: field_by_name(s).alias(f"_{s}") for s in keep_raw if s not in texts}
    cols = [F.col(k) for k in keep]
    dates = F.transform(F.array(*[texts[s] for s, t in config.RENAMES.items() if t in config.DATE_COLUMNS]), parse_us_date)
    for s, t in config.RENAMES.items():
        v = texts[s]
        if t in config.DATE_COLUMNS:
            v = F.get("_dates", F.lit([d for d in config.RENAMES.values() if d in config.DATE_COLUMNS].index(t)))
        elif t == "CTRY_CD":
            v = country_code(v)
        cols.append(v.alias(t))
    cols += [(F.col(f"_{s}") if s in other else texts[s]).alias(f"raw_{s}") for s in keep_raw]
    read = parsed.select(*keep, taken.alias("_texts"), *other.values())
    return with_supplier_code(read.select("*", dates.alias("_dates")).select(*cols), directory)
