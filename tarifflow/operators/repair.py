"""Country and supplier codes for history rows whose texts don't match exactly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators.history import HISTORY_COLUMNS


def repair_codes(history: DataFrame, clusters: DataFrame, countries: Mapping[str, str] = config.COUNTRY_CODES) -> DataFrame:
    """Fill in the codes that exact matching missed; codes that it found never change.

    ``history`` carries the country text as ``raw_pais``. It gives the country when it equals a code or
    a country's name but for letter case and outer white space. ``clusters`` (name, code) gives the
    supplier. The columns country_repaired and supplier_repaired mark the rows that changed. Rows move only
    if the clusters are too many to be broadcast.
    """
    known = {name.lower(): code for name, code in countries.items()} | {code.lower(): code for code in countries.values()}
    lookup = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    name = F.lower(F.regexp_replace("raw_pais", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    country = F.when(F.col("CTRY_CD").isNull() & name.isNotNull(), F.try_element_at(lookup, name))
    codes = clusters.where("code is not null").select(F.col("name").alias("cluster_name"), F.col("code").alias("cluster_code"))
    joined = history.join(codes, F.col("SPLY_NM_FULL") == F.col("cluster_name"), "left")
    supplier = F.when(F.col("SPLY_NM") == config.UNKNOWN_SUPPLIER, F.col("cluster_code"))
    new = {"CTRY_CD": F.coalesce("CTRY_CD", country), "SPLY_NM": F.coalesce(supplier, "SPLY_NM")}
    return joined.select(
        *[new[c].alias(c) if c in new else F.col(c) for c in HISTORY_COLUMNS],
        country.isNotNull().alias("country_repaired"),
        (supplier.isNotNull() & (supplier != F.col("SPLY_NM"))).alias("supplier_repaired"),
    )
