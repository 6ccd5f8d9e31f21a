"""Country and supplier code lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config


def country_code(name: Column, codes: Mapping[str, str] | None = None) -> Column:
    """Exact country name to its two-letter code; anything else NULL.

    The dictionary becomes a literal map, folded into the projection.
    """
    codes = dict(config.COUNTRY_CODES if codes is None else codes)
    lookup = F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])
    return F.when(name.isNotNull(), F.try_element_at(lookup, name))


def default_directory(spark: SparkSession) -> DataFrame:
    """The built-in supplier dictionary as a directory table."""
    rows = [(name, code, cc, True) for cc, name, code in config.DEFAULT_SUPPLIERS]
    return spark.createDataFrame(
        rows, "full_name string, code string, country_code string, active boolean"
    )


def with_supplier_code(
    df: DataFrame,
    directory: DataFrame,
    name_col: str = "SPLY_NM_FULL",
    out_col: str = config.SUPPLIER_CODE,
) -> DataFrame:
    """Append the code of the directory entry whose full_name equals ``name_col``
    exactly, or 'Unknown'. Never NULL.

    The directory is unique on full_name, so the left join keeps every row
    once. Spark broadcasts it if its size allows.
    """
    lookup = directory.select(F.col("full_name").alias("__sn_name"), F.col("code").alias("__sn_code"))
    cols = df.columns
    if name_col not in cols:
        return df.withColumn(out_col, F.lit(config.UNKNOWN_SUPPLIER))
    joined = df.join(lookup, df[name_col] == lookup["__sn_name"], "left")
    return joined.select(
        *[F.col("`" + c.replace("`", "``") + "`") for c in cols],
        F.coalesce(F.col("__sn_code"), F.lit(config.UNKNOWN_SUPPLIER)).alias(out_col),
    )
