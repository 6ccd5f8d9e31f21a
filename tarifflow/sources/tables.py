"""Reading and writing the pipeline's tables.

A *layer* is a folder of versions: every write goes to a new sub-folder and
a version counts only once Spark has committed it (its ``_SUCCESS`` marker
exists). Readers take the newest committed version. A job stopped mid-write
therefore never shows a partial table, and a rerun replaces rather than
appends. Earlier versions are left in place for the retention policy of the
storage; this library never deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifflow.session import list_children, path_exists, run_token

VERSION_PREFIX = "v="


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of a layer, oldest first."""
    out = []
    for name in list_children(spark, root):
        if name.startswith(VERSION_PREFIX) and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(f"{root}/{name}")
    return out


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def publish_layer(
    spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as a new version of the layer at ``root``; return its folder."""
    target = f"{root.rstrip('/')}/{VERSION_PREFIX}{run_token()}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


def read_layer(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of a layer; an error when there is none."""
    v = current_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(v)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make the Parquet files at ``path`` queryable as ``name``.

    The name is a view that is pointed at the new files in one step: readers
    always find one whole version, with exactly the columns of its files.
    Column names resolve case-insensitively, as Spark SQL does by default.
    """
    query = f"SELECT * FROM parquet.`{path.replace('`', '``')}`"
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "VIEW":
        raise ValueError(f"{name} is a table that this library didn't register")
    spark.sql(f"ALTER VIEW {name} AS {query}" if exists else f"CREATE VIEW {name} AS {query}")
    return spark.table(name)


def restore_version(spark: SparkSession, name: str, root: str, version: str) -> DataFrame:
    """Point a registered name at an earlier (or later) committed version of the layer at ``root``.

    ``committed_versions`` lists what there is. Nothing is rebuilt, so it works without the deliveries.
    """
    if version not in committed_versions(spark, root):
        raise LookupError(f"{version} is no committed version of {root}")
    return register_table(spark, name, version)


def read_table_by_name(spark: SparkSession, name: str) -> DataFrame:
    """All columns of a registered table; a missing table is an error."""
    if not spark.catalog.tableExists(name):
        raise LookupError(f"table {name} is not registered")
    return spark.table(name)


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as headed CSV into a folder that must not exist yet.

    Fields with commas, quotes or line breaks are quoted with doubled quotes;
    NULL is an empty field; outer spaces are kept; dates are yyyy-MM-dd.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(folder)
    )


def read_export_csv(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read an export written by ``export_csv`` back with its schema."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(folder)
    )
