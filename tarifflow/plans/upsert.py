"""The table of current tariffs, kept current by merging new deliveries into it.

Rows lie in buckets of their tariff key. A load writes only the buckets that its deliveries
touch; a small record, written last, names the load that holds each bucket's current rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators.history import delivery_history
from tarifflow.operators.manifest import csv_candidates
from tarifflow.session import run_token
from tarifflow.sources.tables import current_version, publish_layer

KEY, VALUE = list(config.TARIFF_KEY), list(config.TARIFF_VALUE)
CURRENT_COLUMNS = (*KEY, *VALUE, "SPLY_NM", "source_key", "snapshot_date")
#: tariffs that a bucket is planned for when the table is made
BUCKET_ROWS = 1 << 20
LOADED = "source_key string, etag string"
BUCKETS = "bucket int, run string, buckets int"


def _newest(rows: DataFrame) -> DataFrame:
    """The row of the latest delivery for each tariff key."""
    rest = ["snapshot_date", "source_key", "record_no", *VALUE, "SPLY_NM"]
    return rows.groupBy(*KEY).agg(F.max(F.struct(*rest)).alias("row")).select(*KEY, "row.*")


def _recorded(spark: SparkSession, version: str | None, part: str, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema) if version is None else spark.read.schema(schema).parquet(f"{version}/part={part}")


def read_current_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """The table as its newest record describes it."""
    return _rows(spark, root, _committed(spark, root)).select(*CURRENT_COLUMNS)


def _committed(spark: SparkSession, root: str) -> str | None:
    """Folder of the record that the newest finished load wrote."""
    version = current_version(spark, f"{root}/loads")
    return None if version is None else spark.read.parquet(version).first()["record"]


def _rows(spark: SparkSession, root: str, record: str, touched: DataFrame | None = None) -> DataFrame:
    """Rows of all buckets, or of touched ones; only their folders are read."""
    buckets = _recorded(spark, record, "buckets", BUCKETS)
    if touched is not None:
        buckets = buckets.join(touched, "bucket", "left_semi")
    folders = [f"{root}/data/run={r['run']}/bucket={r['bucket']}" for r in buckets.collect()]
    schema = spark.read.parquet(f"{record}/part=schema").schema
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert_current_tariffs(
    spark: SparkSession, manifest: DataFrame, lines: DataFrame, directory: DataFrame, root: str, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Merge deliveries that the table at ``root`` doesn't hold yet into it, by tariff key; return the table.

    Only new deliveries are parsed, and only buckets with one of their tariffs are read and written. If a
    delivery that was loaded has changed (by etag) or is no longer listed, an older delivery's row may have
    to come back, so the table is made anew from all deliveries. A load that stops leaves the table as it was.
    """
    record = _committed(spark, root)
    listed = csv_candidates(manifest)
    now = listed.select(F.col("object_key").alias("source_key"), "etag")
    loaded = _recorded(spark, record, "loaded", LOADED)
    if record is not None and not loaded.join(now, ["source_key", "etag"], "left_anti").isEmpty():
        record, loaded = None, loaded.limit(0)
    fresh = listed.join(loaded.select(F.col("source_key").alias("object_key")), "object_key", "left_anti")
    if record is not None and fresh.isEmpty():
        return read_current_tariffs(spark, root)
    token = run_token()
    staged = spark.read.parquet(publish_layer(spark, _newest(delivery_history(fresh, lines, directory)), f"{root}/staged"))
    kept = _recorded(spark, record, "buckets", BUCKETS)
    known = kept.select("buckets").first()
    buckets = known["buckets"] if known else staged.count() // bucket_rows + 1
    bucketed = staged.withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int"))
    touched = bucketed.select("bucket").distinct()
    merged = staged if record is None else staged.unionByName(_rows(spark, root, record, touched))
    data = f"{root}/data/run={token}"
    (
        _newest(merged)
        .withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int"))
        .repartition("bucket")
        .write.mode("errorifexists")
        .partitionBy("bucket")
        .parquet(data)
    )
    written = touched.select("bucket", F.lit(token).alias("run"), F.lit(buckets).alias("buckets"))
    new = f"{root}/records/run={token}"
    kept.join(touched, "bucket", "left_anti").unionByName(written).write.parquet(f"{new}/part=buckets")
    now.write.parquet(f"{new}/part=loaded")
    staged.limit(0).write.parquet(f"{new}/part=schema")
    publish_layer(spark, spark.createDataFrame([(new,)], "record string"), f"{root}/loads")
    return read_current_tariffs(spark, root)
