"""Keeping tables current without rebuilding them: per-country partitions and
an incrementally loaded delivery history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.operators.csv_records import headers_and_data, lines_of, same_key, with_header
from tarifflow.operators.history import HISTORY_COLUMNS, standardize_history
from tarifflow.operators.manifest import csv_candidates, newest_per_country
from tarifflow.operators.standardize import standardize_fields
from tarifflow.session import run_token
from tarifflow.sources.tables import current_version, publish_layer

# --- per-country partitions ----------------------------------------------------


def newest_rows_by_country(
    manifest: DataFrame, lines: DataFrame, directory: DataFrame, countries: Sequence[str] | None
) -> DataFrame:
    """Standardized rows of each country's newest CSV delivery, tagged with feed_country.

    Header names match ignoring case; columns a delivery lacks are NULL.
    ``countries=None`` takes every country of the listing.
    """
    newest = newest_per_country(csv_candidates(manifest, countries), "name_date")
    headers, data = headers_and_data(lines_of(lines, newest))
    listed = newest.select(F.col("object_key").alias("source_key"), "feed_country")
    recs = with_header(data, headers).join(F.broadcast(listed), same_key(F.col("object_key"), F.col("source_key")))
    std = standardize_fields(recs, directory, keep=("feed_country",))
    cols = [c for c in std.columns if c != "feed_country"] + ["feed_country"]
    return std.select(*cols)


def replace_country_partitions(rows: DataFrame, path: str) -> None:
    """Overwrite only the feed_country partitions present in ``rows``.

    Spark's dynamic partition overwrite leaves every other country's
    partition untouched.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed_country")
        .parquet(path)
    )


# --- incremental history -------------------------------------------------------

#: so many keys of new deliveries at most are written into the scan's filter
PUSHED_KEYS = 1000

STATE_SCHEMA = "source_key string, etag string, run string"


def read_state(spark: SparkSession, state_root: str) -> DataFrame:
    v = current_version(spark, f"{state_root}/loaded")
    if v is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.parquet(v)


def read_history(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The history as the newest committed state records it, or None when empty.

    Rows live in one folder per loading run; the state names, per delivery,
    the run that loaded its current rows. Rows of reloaded or vanished
    deliveries stay on storage but are never read back.
    """
    state = read_state(spark, state_root)
    runs = sorted({r["run"] for r in state.select("run").distinct().collect()})
    if not runs:
        return None
    data = spark.read.parquet(*[f"{state_root}/data/run={r}" for r in runs])
    return data.join(state.select("source_key", "run"), ["source_key", "run"], "left_semi").select(*HISTORY_COLUMNS)


def incremental_history_load(
    spark: SparkSession,
    manifest: DataFrame,
    lines: DataFrame,
    directory: DataFrame,
    state_root: str,
) -> DataFrame:
    """Load only new or changed deliveries (by etag) and drop vanished ones.

    ``manifest`` must carry etag. Unchanged deliveries are not read again.
    The new state is committed last, as a new version: a run stopped at any
    point leaves the previous state in force, and the next completed run
    reaches the same table as a full rebuild.
    """
    cands = csv_candidates(manifest)
    state = read_state(spark, state_root)
    current = cands.select(F.col("object_key").alias("source_key"), "etag")
    fresh = current.join(state, ["source_key", "etag"], "left_anti")
    kept = state.join(current, ["source_key", "etag"], "left_semi")
    token = run_token()
    fresh_deliveries = cands.join(fresh.select(F.col("source_key").alias("object_key")), "object_key", "left_semi")
    # a usual run has few new deliveries: their keys then reach the scan, which skips the rest
    keys = [r["source_key"] for r in fresh.select("source_key").limit(PUSHED_KEYS + 1).collect()]
    if len(keys) <= PUSHED_KEYS:
        mine = lines.where(F.col("object_key").isin(keys))
    else:
        mine = lines_of(lines, fresh_deliveries)
    headers, data = headers_and_data(mine)
    rows = standardize_history(fresh_deliveries, with_header(data, headers), directory).withColumn("run", F.lit(token))
    rows.write.mode("errorifexists").parquet(f"{state_root}/data/run={token}")
    new_state = kept.unionByName(fresh.withColumn("run", F.lit(token)))
    publish_layer(spark, new_state, f"{state_root}/loaded")
    out = read_history(spark, state_root)
    if out is None:
        return spark.createDataFrame([], rows.drop("run").schema)
    return out
