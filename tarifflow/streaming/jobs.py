"""Structured Streaming versions of the refresh, the history load and the audit.

Each stream processes micro-batches with ``foreachBatch``. Every write a
batch makes goes to a folder named by its batch id and is replaced if the
batch is replayed, so a restart from the checkpoint applies no batch twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.paths import manifest_columns
from tarifflow.operators.csv_records import headers_and_data, lines_of, with_header
from tarifflow.operators.history import HISTORY_COLUMNS, standardize_history
from tarifflow.operators.manifest import csv_candidates, latest_snapshots
from tarifflow.operators.requests import answer_requests, end_date_counts
from tarifflow.plans.build import build_rate_tables
from tarifflow.session import list_children


def _batches(spark: SparkSession, root: str) -> list[str]:
    return [f"{root}/{n}" for n in list_children(spark, root) if n.startswith("batch=")]


def _read_batches(spark: SparkSession, root: str, schema, before: int | None = None, newest: bool = False) -> DataFrame:
    """Rows of all batches, or of those before one, which may be running again after a stop; or of the newest of them."""
    numbers = sorted(int(p.rpartition("=")[2]) for p in _batches(spark, root))
    numbers = [n for n in numbers if before is None or n < before]
    paths = [f"{root}/batch={n}" for n in (numbers[-1:] if newest else numbers)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if trigger_once else q
    handle = q.start()
    handle.awaitTermination()
    return handle


# --- landing refresh -----------------------------------------------------------------


def stream_landing_refresh(
    spark: SparkSession,
    objects_stream: DataFrame,
    lines: DataFrame,
    directory: DataFrame,
    work: str,
    countries: Sequence[str] = config.LOAD_COUNTRIES,
) -> str:
    """Keep the standardized table current as landing objects arrive.

    Arrived objects accumulate per batch. When the newest delivery of any
    country changes, both tables are rebuilt over the objects arrived so far
    (countries without a delivery yet are left out). Returns the root of the
    standardized layer.
    """
    arrived_root, applied_root = f"{work}/arrived", f"{work}/applied"
    raw_root, std_root = f"{work}/raw", f"{work}/standardized"
    schema = objects_stream.schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{arrived_root}/batch={batch_id}")
        arrived = _read_batches(spark, arrived_root, schema)
        manifest = manifest_columns(arrived).where("listed")
        chosen = sorted(
            (r["feed_country"], r["object_key"]) for r in latest_snapshots(manifest, countries).collect()
        )
        applied = _read_batches(spark, applied_root, "batch long, feed_country string, object_key string")
        last = applied.agg(F.max("batch")).collect()[0][0]
        before = sorted(
            (r["feed_country"], r["object_key"])
            for r in applied.where(F.col("batch") == F.lit(last)).collect()
        ) if last is not None else None
        if chosen and chosen != before:
            build_rate_tables(spark, manifest, lines, directory, raw_root, std_root, countries, allow_missing=True)
        rows = [(batch_id, c, k) for c, k in chosen]
        spark.createDataFrame(rows, "batch long, feed_country string, object_key string").write.mode(
            "overwrite"
        ).parquet(f"{applied_root}/batch={batch_id}")

    _run(objects_stream.writeStream.foreachBatch(apply), f"{work}/checkpoint")
    return std_root


# --- history ingest ---------------------------------------------------------------------


def stream_history_ingest(
    spark: SparkSession,
    lines_stream: DataFrame,
    objects: DataFrame,
    directory: DataFrame,
    work: str,
) -> str:
    """Append each delivery's standardized records once all its lines arrived.

    A delivery is complete when the bytes of its arrived lines (plus line
    feeds) reach the listed size. A line that is sent again counts once, so a
    retried upload doesn't look complete too early. Completed deliveries are
    parsed once and appended. Lines of the others wait for the next batch, which
    reads nothing else of earlier ones. Returns the folder of the history batches.
    """
    staged_root, waiting_root = f"{work}/lines", f"{work}/waiting"
    done_root, out_root = f"{work}/emitted", f"{work}/history"
    deliveries = csv_candidates(manifest_columns(objects).where("listed"))
    line_schema = lines_stream.schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staged_root}/batch={batch_id}")
        done = _read_batches(spark, done_root, "object_key string", before=batch_id)
        arrived = lines_of(
            spark.read.schema(line_schema)
            .parquet(f"{staged_root}/batch={batch_id}")
            .unionByName(_read_batches(spark, waiting_root, line_schema, before=batch_id, newest=True)),
            deliveries.join(done, "object_key", "left_anti"),
        )
        seen = (
            arrived.select("object_key", "line_no", (F.octet_length("line") + 1).alias("bytes"))
            .dropDuplicates(["object_key", "line_no"])
            .groupBy("object_key")
            .agg(F.sum("bytes").alias("bytes"))
        )
        complete = (
            deliveries.join(seen, "object_key")
            .where(F.col("bytes") >= F.col("size_bytes"))
        )
        complete.select("object_key").write.mode("overwrite").parquet(f"{work}/complete/batch={batch_id}")
        keys = spark.read.schema("object_key string").parquet(f"{work}/complete/batch={batch_id}")
        done_now = deliveries.join(keys, "object_key", "left_semi")
        headers, data = headers_and_data(lines_of(arrived, keys))
        rows = standardize_history(done_now, with_header(data, headers), directory)
        rows.write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}")
        arrived.join(F.broadcast(keys), "object_key", "left_anti").write.mode("overwrite").parquet(f"{waiting_root}/batch={batch_id}")
        keys.write.mode("overwrite").parquet(f"{done_root}/batch={batch_id}")

    _run(lines_stream.writeStream.foreachBatch(apply), f"{work}/checkpoint")
    return out_root


def read_history_batches(spark: SparkSession, out_root: str, schema) -> DataFrame:
    return _read_batches(spark, out_root, schema).select(*HISTORY_COLUMNS)


# --- audit requests ---------------------------------------------------------------------


def stream_audit_requests(
    spark: SparkSession,
    requests_stream: DataFrame,
    std_by_country: DataFrame,
    work: str,
    default_countries: Sequence[str] = config.LOAD_COUNTRIES,
) -> str:
    """Answer requests as they stream in, once per request_id.

    Requests may arrive in any order and however late: each batch leaves out
    those that earlier batches have answered. Answers are appended per batch. ``std_by_country`` (feed_country, INV_PBL_RT_END) is read once
    and reduced to counts per country and end date before the stream starts.
    """
    out_root = f"{work}/answers"
    counts_path = f"{work}/end_counts"
    end_date_counts(std_by_country).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    defaults = F.array(*[F.lit(c) for c in default_countries])

    def apply(batch: DataFrame, batch_id: int) -> None:
        answered = _read_batches(spark, out_root, "request_id long", before=batch_id)
        eff = batch.dropDuplicates(["request_id"]).join(answered, "request_id", "left_anti").select(
            "request_id",
            F.coalesce(F.col("as_of"), F.to_date("requested_at")).alias("as_of"),
            "label",
            F.array_distinct(F.coalesce(F.col("countries"), defaults)).alias("countries"),
        )
        answer_requests(eff, counts).write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}")

    _run(requests_stream.writeStream.foreachBatch(apply), f"{work}/checkpoint")
    return out_root
