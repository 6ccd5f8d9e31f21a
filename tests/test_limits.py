"""Late requests, long chains, odd header names and sessions without settings."""

import datetime as dt

from pyspark.sql import functions as F

from tarifflow.functions.codes import with_supplier_code
from tarifflow.operators.suppliers import match_form
from tarifflow.session import checkpoint_root
from tarifflow.streaming.jobs import stream_audit_requests

REQUEST = "request_id long, requested_at timestamp, as_of date, label string, countries array<string>"


def test_late_requests_are_all_answered_once(spark, tmp_path):
    day = dt.datetime(2024, 6, 1)
    rows = [(i, day - dt.timedelta(days=30 * i), None, "rates", ["gt"]) for i in range(8)]
    source = str(tmp_path / "requests")
    for part in (rows[:4], rows[4:] + rows[:2]):  # newest first, two of them sent again
        spark.createDataFrame(part, REQUEST).coalesce(1).write.mode("append").parquet(source)
    ends = spark.createDataFrame([("gt", dt.date(2024, 1, 1))], "feed_country string, INV_PBL_RT_END date")
    stream = spark.readStream.schema(REQUEST).option("maxFilesPerTrigger", 1).parquet(source)
    out = stream_audit_requests(spark, stream, ends, str(tmp_path / "work"))
    assert sorted(r.request_id for r in spark.read.parquet(out).collect()) == list(range(8))


def test_header_names_with_dots_pass_through(spark):
    rows = spark.createDataFrame([("ACME", "x")], "SPLY_NM_FULL string, `nota.1` string")
    directory = spark.createDataFrame([("ACME", "AC")], "full_name string, code string")
    out = with_supplier_code(rows, directory, out_col="code").first()
    assert (out["nota.1"], out["code"]) == ("x", "AC")


def test_match_form_ignores_outer_white_space_of_any_kind(spark):
    row = spark.createDataFrame([("\tAcme \n Corp ",)], "t string").select(match_form(F.col("t"))).first()
    assert row[0] == "ACME CORP"


def test_checkpoint_root_is_stable(spark):
    assert checkpoint_root(spark) == checkpoint_root(spark)
