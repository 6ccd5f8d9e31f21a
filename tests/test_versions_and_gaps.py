"""Table versions, the history with workbooks, coverage gaps and repeated streamed lines."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tarifflow.plans import folder_jobs as jobs
from tarifflow.plans.build import build_rate_tables
from tarifflow.sources.landing import landing
from tarifflow.streaming import jobs as streaming


def rows_of(df):
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


def test_an_earlier_version_comes_back_whole(spark, odd, tmp_path):
    land = landing(spark, odd)
    early = land.manifest.where("last_modified < '2024-07-01'")
    want = build_rate_tables(spark, early, land.lines, land.directory, str(tmp_path / "raw"), str(tmp_path / "std"), allow_missing=True).standardized
    found = jobs.restore_earlier_refresh(spark, odd)
    assert found.columns == want.columns and rows_of(found) == rows_of(want)
    assert rows_of(spark.table(jobs.VERSIONED_TABLE)) == rows_of(want)


def test_complete_history_adds_unconverted_workbooks(spark, odd):
    whole, csvs = jobs.complete_history(spark, odd), jobs.standardize_all_deliveries(spark, odd)
    assert rows_of(whole.where("source_key like '%.csv'")) == rows_of(csvs)
    listed = {r.object_key for r in jobs.landing_manifest(spark, odd).where("matches_name and name_date is not null").collect()}
    have = {r.source_key for r in csvs.select("source_key").distinct().collect()}
    rows = Counter(r.object_key for r in jobs.decode_workbook_rows(spark, odd).collect())
    want = {k: rows[k] for k in listed if k.endswith(".xlsx") and k.replace(".xlsx", ".csv") not in have and rows[k]}
    assert want and want == {r.source_key: r["count"] for r in whole.where("source_key like '%.xlsx'").groupBy("source_key").count().collect()}


def test_gaps_match_a_walk_over_all_days(spark, odd):
    last = dt.date(2024, 12, 31)
    covered = {}
    for r in jobs.repair_history_codes(spark, odd).collect():
        a, b = r.INV_PBL_RT_START, r.INV_PBL_RT_END
        if a and b and a < b and a <= last and r.SPLY_NM != "Unknown":
            days = covered.setdefault((r.feed_country, r.SPLY_NM, r.RT, r.TP_CHRG, r.CNSMPT), set())
            days.update(range(a.toordinal(), min(b.toordinal(), last.toordinal() + 1)))
    want = set()
    for key, days in covered.items():
        open_ = None
        for day in range(min(days), last.toordinal() + 2):
            free = day not in days and day <= last.toordinal()
            if free and open_ is None:
                open_ = day
            if not free and open_ is not None:
                want.add((*key, dt.date.fromordinal(open_), dt.date.fromordinal(day), day > last.toordinal()))
                open_ = None
    found = [tuple(r) for r in jobs.tariff_coverage_gaps(spark, odd).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_lines_that_are_sent_again_lose_nothing(spark, odd, tmp_path):
    land = landing(spark, odd)
    lines = land.lines.withColumn("late", F.crc32(F.concat("object_key", F.col("line_no").cast("string")).cast("binary")) % 3 == 0)
    # the first batch has two thirds of the lines and half of those again
    again = lines.where("not late").where("line_no % 2 = 0")
    for n, part in enumerate((lines.where("not late").union(again), lines.where("late"))):
        part.drop("late").coalesce(1).write.parquet(str(tmp_path / f"in/{n}"))
    stream = spark.readStream.schema(land.lines.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(str(tmp_path / "in"))
    out = streaming.stream_history_ingest(spark, stream, land.objects, land.directory, str(tmp_path / "work"))
    want = jobs.standardize_all_deliveries(spark, odd)
    assert rows_of(streaming.read_history_batches(spark, out, want.schema)) == rows_of(want)
    # finished deliveries are not carried on from batch to batch
    waiting, done = (spark.read.parquet(str(tmp_path / f"work/{part}")) for part in ("waiting/batch=1", "emitted"))
    assert done.count() and not waiting.join(done, "object_key").count()
