"""Reports over the landing listing: arrivals, gaps, copies and ignored objects.

The listing holds one row per object. Windows here run per country over
candidate snapshots or calendar days, never over delivered lines.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.functions.paths import manifest_columns, sibling_csv_path
from tarifflow.operators.manifest import MANIFEST_SQL_CTE, csv_candidates, latest_workbooks


def name_date_rules_disagree(manifest: DataFrame) -> DataFrame:
    """Objects whose name-suffix date and first-digits date differ (NULL-aware)."""
    return manifest.where(~F.col("name_date").eqNullSafe(F.col("digits_date"))).select(
        "object_key", "name_date", "digits_date", "format"
    )


def unconverted_workbooks(manifest: DataFrame, convert_countries: Sequence[str]) -> DataFrame:
    """Workbooks without a converted CSV beside them, with the reason."""
    books = manifest.where(F.col("object_key").endswith(".xlsx"))
    twins = manifest.select(F.col("object_key").alias("twin"))
    lonely = books.join(twins, sibling_csv_path(books["object_key"]) == twins["twin"], "left_anti")
    winners = latest_workbooks(manifest, convert_countries).select(
        F.col("feed_country").alias("wc"), F.col("object_key").alias("winner")
    )
    j = lonely.join(winners, lonely["feed_country"] == winners["wc"], "left")
    in_scope = F.col("feed_country").isin(list(convert_countries))
    reason = (
        F.when(~F.coalesce(in_scope, F.lit(False)), F.lit("country not converted"))
        .when(F.col("winner").isNotNull() & (F.col("winner") != F.col("object_key")), F.lit("not newest"))
        .otherwise(F.lit("pending"))
    )
    return j.select("object_key", "feed_country", "digits_date", reason.alias("reason"))


def late_deliveries(manifest: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Deliveries that arrived well after their name date or after a newer one.

    ``superseded``: some other delivery of the country has a later name date
    and arrived strictly earlier. A running maximum of name dates over
    strictly earlier arrivals answers it per row.
    """
    rows = manifest.where(
        F.col("feed_country").isNotNull()
        & F.col("format").isin("csv", "xlsx")
        & F.col("name_date").isNotNull()
    ).withColumn("ts", F.unix_micros(F.col("last_modified").cast("timestamp")))
    w = Window.partitionBy("feed_country").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("newest_before", F.max("name_date").over(w))
    arrived = F.to_date(F.col("last_modified"))
    out = rows.select(
        "object_key",
        "feed_country",
        "name_date",
        arrived.alias("arrived"),
        F.datediff(arrived, F.col("name_date")).alias("lag_days"),
        F.coalesce(F.col("newest_before") > F.col("name_date"), F.lit(False)).alias("superseded"),
    )
    return out.where((F.col("lag_days") > max_lag_days) | F.col("superseded"))


def delivery_gaps(manifest: DataFrame, min_gap_days: int = 31) -> DataFrame:
    """Gaps longer than ``min_gap_days`` between consecutive snapshot dates."""
    dates = csv_candidates(manifest).select("feed_country", "name_date").distinct()
    w = Window.partitionBy("feed_country").orderBy("name_date")
    pairs = dates.withColumn("gap_end", F.lead("name_date").over(w))
    out = pairs.select(
        "feed_country",
        F.col("name_date").alias("gap_start"),
        "gap_end",
        F.datediff("gap_end", "name_date").alias("gap_days"),
    )
    return out.where(F.col("gap_days") > min_gap_days)


def stale_feeds(
    manifest: DataFrame, as_of: _dt.date, countries: Sequence[str], max_age_days: int = 35
) -> DataFrame:
    """Per configured country: newest snapshot arrived by ``as_of`` and its age."""
    spark = manifest.sparkSession
    d = F.lit(as_of)
    arrived = csv_candidates(manifest, countries).where(
        (F.col("last_modified").cast("timestamp") < F.lit(as_of + _dt.timedelta(days=1)).cast("timestamp"))
        & (F.col("name_date") <= d)
    )
    newest = arrived.groupBy("feed_country").agg(F.max("name_date").alias("newest_date"))
    conf = spark.createDataFrame([(c,) for c in countries], "feed_country string")
    j = conf.join(newest, "feed_country", "left")
    age = F.datediff(d, F.col("newest_date"))
    return j.select(
        "feed_country",
        "newest_date",
        age.alias("age_days"),
        (F.col("newest_date").isNull() | (age > max_age_days)).alias("stale"),
    )


def _best_by_date(cands: DataFrame) -> DataFrame:
    """One row per (country, name date): the smallest key of that date."""
    return cands.groupBy("feed_country", "name_date").agg(F.min("object_key").alias("object_key"))


def _calendar(spark, countries: Sequence[str], first: _dt.date, last: _dt.date) -> DataFrame:
    conf = spark.createDataFrame([(c,) for c in countries], "feed_country string")
    return conf.select(
        "feed_country",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("day"),
    )


def snapshot_in_force_by_day(
    manifest: DataFrame, countries: Sequence[str], first: _dt.date, last: _dt.date
) -> DataFrame:
    """For each country and day, the delivery with the latest name date on or before it.

    An as-of lookup: snapshot dates and calendar days are stacked and a
    running "last non-NULL" per country carries the latest snapshot forward.
    """
    spark = manifest.sparkSession
    snaps = _best_by_date(csv_candidates(manifest, countries)).select(
        "feed_country",
        F.col("name_date").alias("day"),
        F.lit(0).alias("kind"),
        F.struct("name_date", "object_key").alias("snap"),
    )
    days = _calendar(spark, countries, first, last).select(
        "feed_country", "day", F.lit(1).alias("kind"), F.lit(None).cast(snaps.schema["snap"].dataType).alias("snap")
    )
    w = Window.partitionBy("feed_country").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    s = snaps.unionByName(days).withColumn("cur", F.last("snap", ignorenulls=True).over(w))
    return s.where((F.col("kind") == 1) & F.col("cur").isNotNull()).select(
        "feed_country",
        "day",
        F.col("cur.object_key").alias("object_key"),
        F.col("cur.name_date").alias("snapshot_date"),
    )


def refresh_inputs_by_arrival(
    manifest: DataFrame, countries: Sequence[str], first: _dt.date, last: _dt.date
) -> DataFrame:
    """For each country and day, the delivery a daily refresh would have found.

    Candidates count from the day they arrived. A running minimum of
    (negated name date, key) over arrivals picks the newest name, ties to the
    smallest key. ``late_by_days`` compares with the name-date choice.
    """
    spark = manifest.sparkSession
    cands = csv_candidates(manifest, countries).select(
        "feed_country",
        F.to_date(F.col("last_modified")).alias("day"),
        F.lit(0).alias("kind"),
        F.struct((-F.unix_date("name_date")).alias("neg"), F.col("object_key")).alias("snap"),
    )
    days = _calendar(spark, countries, first, last).select(
        "feed_country", "day", F.lit(1).alias("kind"), F.lit(None).cast(cands.schema["snap"].dataType).alias("snap")
    )
    w = Window.partitionBy("feed_country").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    s = cands.unionByName(days).withColumn("best", F.min("snap").over(w))
    found = s.where((F.col("kind") == 1) & F.col("best").isNotNull()).select(
        "feed_country",
        "day",
        F.col("best.object_key").alias("object_key"),
        F.date_from_unix_date(-F.col("best.neg")).alias("snapshot_date"),
    )
    by_name = snapshot_in_force_by_day(manifest, countries, first, last).select(
        "feed_country", "day", F.col("snapshot_date").alias("named")
    )
    j = found.join(by_name, ["feed_country", "day"], "left")
    return j.select(
        "feed_country",
        "day",
        "object_key",
        "snapshot_date",
        F.datediff(F.col("snapshot_date"), F.col("named")).alias("late_by_days"),
    )


def landing_inventory_summary(objects: DataFrame) -> DataFrame:
    """Objects, bytes, empties, name-date range and last arrival per folder and format."""
    m = manifest_columns(objects)
    return m.groupBy("feed_country", "format").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty"),
        F.min("name_date").alias("first_date"),
        F.max("name_date").alias("last_date"),
        F.max("last_modified").alias("last_arrival"),
    )


def ignored_objects(objects: DataFrame) -> DataFrame:
    """Objects that no conversion or build would read, with every reason."""
    m = manifest_columns(objects)
    k = F.col("object_key")
    is_csv_cand = (
        F.col("listed")
        & F.col("feed_country").isNotNull()
        & F.col("matches_name")
        & k.endswith(".csv")
        & F.col("name_date").isNotNull()
    )
    is_book_cand = (
        F.col("listed")
        & k.endswith(".xlsx")
        & F.col("feed_country").isNotNull()
        & F.col("digits_date").isNotNull()
    )
    reasons = F.array(
        F.when(F.col("size_bytes") == 0, F.lit("empty")),
        F.when(F.regexp_extract(k, r"([^/]*)$", 1).rlike(r"^[_.]"), F.lit("hidden")),
        F.when(F.col("feed_country").isNull(), F.lit("no_country")),
        F.when(~(k.endswith(".csv") | k.endswith(".xlsx")), F.lit("other_format")),
        F.when(~F.col("matches_name"), F.lit("name_mismatch")),
        F.when(k.endswith(".csv") & F.col("name_date").isNull(), F.lit("bad_name_date")),
    )
    return m.where(~(is_csv_cand | is_book_cand)).select(
        "object_key", F.filter(reasons, lambda r: r.isNotNull()).alias("reasons")
    )


def redelivered_snapshots(objects: DataFrame) -> DataFrame:
    """Snapshots delivered more than once for one country and date, and the winner."""
    c = csv_candidates(manifest_columns(objects).where("listed"))
    g = c.groupBy("feed_country", "name_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("object_key")).alias("keys"),
        (F.count_distinct("etag") == 1).alias("same_etag"),
        F.min("object_key").alias("winner"),
    )
    return g.where(F.col("n") >= 2).select("feed_country", "name_date", "keys", "same_etag", "winner")


# Reference SQL (DuckDB dialect) for the listing reports, built on the
# manifest computed in SQL; used to test the operators above.

def delivery_size_check(objects: DataFrame, lines: DataFrame, listing: DataFrame, files: DataFrame) -> DataFrame:
    """Listed size of every object against the bytes that arrived, to find truncated uploads.

    ``objects`` lists what came as text ``lines``, ``listing`` what came as
    whole ``files``. A line's feed counts as one byte, so an object with lines
    may have one byte more than listed: its last line may end without one.
    """
    per_object = lines.groupBy("object_key").agg(F.sum(F.octet_length("line") + F.lit(1).cast("long")).alias("delivered"))
    of_lines = objects.select("object_key", F.col("size_bytes").alias("listed_bytes")).join(per_object, "object_key", "full")
    of_lines = of_lines.where(F.col("delivered").isNotNull() | F.lower("object_key").endswith(".csv"))
    per_file = files.select("object_key", F.octet_length("content").cast("long").alias("delivered"))
    of_files = listing.select("object_key", F.col("size_bytes").alias("listed_bytes")).join(per_file, "object_key", "full")
    both = of_lines.withColumn("slack", F.when(F.col("delivered").isNotNull(), -1).otherwise(0)).unionByName(
        of_files.withColumn("slack", F.lit(0))
    )
    sized = both.withColumn("delivered_bytes", F.coalesce("delivered", F.lit(0).cast("long"))).withColumn(
        "missing_bytes", F.col("listed_bytes") - F.col("delivered_bytes")
    )
    status = (
        F.when(F.col("missing_bytes").isNull(), "unlisted")
        .when(F.col("missing_bytes") > 0, "truncated")
        .when(F.col("missing_bytes") >= F.col("slack"), "complete")
        .otherwise("longer")
    )
    return sized.select("object_key", "listed_bytes", "delivered_bytes", "missing_bytes", status.alias("status"))


NAME_DATE_RULES_DISAGREE_SQL = MANIFEST_SQL_CTE + """
SELECT object_key, name_date, digits_date, format FROM manifest
WHERE name_date IS DISTINCT FROM digits_date
"""

LANDING_INVENTORY_SUMMARY_SQL = MANIFEST_SQL_CTE + """
SELECT feed_country, format, count(*) AS objects, sum(size_bytes) AS bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty,
       min(name_date) AS first_date, max(name_date) AS last_date, max(last_modified) AS last_arrival
FROM manifest_all GROUP BY feed_country, format
"""

DELIVERY_GAPS_SQL = MANIFEST_SQL_CTE + """
, d AS (
  SELECT DISTINCT feed_country, name_date FROM manifest
  WHERE feed_country IS NOT NULL AND matches_name AND object_key LIKE '%.csv' AND name_date IS NOT NULL
), p AS (
  SELECT feed_country, name_date AS gap_start,
         lead(name_date) OVER (PARTITION BY feed_country ORDER BY name_date) AS gap_end
  FROM d
)
SELECT feed_country, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM p WHERE gap_end - gap_start > 31
"""

REDELIVERED_SNAPSHOTS_SQL = MANIFEST_SQL_CTE + """
SELECT feed_country, name_date, list_sort(list(object_key)) AS keys,
       count(DISTINCT etag) = 1 AS same_etag, min(object_key) AS winner
FROM manifest
WHERE feed_country IS NOT NULL AND matches_name AND object_key LIKE '%.csv' AND name_date IS NOT NULL
GROUP BY feed_country, name_date HAVING count(*) >= 2
"""

DELIVERY_SIZE_CHECK_SQL = """
WITH arrived AS (
  SELECT object_key, SUM(octet_length(encode(line)) + 1) AS bytes, 1 AS slack FROM delivery_lines GROUP BY object_key
  UNION ALL SELECT object_key, octet_length(content), 0 FROM inbox_files
), listed AS (
  SELECT object_key, size_bytes FROM landing_objects
  WHERE lower(object_key) LIKE '%.csv' OR object_key IN (SELECT object_key FROM delivery_lines)
  UNION ALL SELECT object_key, size_bytes FROM inbox_listing
)
SELECT object_key, size_bytes, COALESCE(bytes, 0), size_bytes - COALESCE(bytes, 0),
  CASE WHEN size_bytes IS NULL THEN 'unlisted'
       WHEN size_bytes > COALESCE(bytes, 0) THEN 'truncated'
       WHEN size_bytes + COALESCE(slack, 0) >= COALESCE(bytes, 0) THEN 'complete'
       ELSE 'longer' END
FROM listed FULL JOIN arrived USING (object_key)
"""
