"""Operators over the landing listing: manifest, candidates and newest snapshots.

The listing is metadata (one row per object), far smaller than the data it
points to. Selection of newest snapshots is done with map-side partial
aggregation, so even a country holding most objects never forces one task to
sort all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.functions.paths import manifest_columns

MANIFEST_COLUMNS = (
    "object_key",
    "feed_country",
    "format",
    "name_date",
    "digits_date",
    "matches_name",
    "size_bytes",
    "last_modified",
)


def landing_manifest(objects: DataFrame) -> DataFrame:
    """Listed objects (non-empty, not hidden) with feed country, format and dates."""
    return manifest_columns(objects).where("listed").select(*MANIFEST_COLUMNS)


def csv_candidates(manifest: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """CSV deliveries a build can read: named for their folder's country, '.csv'
    (case counts) and a readable name date. ``countries=None`` keeps all."""
    m = manifest.where(
        F.col("feed_country").isNotNull()
        & F.col("matches_name")
        & F.col("object_key").endswith(".csv")
        & F.col("name_date").isNotNull()
    )
    if countries is not None:
        m = m.where(F.col("feed_country").isin(list(countries)))
    return m


def skipped_csv_names(manifest: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """CSV keys of configured folders whose name date cannot be read."""
    m = manifest.where(
        F.col("feed_country").isNotNull()
        & F.col("matches_name")
        & F.col("object_key").endswith(".csv")
        & F.col("name_date").isNull()
    )
    if countries is not None:
        m = m.where(F.col("feed_country").isin(list(countries)))
    return m.select("object_key", "feed_country")


def workbook_candidates(manifest: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Workbooks a conversion can read: '.xlsx' (case counts) with a digits date."""
    m = manifest.where(
        F.col("feed_country").isNotNull()
        & F.col("object_key").endswith(".xlsx")
        & F.col("digits_date").isNotNull()
    )
    if countries is not None:
        m = m.where(F.col("feed_country").isin(list(countries)))
    return m


def newest_per_country(candidates: DataFrame, date_col: str) -> DataFrame:
    """Top-1 candidate per feed_country: latest ``date_col``, ties to the smallest key.

    Implemented as a min over (negated day number, key): a partial aggregation
    that scales with hot countries, instead of a window sort per country.
    """
    best = F.min(
        F.struct(
            (-F.unix_date(F.col(date_col))).alias("neg_day"),
            F.col("object_key").alias("object_key"),
        )
    )
    return (
        candidates.groupBy("feed_country")
        .agg(best.alias("b"))
        .select(
            "feed_country",
            F.col("b.object_key").alias("object_key"),
            F.date_from_unix_date(-F.col("b.neg_day")).alias("snapshot_date"),
        )
    )


def latest_snapshots(manifest: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Each configured country's newest CSV delivery by the date in its name."""
    return newest_per_country(csv_candidates(manifest, countries), "name_date")


def latest_workbooks(manifest: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Each configured country's newest workbook by the first digits date of its key."""
    return newest_per_country(workbook_candidates(manifest, countries), "digits_date")


def require_countries(chosen_rows: list, countries: Sequence[str], what: str) -> None:
    """Fail naming every configured country that has no chosen object."""
    have = {r["feed_country"] for r in chosen_rows}
    missing = [c for c in countries if c not in have]
    if missing:
        raise ValueError(f"no {what} for configured countries: {', '.join(missing)}")


# Reference SQL (DuckDB dialect) over the landing_objects table: the same
# manifest computed independently of Spark, used to test the operators above.
MANIFEST_SQL_CTE = r"""
WITH parts AS (
  SELECT object_key, size_bytes, last_modified, etag,
         regexp_extract(object_key, '([^/]*)$', 1) AS seg,
         NULLIF(regexp_extract(object_key, '^[^/]*/public_rates_([^/]+)/', 1), '') AS feed_country,
         split_part(CASE WHEN contains(object_key, '_')
                         THEN regexp_extract(object_key, '_([^_]*)$', 1) ELSE object_key END, '.', 1) AS name_token,
         NULLIF(regexp_extract(substr(object_key, strpos(object_key, '/') + 1), '([0-9]{8})', 1), '') AS digits_token
  FROM landing_objects
), manifest_all AS (
  SELECT object_key, feed_country,
         CASE WHEN contains(seg, '.') THEN lower(regexp_extract(seg, '\.([^.]*)$', 1)) END AS format,
         CASE WHEN regexp_full_match(name_token, '[0-9]{8}')
              THEN CAST(try_strptime(name_token, '%Y%m%d') AS DATE) END AS name_date,
         CAST(try_strptime(digits_token, '%Y%m%d') AS DATE) AS digits_date,
         COALESCE(contains(seg, 'public_rate_' || feed_country || '_'), false) AS matches_name,
         size_bytes, last_modified, etag,
         size_bytes > 0 AND NOT regexp_matches(seg, '^[_.]') AS listed
  FROM parts
), manifest AS (
  SELECT * FROM manifest_all WHERE listed
)
"""

LANDING_MANIFEST_SQL = MANIFEST_SQL_CTE + """
SELECT object_key, feed_country, format, name_date, digits_date, matches_name, size_bytes, last_modified
FROM manifest
"""

LATEST_SNAPSHOT_SQL = MANIFEST_SQL_CTE + """
SELECT feed_country,
       first(object_key ORDER BY name_date DESC, object_key) AS object_key,
       max(name_date) AS snapshot_date
FROM manifest
WHERE feed_country IN ('bo', 'hn', 'gt', 'sv') AND matches_name
  AND object_key LIKE '%.csv' AND name_date IS NOT NULL
GROUP BY feed_country
"""
