"""The table build: newest delivery per country -> raw table -> standardized table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.operators.csv_records import headers_and_data, with_header
from tarifflow.operators.manifest import latest_snapshots, require_countries, skipped_csv_names
from tarifflow.operators.standardize import standardize_rows, union_by_name
from tarifflow.session import refuse_overlap
from tarifflow.sources.tables import publish_layer

log = logging.getLogger(__name__)

#: names of skipped deliveries written to the log; ``Deliveries.skipped`` has all of them
LOGGED_NAMES = 20


@dataclass
class Deliveries:
    """Chosen deliveries (metadata) with their parsed records."""

    chosen: list  # rows of feed_country, object_key, snapshot_date in country order
    headers: list  # (object_key, header names) in country order
    records: DataFrame  # object_key, record_no, values, low_names, fields
    #: deliveries whose name has no readable date (object_key)
    skipped: DataFrame | None = None


def choose_latest(
    manifest: DataFrame,
    lines: DataFrame,
    countries: Sequence[str],
    allow_missing: bool = False,
) -> Deliveries:
    """Pick each country's newest CSV delivery and parse it.

    Only metadata reaches the driver: one key and one header per country.
    """
    chosen = latest_snapshots(manifest, countries)
    rows = chosen.collect()
    if not allow_missing:
        require_countries(rows, countries, "CSV delivery")
    order = {c: i for i, c in enumerate(countries)}
    rows = sorted(rows, key=lambda r: order[r["feed_country"]])
    skipped = skipped_csv_names(manifest, countries)
    for s in skipped.limit(LOGGED_NAMES).collect():
        log.warning("skipped delivery with unreadable name date: %s", s["object_key"])
    keys = [r["object_key"] for r in rows]
    # A handful of keys: an IN filter reaches the Parquet scan directly.
    headers_df, data = headers_and_data(lines.where(F.col("object_key").isin(keys)))
    records = with_header(data, headers_df)
    hdr = {r["object_key"]: list(r["names"]) for r in headers_df.collect()}
    headers = [(k, hdr.get(k, [])) for k in keys]
    return Deliveries(rows, headers, records, skipped)


@dataclass
class BuildResult:
    standardized: DataFrame
    raw: DataFrame
    raw_path: str
    std_path: str
    deliveries: Deliveries


def build_rate_tables(
    spark: SparkSession,
    manifest: DataFrame,
    lines: DataFrame,
    directory: DataFrame,
    raw_root: str,
    std_root: str,
    countries: Sequence[str] = config.LOAD_COUNTRIES,
    allow_missing: bool = False,
    input_paths: Sequence[str] = (),
) -> BuildResult:
    """Build the raw and standardized tables from each country's newest delivery.

    Raw: the union by name of the deliveries, all strings, written as a new
    version of ``raw_root``. Standardized: the raw table read back, renamed,
    date-parsed and coded, written as a new version of ``std_root``. Neither
    step shuffles table rows except for the records that span lines.
    """
    refuse_overlap(spark, [raw_root, std_root], list(input_paths))
    d = choose_latest(manifest, lines, countries, allow_missing)
    raw = union_by_name(d.records, d.headers)
    raw_path = publish_layer(spark, raw, raw_root)
    raw_back = spark.read.parquet(raw_path)
    std = standardize_rows(raw_back, directory)
    std_path = publish_layer(spark, std, std_root)
    return BuildResult(spark.read.parquet(std_path), raw_back, raw_path, std_path, d)
