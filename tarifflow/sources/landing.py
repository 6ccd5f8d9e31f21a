"""Readers for the landing area.

The landing area is described by tables: a listing of objects, the text lines
of every CSV object, and the decoded cells of every workbook. Each reader
removes the exact copies that the sources may repeat, without an extra
shuffle where the caller already partitions by the copy key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions.paths import manifest_columns

LANDING_TABLES = (
    "landing_objects",
    "delivery_lines",
    "sheet_cells",
    "workbook_info",
    "supplier_directory",
    "audit_requests",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Landing:
    """Lazy handles on the landing tables of one folder."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def objects(self) -> DataFrame:
        """landing_objects: one row per object key (unique by promise)."""
        return self._get("landing_objects")

    @property
    def lines(self) -> DataFrame:
        """delivery_lines: copies of (object_key, line_no) are removed by the parser."""
        return self._get("delivery_lines")

    @property
    def cells(self) -> DataFrame:
        """sheet_cells without repeated copies of a cell."""
        return self._get("sheet_cells").dropDuplicates(
            ["object_key", "sheet_index", "row_index", "col_index"]
        )

    @property
    def workbooks(self) -> DataFrame:
        return self._get("workbook_info")

    @property
    def directory(self) -> DataFrame:
        return self._get("supplier_directory")

    @property
    def requests(self) -> DataFrame:
        return self._get("audit_requests")

    @property
    def manifest(self) -> DataFrame:
        """Objects a listing returns (non-empty, not hidden) with feed country,
        format, name dates and all listing columns."""
        return manifest_columns(self.objects).where("listed")


def landing(spark: SparkSession, folder: str) -> Landing:
    return Landing(spark, folder)
