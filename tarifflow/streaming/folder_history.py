"""The tariff history of a landing folder, loaded file by file as uploads are completed.

New files start a batch. What a batch loads follows from the folder and from a record of what is loaded
already, so a file that was still growing is found again later. The record is written after the rows that it
names: rows of a batch that stopped are never read, and its files are loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions.paths import manifest_columns, sibling_csv_path
from tarifflow.operators.full_history import complete_history
from tarifflow.operators.history import HISTORY_COLUMNS
from tarifflow.plans.incremental import read_history, read_state
from tarifflow.session import run_token
from tarifflow.sources.files import file_sizes, folder_lines
from tarifflow.sources.tables import publish_layer, read_layer
from tarifflow.sources.workbook_files import scan_workbooks, workbook_cells, workbook_properties

FILE = "path string, modificationTime timestamp, length bigint, content binary"
LINES = "object_key string, line_no bigint, line string"


def load_complete_files(spark: SparkSession, root: str, expected: DataFrame, directory: DataFrame, work: str) -> None:
    """Load every complete file below ``root`` that the history at ``work`` doesn't hold yet.

    A file is complete when it has the size that ``expected`` (object_key, size_bytes) gives for it. Others
    are held back and listed by ``held_back_files``. A complete workbook that can't be read counts as loaded, without rows.
    """
    sizes = expected.select("object_key", F.col("size_bytes").alias("expected_bytes"))
    found = file_sizes(spark, root).join(sizes, "object_key", "left")
    found = spark.read.parquet(publish_layer(spark, found, f"{work}/seen"))  # uploads go on: decide once
    is_complete = F.col("size_bytes").eqNullSafe(F.col("expected_bytes"))
    publish_layer(spark, found.where(~is_complete).select("object_key", "size_bytes", "expected_bytes"), f"{work}/held")
    state = read_state(spark, work)
    loaded = state.select(F.col("source_key").alias("object_key"))
    manifest = manifest_columns(found.where(is_complete).join(loaded, "object_key", "left_anti")).where("listed and feed_country is not null")
    new = [r["object_key"] for r in manifest.select("object_key").collect()]
    if not new:
        return
    csvs, books = ([k for k in new if k.lower().endswith(end)] for end in (".csv", ".xlsx"))
    lines = folder_lines(spark, root, csvs) if csvs else spark.createDataFrame([], LINES)
    scan = spark.read.parquet(publish_layer(spark, scan_workbooks(spark, root, books), f"{work}/workbooks"))
    token = run_token()
    rows = complete_history(manifest, lines, workbook_cells(scan), workbook_properties(scan), directory)
    rows.withColumn("run", F.lit(token)).write.mode("errorifexists").parquet(f"{work}/data/run={token}")
    done = manifest.select(F.col("object_key").alias("source_key"), F.lit(None).cast("string").alias("etag"), F.lit(token).alias("run"))
    publish_layer(spark, state.unionByName(done), f"{work}/loaded")


def stream_folder_history(spark: SparkSession, root: str, expected: DataFrame, directory: DataFrame, work: str) -> None:
    """Load the files that have arrived below ``root`` since the last run into the history at ``work``.

    Progress is kept there, so a run that stopped is continued by the next one. Each run ends with a look
    at files held back earlier, whose growth alone starts no batch. A look covers the whole folder, so all
    new files make one batch: smaller ones would only look again at what the first has loaded.
    """
    files = spark.readStream.format("binaryFile").schema(FILE).option("recursiveFileLookup", True)
    arrivals = files.load(root).select("path")

    def load(_: DataFrame, __: int) -> None:  # the new files only say that it is time to look
        load_complete_files(spark, root, expected, directory, work)

    stream = arrivals.writeStream.foreachBatch(load).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
    stream.start().awaitTermination()
    load_complete_files(spark, root, expected, directory, work)


def read_folder_history(spark: SparkSession, work: str) -> DataFrame:
    """The history loaded so far. A workbook gives way to its converted CSV file, whichever came first."""
    rows = read_history(spark, work)
    if rows is None:
        raise FileNotFoundError(f"no file has been loaded into {work}")
    converted = read_state(spark, work).select(F.col("source_key").alias("csv_key"))
    is_book = F.col("source_key").endswith(".xlsx")
    return rows.join(converted, is_book & (sibling_csv_path(F.col("source_key")) == F.col("csv_key")), "left_anti").select(*HISTORY_COLUMNS)


def held_back_files(spark: SparkSession, work: str) -> DataFrame:
    """Files that weren't complete at the last look: object_key, size_bytes, expected_bytes (NULL: not announced)."""
    return read_layer(spark, f"{work}/held")
