"""Session-level helpers: working folders, file system calls.

Jobs never change session settings that other work shares. Output that must
outlive a task goes to the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``. Without the setting a
    local session gets a private folder; a cluster has no folder that all its
    machines share, so the call fails there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="tarifflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_token() -> str:
    """A token that sorts by creation time and never repeats."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for one job's outputs."""
    return "/".join([checkpoint_root(spark), "tarifflow", *parts])


def new_run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the workspace; nothing else ever writes there."""
    return workspace(spark, *parts, run_token())


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, for overlap checks."""
    fs, hpath = _jvm_path(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def refuse_overlap(spark: SparkSession, outputs: list[str], inputs: list[str]) -> None:
    """Raise when an output path equals, contains or lies inside an input path.

    Overwriting a path that the same job reads destroys the data it is reading.
    """
    qin = [qualified(spark, p) for p in inputs if p]
    for out in outputs:
        q = qualified(spark, out)
        for i in qin:
            if q == i or q.startswith(i + "/") or i.startswith(q + "/"):
                raise ValueError(f"output path {out} overlaps input path {i}")


def rename_over(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target`` in one step, in place of a file that is there."""
    jvm = spark.sparkContext._jvm
    fs, path = _jvm_path(spark, target)
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(jvm.org.apache.hadoop.fs.Path(source)), fs.makeQualified(path), options)


def write_text_file(spark: SparkSession, lines: DataFrame, target: str) -> None:
    """Write the column ``line``, ordered by ``line_no``, as one text file at exactly ``target``.

    The file is finished under a hidden name beside it and then takes its place, so readers find the old
    or the new one. A folder of that name is kept under a hidden name.
    """
    folder, _, name = target.rpartition("/")
    staging = f"{folder}/.{name}.{run_token()}"
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("errorifexists").option("lineSep", "\n").text(staging)
    part = next(c for c in list_children(spark, staging) if c.startswith("part-"))
    fs, path = _jvm_path(spark, target)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        fs.rename(path, _jvm_path(spark, f"{folder}/.{name}.replaced-{run_token()}")[1])
    rename_over(spark, f"{staging}/{part}", target)
    fs.delete(_jvm_path(spark, staging)[1], True)
