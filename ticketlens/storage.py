"""Where jobs keep intermediate and output tables.

All writes go below the shared folder that the cluster names in
`spark.checkpoint.dir`, so a lost executor or a restarted driver finds them
again.  Only a local session without such a folder (a laptop or a test run)
gets a private one, which the log names; on a cluster that is an error.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)
_SUBDIR = "ticketlens"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir")
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ticketlens-checkpoints-")
        _log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the shared folder, for outputs that reruns reuse."""
    return "/".join([checkpoint_root(spark), _SUBDIR, *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared folder for one run's outputs."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished (its _SUCCESS marker exists)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stamp(spark: SparkSession, path: str) -> str:
    """A text that changes when files are added to a table or replaced."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return "absent"
    size = fs.getContentSummary(hpath)
    return f"{fs.getFileStatus(hpath).getModificationTime()}-{size.getLength()}-{size.getFileCount()}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and start later plans from the files.

    A retry never recomputes the upstream plan, a lost executor loses nothing,
    and each later plan reads only the columns and row groups it needs.
    """
    path = fresh_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
