"""Reading the named Parquet tables a deployment keeps in one folder.

Each table is read with an explicit column projection by the caller, so
Spark prunes columns at the scan; filters written after ``load`` reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. A local session without that setting
    gets a fresh private folder; a cluster session without it is an error,
    because executors can only share a folder the cluster names.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = sc.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    value = tempfile.mkdtemp(prefix="larder-")
    sc.setCheckpointDir(value)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/larder-output/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")


def bounded_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted, and the planner (with
    adaptive execution) picks a shuffle join from the sizes it measures.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df
