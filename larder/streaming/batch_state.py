"""State that a stream keeps as one small table per micro-batch.

Batch n reads the table of batch n - 1 and writes its own, so a replayed batch
starts from the same state as before and overwrites what it wrote. Older tables
are never read again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def begin(spark: SparkSession, folder: str, schema: StructType | str) -> None:
    """Write the empty state that the first batch reads."""
    write(spark.createDataFrame([], schema), folder, -1)


def read(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/batch={batch_id}")


def write(state: DataFrame, folder: str, batch_id: int) -> None:
    state.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """The state after the last batch."""
    files = spark.read.parquet(folder).inputFiles()
    return read(spark, folder, max(int(re.search(r"/batch=(-?\d+)/", file)[1]) for file in files))
