"""Jobs that read the files people hand in: inventory lists and interview workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources import files
from larder.sources.tables import load


def read_inventory_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every handed-in inventory list as strings, and the lists that cannot be read."""
    return files.read_inventory_files(load(spark, tables_dir, "list_files"), "file_id", "file_name")


def read_interview_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item and profile field of the handed-in interviews, and the workbooks that cannot be read."""
    return files.read_interview_workbooks(load(spark, tables_dir, "interview_files"), "file_id", "file_name")
