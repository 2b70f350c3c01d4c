"""Exact positions without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition key moves every
row into one task, and a window partitioned by a low-cardinality label (4
risk states, 7 categories) moves each label into one task. ``positions``
instead range-partitions the rows on ``(group, order)`` once, numbers them inside
each partition as they lie there and adds each partition's offset within its group, taken from
a per-partition count table of at most partitions x groups rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.tables import ensure_checkpoint_dir


def positions(df: DataFrame, order: list[Column], group: list[str] | None = None, name: str = "position",
              partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` within each ``group`` (or overall).

    ``order`` must be a total order within a group. The range-partitioned,
    locally sorted rows are checkpointed to the shared folder so that the
    partition counts and the numbering see the same rows in the same
    partitions, and a lost executor recomputes nothing upstream.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group = group or []
    keys = [F.col(g) for g in group] + order
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Rows of a group lie side by side in a partition, so its first row's number turns row numbers into positions.
    ranged = ranged.withColumns({"_pid": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).checkpoint(eager=True)
    counts = ranged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # A NULL group value is a group of its own: match group keys null-safely.
    renamed = offsets.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_pid", "_offset", "_first")
    cond = [ranged["_pid"] == renamed["_pid"]] + [
        ranged[g].eqNullSafe(renamed[f"_g{i}"]) for i, g in enumerate(group)]
    # The offsets table has at most one row per (group, partition).
    return (
        ranged.join(F.broadcast(renamed), cond)
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long"))
        .drop(renamed["_pid"]).drop(*[f"_g{i}" for i in range(len(group))])
        .drop("_pid", "_row", "_offset", "_first")
    )


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` over the whole table."""
    return positions(df, order, None, name)
