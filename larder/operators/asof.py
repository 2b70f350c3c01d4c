"""As-of join: put next to each row the newest fact that was known at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour(at: Column) -> Column:
    return F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")) * 24 + F.hour(at)


def latest_before(rows: DataFrame, facts: DataFrame, key: str, at: str, fact: str) -> DataFrame:
    """Add to each row the greatest ``fact`` of its ``key`` whose time is not after the row's ``at``.

    ``fact`` is a struct that starts with its time; later fields decide between
    equal times. Rows without an earlier fact get null. Neither ``key`` nor ``at`` may be null.

    A key is worked on in hours, so a busy one spreads over many tasks: each hour
    gets the newest fact of all hours before it as one more row, and then needs no other.
    """
    empty_row, empty_fact = F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType), F.lit(None).cast(facts.schema[fact].dataType)
    time = F.col(fact)[facts.schema[fact].dataType[0].name]
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_row"), empty_fact.alias("_fact"))
    known = facts.select(F.col(key).alias("_key"), time.alias("_at"), empty_row.alias("_row"), F.col(fact).alias("_fact"))
    both = asked.unionByName(known).withColumn("_hour", _hour(F.col("_at")))
    hours = both.groupBy("_key", "_hour").agg(F.max("_fact").alias("_fact"), F.count("_row").alias("_asked"))
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)  # one row an hour
    carried = hours.withColumn("_fact", F.max("_fact").over(earlier)).filter("_asked > 0 and _fact is not null").select(
        "_key", F.col("_fact")[facts.schema[fact].dataType[0].name].alias("_at"), empty_row.alias("_row"), "_fact", "_hour")
    up_to_now = Window.partitionBy("_key", "_hour").orderBy("_at")  # includes facts of the same moment
    return both.unionByName(carried).withColumn("_fact", F.max("_fact").over(up_to_now)).filter("_row is not null").select(
        "_row.*", F.col("_fact").alias(fact))
