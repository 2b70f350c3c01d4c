"""Alerts for dormitories whose items need restocking, as their inventory lists come in.

A dormitory gets an alert when an item falls short, and a reminder every
``REMINDER_DAYS`` while all its later lists still show the item short. Between batches
the stream only remembers the items that are short now, each with its last notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions import lexicon as L
from larder.operators import cleaning, scoring
from larder.sources.tables import bounded_broadcast
from larder.streaming import batch_state

REMINDER_DAYS = 7
NOTICE = "upload_id long, item_name string, dorm_code string, kind string, uploaded_at timestamp_ntz"
SHORT = "dorm_code string, item_name string, noticed timestamp_ntz"


def _notices(known: str) -> str:
    """SQL that walks through the lists in which an item stayed short and picks those that cause a notice."""
    due = f"s.noticed IS NULL OR x.uploaded_at >= s.noticed + INTERVAL '{REMINDER_DAYS}' DAY"
    kind = "CASE WHEN s.noticed IS NULL THEN 'alert' ELSE 'reminder' END"
    start = f"named_struct('noticed', {known}, 'notices', CAST(array() AS array<struct<upload_id: bigint, uploaded_at: timestamp_ntz, kind: string>>))"
    step = (f"named_struct('noticed', x.uploaded_at, 'notices', concat(s.notices, array(named_struct("
            f"'upload_id', x.upload_id, 'uploaded_at', x.uploaded_at, 'kind', {kind}))))")
    return f"aggregate(lists, {start}, (s, x) -> IF({due}, {step}, s))"


def follow_lists(lists: DataFrame, items: DataFrame, short: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The notices that new lists cause, and the items that are short after them.

    ``lists`` holds upload_id, dorm_code and uploaded_at, later than any before; ``items`` the scored rows of
    these lists; ``short`` what was short before. Lists without a usable item count as none.
    """
    names = items.join(bounded_broadcast(lists), "upload_id").groupBy("dorm_code", "uploaded_at", "upload_id", "item_name").agg(
        (F.min_by("rule_risk", "row_no") == L.RESTOCK).alias("short"))
    found = names.groupBy("dorm_code", "uploaded_at", "upload_id").agg(F.count(F.lit(1)))
    numbered = found.select("dorm_code", "upload_id", F.row_number().over(
        Window.partitionBy("dorm_code").orderBy("uploaded_at", "upload_id")).alias("place"))  # one row a list
    last = numbered.groupBy("dorm_code").agg(F.max("place").alias("last"))
    run = F.col("place") - F.row_number().over(Window.partitionBy("dorm_code", "item_name").orderBy("place"))
    # Lists that follow each other have the same ``run``; it is 0 for the one that goes on from the lists before.
    runs = names.filter("short").join(numbered, ["dorm_code", "upload_id"]).withColumn("run", run).groupBy("dorm_code", "item_name", "run").agg(
        F.array_sort(F.collect_list(F.struct("uploaded_at", "upload_id"))).alias("lists"), F.max("place").alias("place"))
    before = short.withColumn("run", F.lit(0))
    walked = runs.join(before, ["dorm_code", "item_name", "run"], "left").withColumn("walk", F.expr(_notices("noticed")))
    notices = walked.select("dorm_code", "item_name", F.explode("walk.notices").alias("n")).select(
        "n.upload_id", "item_name", "dorm_code", "n.kind", "n.uploaded_at")
    still = walked.join(last, "dorm_code").filter("place = last").select("dorm_code", "item_name", "walk.noticed")
    return notices, still.unionByName(short.join(last, "dorm_code", "left_anti"))


def alerts_stream(files: DataFrame, rows: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends alerts and reminders at ``output`` as ``files`` (upload_id, dorm_code, uploaded_at) arrive.

    Lists arrive in the order of their upload. ``rows`` is the table of their items; a batch reads only the span of
    upload ids that it holds.
    """
    spark = files.sparkSession
    batch_state.begin(spark, f"{output}/short", SHORT)
    batch_state.begin(spark, f"{output}/notices", NOTICE)

    def follow(batch: DataFrame, batch_id: int) -> None:
        lists = batch.persist()
        low, high = lists.agg(F.min("upload_id"), F.max("upload_id")).first()
        items = scoring.with_rule_risk(cleaning.prepare_scoring_input(rows.filter(F.col("upload_id").between(F.lit(low), F.lit(high)))))
        notices, short = follow_lists(lists, items, batch_state.read(batch.sparkSession, f"{output}/short", batch_id - 1))
        batch_state.write(notices, f"{output}/notices", batch_id)
        batch_state.write(short, f"{output}/short", batch_id)
        lists.unpersist()

    writer = files.select("upload_id", "dorm_code", "uploaded_at").filter("dorm_code is not null").writeStream.option(
        "checkpointLocation", checkpoint).foreachBatch(follow)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stored_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts and reminders so far."""
    return spark.read.parquet(f"{output}/notices").drop("batch")
