"""Sessions of reviews, kept up to date as reviews stream in.

Reviews of an item belong to one session while less than ``PAUSE`` lies between
them. A late review may extend a session or join two. Sessions that no late
review can reach any more are written once; only the open ones are read and written
by each batch, so its work does not grow with the age of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions import lexicon as L
from larder.functions.text import trim_ws
from larder.streaming import batch_state
from larder.streaming.feedback_stream import review_columns

PAUSE_HOURS = 6
LATEST_DAYS = 20  # a review arrives at most this long after it was made
SESSION = "item_name string, started timestamp_ntz, ended timestamp_ntz, reviews long, judged long, rejected long"


def sessions_of(reviews: DataFrame) -> DataFrame:
    """Short sessions: the reviews of an item that fall into one stretch of ``PAUSE_HOURS`` on the clock.

    They always belong together, so a busy item is counted before its rows meet in one task.
    """
    cat, risk = F.col("category_accepted"), F.col("risk_accepted")
    hours = F.datediff(F.to_date("timestamp"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("timestamp")
    return reviews.groupBy("item_name", F.floor(hours / PAUSE_HOURS).alias("stretch")).agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count(F.lit(1)).alias("reviews"),
        F.count_if(cat.isNotNull() | risk.isNotNull()).alias("judged"),
        F.count_if((cat == L.REJECTED) | (risk == L.REJECTED)).alias("rejected")).drop("stretch")


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Join sessions of an item between which there is no long pause."""
    order = Window.partitionBy("item_name").orderBy("started", "ended")
    before = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("started") >= before + F.expr(f"INTERVAL '{PAUSE_HOURS}' HOUR"), F.lit(True))
    numbered = sessions.withColumn("apart", apart).withColumn("session", F.count_if("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("item_name", "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        *[F.sum(c).alias(c) for c in ("reviews", "judged", "rejected")]).drop("session")


def sessions_stream(log: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the sessions of a review log at ``output``.

    Repeated rows (by event_seq) count once; Spark keeps the numbers seen in its state store. The log
    arrives in the order of ``written_at``.
    """
    spark = log.sparkSession
    for part in ("open", "closed"):
        batch_state.begin(spark, f"{output}/{part}", SESSION)
    reviews = review_columns(log).dropDuplicates(["event_seq"]).withColumn("item_name", trim_ws("item_name"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        written = batch.agg(F.max("written_at")).first()[0]
        new = sessions_of(batch.filter("timestamp is not null and item_name <> ''"))
        merged = merge_sessions(new.unionByName(batch_state.read(session, f"{output}/open", batch_id - 1))).persist()
        done = F.coalesce(F.col("ended") <= F.lit(written).cast("timestamp_ntz") - F.expr(
            f"INTERVAL '{24 * LATEST_DAYS + PAUSE_HOURS}' HOUR"), F.lit(False))
        batch_state.write(merged.filter(done), f"{output}/closed", batch_id)
        batch_state.write(merged.filter(~done), f"{output}/open", batch_id)
        merged.unpersist()
        batch.unpersist()

    writer = reviews.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stored_sessions(spark: SparkSession, output: str) -> DataFrame:
    """All sessions so far, with the share of reviews with a verdict that reject something.

    Merging once more also puts right reviews that came later than ``LATEST_DAYS``.
    """
    closed = spark.read.parquet(f"{output}/closed").drop("batch")
    return merge_sessions(closed.unionByName(batch_state.latest(spark, f"{output}/open"))).select(
        "item_name", "started", "ended", "reviews", F.try_divide("rejected", "judged").alias("rejected_share"))
