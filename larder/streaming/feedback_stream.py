"""Structured Streaming over the review log and over incoming upload rows.

All three jobs read Parquet files as they land in a folder and keep a table of
the rows seen so far, one folder per micro-batch. A batch drops repeats within
itself and rows whose key an earlier batch has stored, then overwrites its own
folder. So a replayed batch is harmless, a row may arrive however late, and the
stream holds no state besides its checkpoint: nothing grows in memory and no
watermark drops a row.

* ``review_table_stream``: the review log without writer retries.
* ``rejections_by_day_stream``: reviews and rejections per event day and
  predicted category, counted once per new review and summed when read.
* ``rule_scores_stream``: upload rows scored in rule-only mode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larder.functions import lexicon as L
from larder.functions.text import null_if_token
from larder.operators import cleaning, scoring


def read_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def store_new_rows(rows: DataFrame, key: list[str], output: str, checkpoint: str, available_now: bool = True,
                   derive: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start a stream that stores each ``key`` once at ``output``, whenever it arrives.

    With ``derive``, each batch also stores what it makes of the new rows under
    ``output/derived``, and the rows themselves are kept as keys only.
    """
    spark = rows.sparkSession
    kept = rows.select(*key) if derive else rows
    # An empty first batch, so that there is a table to compare with and to read.
    spark.createDataFrame([], kept.schema).write.mode("overwrite").parquet(f"{output}/rows/batch=-1")
    if derive:
        spark.createDataFrame([], derive(spark.createDataFrame([], rows.schema)).schema).write.mode("overwrite").parquet(
            f"{output}/derived/batch=-1")

    def store(batch: DataFrame, batch_id: int) -> None:
        earlier = batch.sparkSession.read.parquet(f"{output}/rows").filter(F.col("batch") < batch_id).select(*key)
        new = batch.dropDuplicates(key).join(earlier, key, "left_anti").select(*rows.columns).persist()
        if derive:
            derive(new).write.mode("overwrite").parquet(f"{output}/derived/batch={batch_id}")
        new.select(*kept.columns).write.mode("overwrite").parquet(f"{output}/rows/batch={batch_id}")
        new.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_rows(spark: SparkSession, output: str, part: str = "rows") -> DataFrame:
    """The table that a stream keeps at ``output``."""
    return spark.read.parquet(f"{output}/{part}").drop("batch")


def review_columns(log: DataFrame) -> DataFrame:
    """Review rows with verdicts trimmed (blank as NULL)."""
    return log.select(
        "event_seq", "timestamp", "written_at", "item_name", "predicted_category", "predicted_risk",
        null_if_token(F.col("category_accepted"), [""]).alias("category_accepted"),
        null_if_token(F.col("risk_accepted"), [""]).alias("risk_accepted"),
    )


def review_rows(log: DataFrame) -> DataFrame:
    """The reviews of a finished log, writer retries dropped."""
    return review_columns(log).dropDuplicates(["event_seq"])


def review_table_stream(log: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the de-duplicated review table at ``output``."""
    return store_new_rows(review_columns(log), ["event_seq"], output, checkpoint, available_now)


def rejection_counts(reviews: DataFrame) -> DataFrame:
    """Reviews and rejections per event day and predicted category."""
    cat, risk = F.col("category_accepted"), F.col("risk_accepted")
    return reviews.filter(F.col("timestamp").isNotNull()).groupBy(
        F.to_date("timestamp").alias("day"), "predicted_category").agg(
        F.count_if(cat.isNotNull() | risk.isNotNull()).alias("reviewed"),
        F.count_if(cat == L.REJECTED).alias("category_rejected"),
        F.count_if(risk == L.REJECTED).alias("risk_rejected"),
    )


def rejections_by_day_stream(log: DataFrame, output: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream that counts each new review once, in its batch's folder at ``output``."""
    return store_new_rows(review_columns(log), ["event_seq"], output, checkpoint, available_now, rejection_counts)


def rejections_by_day(spark: SparkSession, output: str) -> DataFrame:
    """The counts of ``rejections_by_day_stream``, summed over its batches."""
    counts = ["reviewed", "category_rejected", "risk_rejected"]
    return stored_rows(spark, output, "derived").groupBy("day", "predicted_category").agg(
        *[F.sum(c).alias(c) for c in counts])


def rule_scores(rows: DataFrame) -> DataFrame:
    """Rule-only risk and days left of uploaded rows."""
    scored = scoring.with_days_left(scoring.with_rule_risk(cleaning.prepare_scoring_input(rows)))
    return scored.select(
        *cleaning.UPLOAD_KEY, "rule_risk", F.lit(L.SOURCE_DEGRADED).alias("decision_source"),
        "estimated_remaining_days")


def rule_scores_stream(rows: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that stores rule-only scores of new upload rows at ``output``."""
    return store_new_rows(rule_scores(rows), cleaning.UPLOAD_KEY, output, checkpoint, available_now)
