"""Streaming jobs run to completion over the tables in a folder.

Each function streams one table's files from ``tables_dir`` with an
``availableNow`` trigger, waits for the stream to drain, and returns the
table the stream maintains. Checkpoint and table live in ``run_dir``: a run
with the folder of an earlier one resumes from its checkpoint. Without it
each run gets a new folder under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.functions import lexicon as L
from larder.plans import sql_parts as P
from larder.plans import uploads
from larder.sources.tables import load, output_dir
from larder.streaming import feedback_stream as S
from larder.streaming import restock_alerts
from larder.streaming import review_sessions as sessions


def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = load(spark, tables_dir, name).schema
    # A pattern, because a stream cannot be given a single file; it also takes a folder of part files.
    return S.read_stream(spark, f"{tables_dir}/{name}.parque[t]", schema)


def ingest_feedback_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The review table kept by the streaming ingest: one row per event."""
    base = run_dir or output_dir(spark, "ingest_feedback_stream")
    S.review_table_stream(_stream_of(spark, tables_dir, "feedback_log"), f"{base}/table",
                          f"{base}/checkpoint").awaitTermination()
    return S.stored_rows(spark, f"{base}/table")


def feedback_rejections_by_day_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming per-day rejection counts, as of the end of the stream."""
    base = run_dir or output_dir(spark, "feedback_rejections_by_day_stream")
    S.rejections_by_day_stream(_stream_of(spark, tables_dir, "feedback_log"), f"{base}/result",
                               f"{base}/checkpoint").awaitTermination()
    return S.rejections_by_day(spark, f"{base}/result")


def score_uploads_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rule-only scores stored by the streaming upload scorer."""
    base = run_dir or output_dir(spark, "score_uploads_stream")
    S.rule_scores_stream(_stream_of(spark, tables_dir, "upload_rows"), f"{base}/table",
                         f"{base}/checkpoint").awaitTermination()
    return S.stored_rows(spark, f"{base}/table")


def restock_alerts_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """One alert when a dormitory's item needs restocking, and a reminder each week while it stays so."""
    base = run_dir or output_dir(spark, "restock_alerts_stream")
    restock_alerts.alerts_stream(_stream_of(spark, tables_dir, "upload_files"), uploads.upload_rows(spark, tables_dir), f"{base}/table",
                                 f"{base}/checkpoint").awaitTermination()
    return restock_alerts.stored_alerts(spark, f"{base}/table")


def review_sessions(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Bursts of reviews of an item without a long pause, with the share of rejected ones."""
    base = run_dir or output_dir(spark, "review_sessions")
    sessions.sessions_stream(_stream_of(spark, tables_dir, "feedback_log"), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return sessions.stored_sessions(spark, f"{base}/table")


# SQL (DuckDB) stating the final table each stream maintains.

def _verdict(c: str) -> str:
    return f"NULLIF({P.trim(c)}, '')"


INGEST_FEEDBACK_STREAM_SQL = f"""
SELECT DISTINCT ON (event_seq) event_seq, timestamp, written_at, item_name, predicted_category, predicted_risk,
  {_verdict('category_accepted')} AS category_accepted, {_verdict('risk_accepted')} AS risk_accepted
FROM feedback_log ORDER BY event_seq"""

FEEDBACK_REJECTIONS_BY_DAY_STREAM_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (event_seq) * FROM feedback_log ORDER BY event_seq),
v AS (SELECT CAST(timestamp AS DATE) AS day, predicted_category, {_verdict('category_accepted')} AS cat,
             {_verdict('risk_accepted')} AS risk FROM ev WHERE timestamp IS NOT NULL)
SELECT day, predicted_category, count(*) FILTER (WHERE cat IS NOT NULL OR risk IS NOT NULL) AS reviewed,
  count(*) FILTER (WHERE cat = '{L.REJECTED}') AS category_rejected,
  count(*) FILTER (WHERE risk = '{L.REJECTED}') AS risk_rejected
FROM v GROUP BY day, predicted_category"""

SCORE_UPLOADS_STREAM_SQL = "WITH " + P.SCORING_INPUT.strip() + f"""
SELECT upload_id, row_no, {P.rule_risk()} AS rule_risk, '{L.SOURCE_DEGRADED}' AS decision_source,
  {P.days_left()} AS estimated_remaining_days
FROM typed"""


REVIEW_SESSIONS_SQL = f"""
WITH log AS (SELECT DISTINCT ON (event_seq) {P.trim('item_name')} AS item_name, timestamp, {_verdict('category_accepted')} AS cat,
  {_verdict('risk_accepted')} AS risk FROM feedback_log),
marked AS (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY item_name ORDER BY timestamp) < INTERVAL 6 HOURS AS joined
  FROM log WHERE item_name <> '' AND timestamp IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (WHERE joined IS NOT TRUE) OVER (PARTITION BY item_name ORDER BY timestamp) AS session FROM marked)
SELECT item_name, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS reviews,
  count(*) FILTER (WHERE cat = '{L.REJECTED}' OR risk = '{L.REJECTED}') / nullif(count(*) FILTER (WHERE coalesce(cat, risk) IS NOT NULL), 0)
    AS rejected_share
FROM numbered GROUP BY item_name, session"""
