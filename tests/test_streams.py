"""Streams over files arriving in a folder: a restart from the checkpoint neither loses nor repeats rows.

Each test splits a table into two file batches (the review log in arrival
order, as it is written), runs the stream to the end of the first, stops,
adds the second plus repeats of some first-batch rows (writer retries) and
restarts from the same checkpoint, then compares the final table with the
same computation done in one batch.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from larder.plans import streams
from larder.streaming import feedback_stream as S
from tests.conftest import assert_same, duck


def _two_batches(spark, tables_dir: str, name: str, split_col: str, order: str):
    """Folder path and a function that lands the second half of ``name`` in it."""
    base = tempfile.mkdtemp(prefix="larder-stream-")
    src = os.path.join(base, "in")
    table = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    values = sorted(r[0] for r in table.select(split_col).collect())
    cut = values[len(values) // 2]
    first = table.filter(F.col(split_col) <= cut)
    # Writer retries: some rows of the first half land again in the second.
    second = table.filter(F.col(split_col) > cut).unionByName(first.orderBy(order).limit(25))
    first.write.parquet(f"{src}/part=1")

    def land_second():
        second.write.parquet(f"{src}/part=2")

    return base, src, table, land_second


def test_review_table_survives_restart(spark, small):
    base, src, table, land_second = _two_batches(spark, small, "feedback_log", "written_at", "written_at")
    log = S.read_stream(spark, src, table.schema, files_per_batch=1)
    S.review_table_stream(log, f"{base}/out", f"{base}/cp").awaitTermination()
    land_second()
    log = S.read_stream(spark, src, table.schema, files_per_batch=1)
    S.review_table_stream(log, f"{base}/out", f"{base}/cp").awaitTermination()
    got = S.stored_rows(spark, f"{base}/out")
    expected = S.review_rows(table)
    assert got.columns == expected.columns
    assert got.select("event_seq").distinct().count() == got.count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_job_resumes_and_keeps_reviews_that_arrive_days_late(spark, small, tmp_path):
    table = spark.read.parquet(f"{small}/feedback_log.parquet")
    middle = table.agg(F.expr("percentile(unix_micros(cast(written_at as timestamp)), 0.5)")).first()[0]
    newer = F.unix_micros(F.col("written_at").cast("timestamp")) >= middle
    # The newer half lands first; the older half follows, many days behind.
    folder = f"{tmp_path}/in/feedback_log.parquet"
    for part in (newer, ~newer):
        table.filter(part).coalesce(1).write.mode("append").parquet(folder)
        got = streams.ingest_feedback_stream(spark, f"{tmp_path}/in", f"{tmp_path}/run")
        counts = streams.feedback_rejections_by_day_stream(spark, f"{tmp_path}/in", f"{tmp_path}/counts")
    assert sorted(r[0] for r in got.select("event_seq").collect()) == sorted(
        r[0] for r in table.select("event_seq").distinct().collect())
    assert sorted(map(repr, counts.collect())) == sorted(map(repr, S.rejection_counts(S.review_rows(table)).collect()))


def test_rejection_counts_survive_restart(spark, small):
    base, src, table, land_second = _two_batches(spark, small, "feedback_log", "written_at", "written_at")
    log = S.read_stream(spark, src, table.schema)
    S.rejections_by_day_stream(log, f"{base}/out", f"{base}/cp").awaitTermination()
    land_second()
    log = S.read_stream(spark, src, table.schema)
    S.rejections_by_day_stream(log, f"{base}/out", f"{base}/cp").awaitTermination()
    got = S.rejections_by_day(spark, f"{base}/out")
    expected = S.rejection_counts(S.review_rows(table))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_rule_scores_survive_restart(spark, small):
    base, src, table, land_second = _two_batches(spark, small, "upload_rows", "upload_id", "upload_id")
    rows = S.read_stream(spark, src, table.schema)
    S.rule_scores_stream(rows, f"{base}/out", f"{base}/cp").awaitTermination()
    land_second()
    rows = S.read_stream(spark, src, table.schema)
    S.rule_scores_stream(rows, f"{base}/out", f"{base}/cp").awaitTermination()
    got = S.stored_rows(spark, f"{base}/out")
    expected = S.rule_scores(table)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_review_sessions_do_not_depend_on_batches(spark, small, tmp_path):
    table = spark.read.parquet(f"{small}/feedback_log.parquet")
    times = table.agg(F.expr("percentile(unix_micros(cast(written_at as timestamp)), array(0.3, 0.6))")).first()[0]
    written = F.unix_micros(F.col("written_at").cast("timestamp"))
    # In order of arrival, but for the oldest reviews, which come last, and with repeats of every batch.
    parts = [written.between(*times), (written > times[1]) | written.between(*times), written < times[0]]
    folder = f"{tmp_path}/in/feedback_log.parquet"
    for part in parts:
        table.filter(part).coalesce(1).write.mode("append").parquet(folder)
        got = streams.review_sessions(spark, f"{tmp_path}/in", f"{tmp_path}/run")
    assert_same(got, duck(small), streams.REVIEW_SESSIONS_SQL)


def _plain_alerts(lists, items):
    """Alerts and reminders by walking through every dormitory's lists; ``items`` gives the short names of each list."""
    notices, noticed = [], {}
    for at, upload, dorm in sorted(lists, key=lambda r: (r[0], r[1])):
        if dorm is None or upload not in items:
            continue
        last = noticed.get(dorm, {})
        noticed[dorm] = {}
        for name in items[upload]:
            before = last.get(name)
            if before is None or at - before >= dt.timedelta(days=7):
                notices.append((upload, name, dorm, "reminder" if before else "alert", at))
                before = at
            noticed[dorm][name] = before
    return sorted(notices)
