"""As-of scores, learned confidence, shifts and the archive of any layout, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from larder.operators.asof import latest_before
from larder.plans import reviews

START = dt.datetime(2026, 3, 1)


def test_latest_fact_of_a_busy_key(spark):
    draw = random.Random(1)
    times = [START + dt.timedelta(minutes=draw.randrange(10_000)) for _ in range(900)]
    rows = [(i, "hot" if i % 3 else f"k{i % 50}", at) for i, at in enumerate(times[:600])]
    facts = [("hot" if i % 3 else f"k{i % 50}", at, i % 5) for i, at in enumerate(times[600:])]
    left = spark.createDataFrame(rows, "id int, key string, at timestamp_ntz")
    right = spark.createDataFrame(facts, "key string, time timestamp_ntz, n int").select("key", F.struct("time", "n").alias("fact"))
    got = {r["id"]: r["fact"] and tuple(r["fact"]) for r in latest_before(left, right, "key", "at", "fact").collect()}
    assert got == {i: max(((t, n) for k, t, n in facts if k == key and t <= at), default=None) for i, key, at in rows}
    assert latest_before(left, right.limit(0), "key", "at", "fact").filter("fact is null").count() == len(rows)
    assert latest_before(left.limit(0), right, "key", "at", "fact").count() == 0


def test_confidence_rises_and_keeps_the_accepted_share(spark):
    draw = random.Random(2)
    rows = [("risk", p / 20, draw.random() < (p / 20) ** 2) for p in range(21) for _ in range(20)] + [("category", 0.5, True)]
    got = reviews.fit_confidence(spark.createDataFrame(rows, "task string, stated double, accepted boolean")).collect()
    risk = sorted((r for r in got if r["task"] == "risk"), key=lambda r: r["stated"])
    assert [r["learned"] for r in risk] == sorted(r["learned"] for r in risk) and len(got) == 22
    assert sum(r["learned"] * r["reviews"] for r in risk) == pytest.approx(sum(r["accepted"] for r in risk))
    assert reviews.fit_confidence(spark.createDataFrame([], "task string, stated double, accepted boolean")).count() == 0


def test_shift_is_found_where_it_was_planted(spark):
    weeks = [START.date() + dt.timedelta(weeks=n) for n in range(20)]
    rows = [("steady", w, 100, 10) for w in weeks] + [("worse", w, 100, 10 if n < 12 else 40) for n, w in enumerate(weeks)] + [
        ("better", w, 100, 40 if n < 12 else 10) for n, w in enumerate(weeks)] + [("never", w, 5, 0) for w in weeks] + [("once", weeks[0], 9, 4)]
    found = reviews.rejection_shifts(spark.createDataFrame(rows, "name string, week date, reviews long, rejected long"), "name")
    got = {r["name"]: r for r in found.collect()}
    assert {name for name, r in got.items() if r["shifted"]} == {"worse"}
    assert tuple(got["worse"])[1:4] == (weeks[12], 0.1, 0.4)
    assert tuple(got["never"])[1:] == tuple(got["once"])[1:] == (None, None, None, None, False)
