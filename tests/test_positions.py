"""Exact positions from the range-partitioned ranking, against Python sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from larder.operators.ranking import global_positions, positions


def test_positions_per_group_including_null_group(spark):
    rnd = random.Random(7)
    # One label holds most rows; one row in ten has no label.
    labels = ["a"] * 60 + ["b"] * 25 + ["c"] * 5 + [None] * 10
    rows = [(f"id{i:03d}", rnd.choice(labels)) for i in range(300)]
    df = spark.createDataFrame(rows, "sample_id string, label string")
    got = {r["sample_id"]: r["pos"] for r in positions(df, [F.col("sample_id")], ["label"], name="pos", partitions=5).collect()}
    want = {}
    for label in set(r[1] for r in rows):
        ids = sorted(r[0] for r in rows if r[1] == label)
        want.update({s: i + 1 for i, s in enumerate(ids)})
    assert got == want


def test_global_positions(spark):
    rows = [(i, (i * 37) % 101) for i in range(101)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r["k"]: r["position"] for r in global_positions(df, [F.col("v"), F.col("k")]).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}
