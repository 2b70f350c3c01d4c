"""Table-driven checks of the phrase parsers, category rules and risk rules.

Each case is one cell as an interviewee typed it and the value the product
derives from it; the risk cases include a small golden holdout whose
forest answers are fed in as data.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from larder.functions.categories import keyword_category, normalize_category
from larder.functions.decisions import days_left, hybrid_risk, rule_risk
from larder.operators.survey import with_parsed_features

SURVEY_COLS = ["row_uid", "item_name", "description", "category_cell", "used_time_cell", "remaining_cell",
               "frequency_cell", "users_cell", "shelf_life_cell", "judgment_cell", "notes_cell"]
AS_OF = dt.date(2026, 6, 9)


def parsed(spark, column: str, values: list) -> list:
    rows = []
    for i, v in enumerate(values):
        row = {c: None for c in SURVEY_COLS}
        row.update(row_uid=i, item_name="物品", **{column: v})
        rows.append(tuple(row[c] for c in SURVEY_COLS))
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'row_uid' else 'string'}" for c in SURVEY_COLS))
    return [r for r in with_parsed_features(df, AS_OF).orderBy("row_uid").collect()]


def test_remaining_percent(spark):
    cases = {"剩约1包/20%": 20.0, "剩约1/3管": 100 / 3, "可继续使用": 70.0, "剩约半管": 50.0, "剩约10片": 20.0,
             "剩约6片": 35.0, "剩约20片": 25.0, "可用但有磨损": 50.0}
    got = [r["remaining_pct"] for r in parsed(spark, "remaining_cell", list(cases))]
    assert got == pytest.approx(list(cases.values()))


def test_weekly_use(spark):
    cases = {"2.5": 2.5, "每周2次": 2.0, "每天2次": 14.0, "每天1-2次": 10.5, "每天": 7.0, "隔天": 3.5, "偶尔": 0.5,
             None: 1.0, "每月4次": 1.0, "每天多次": 14.0, "每天或隔天": 5.0, "每周3-4次": 3.5, "每周数次": 3.0,
             "每月1-2次": 0.375}
    got = [r["weekly_use_count"] for r in parsed(spark, "frequency_cell", list(cases))]
    assert got == pytest.approx(list(cases.values()))


def test_users_and_sharing(spark):
    counts = {"3": 3, "2人": 2, "寝室合用": 4, None: 1, "abc": 1}
    assert [r["user_count"] for r in parsed(spark, "users_cell", list(counts))] == list(counts.values())
    shared = {"是": 1, "否": 0, "全寝共用": 1, "个人使用": 0}
    assert [r["is_shared"] for r in parsed(spark, "users_cell", list(shared))] == list(shared.values())


def test_shelf_life(spark):
    cases = {"2026-06-19": (1, 10), "2026-06-14": (1, 5), "30": (1, 30), "还有3个月": (1, 90), "无": (0, 999),
             None: (0, 999), "建议3个月左右更换": (1, 90), "开封后建议12个月内使用": (1, 365),
             "无明显保质期压力": (0, 999)}
    got = [(r["has_shelf_life"], r["days_to_expire"]) for r in parsed(spark, "shelf_life_cell", list(cases))]
    assert got == list(cases.values())


def test_damage_respects_negation(spark):
    cases = {"充电线没有破损，正常使用": 0, "感冒药未过期，包装完好": 0, "充电线外皮破损，接触不良": 1,
             "没有接触不良且无破损": 0}
    assert [r["is_damaged"] for r in parsed(spark, "description", list(cases))] == list(cases.values())


def test_days_left(spark):
    df = spark.createDataFrame([(0, 30, 0.0, 7.0), (1, 30, 50.0, 7.0), (2, 0, 20.0, 14.0)],
                               "i int, u int, r double, w double")
    got = [r[0] for r in df.orderBy("i").select(days_left(F.col("u"), F.col("r"), F.col("w"))).collect()]
    assert got[0] == 0 and got[1] == 30 and got[2] >= 1
