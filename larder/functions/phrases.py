"""Column expressions that turn interview phrases into typed features.

Interviewees answer in free Chinese text: 用了3个月, 剩约1/3管, 每天1-2次,
寝室合用, 还有3个月. Each function here maps such a cell to a number with an
ordered list of patterns where the first match wins, written as one
``CASE WHEN`` chain of built-in regex and substring tests so Spark evaluates
it per row inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.functions.text import (
    WS_CLASS,
    contains_any,
    parse_number,
    strip_all_ws,
    text_or_empty,
    truncate_to_int,
)

S = WS_CLASS + "*"
NUM = r"([0-9]+(?:\.[0-9]+)?)"
CHINESE_NUMERALS = [("一", 1.0), ("二", 2.0), ("三", 3.0), ("四", 4.0), ("五", 5.0),
                    ("六", 6.0), ("七", 7.0), ("八", 8.0), ("九", 9.0), ("十", 10.0)]


def _extract_num(text: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match as a double, NULL when absent."""
    return F.regexp_extract(text, pattern, group).try_cast("double")


def stage(cell: Column) -> tuple[Column, Column]:
    """(cleaned text, whole-cell number) of a raw cell.

    Parsers below take these two as column references so that a projection
    computes them once per row instead of once per rule branch.
    """
    t = text_or_empty(cell)
    return t, parse_number(t)


def used_days(t: Column, n: Column) -> Column:
    """Days in use from phrases like 3天, 2周, 1个月, 半年, 很久."""
    d = r"([0-9]+)" + S
    return (
        F.when(t == "", F.lit(0))
        .when(n.isNotNull(), F.coalesce(truncate_to_int(n), F.lit(0)))
        .when(t.rlike(d + "天"), truncate_to_int(_extract_num(t, d + "天")))
        .when(t.rlike(d + "周"), truncate_to_int(_extract_num(t, d + "周") * 7))
        .when(t.rlike(d + "个?月"), truncate_to_int(_extract_num(t, d + "个?月") * 30))
        .when(contains_any(t, ["较久", "很久"]), F.lit(120))
        .when(t.contains("半年"), F.lit(180))
        .when(t.contains("一年"), F.lit(365))
        .otherwise(F.lit(0))
    )


def _clamp_pct(v: Column) -> Column:
    return F.least(F.greatest(v, F.lit(0.0)), F.lit(100.0))


def remaining_pct(t: Column, n: Column) -> Column:
    """Remaining stock in percent, 0..100, from ratios, fractions and phrases."""
    frac = r"([0-9]+)" + S + "/" + S + r"([0-9]+)"
    value = (
        F.when(t == "", F.lit(50.0))
        .when(n.isNotNull(), F.when((n > 0) & (n <= 1), n * 100.0).otherwise(n))
        .when(t.rlike(NUM + S + "%"), _extract_num(t, NUM + S + "%"))
        .when(t.rlike(frac),
              _extract_num(t, frac, 1) / F.greatest(_extract_num(t, frac, 2), F.lit(1.0)) * 100.0)
        .when(t.contains("半"), F.lit(50.0))
        .when(t.contains("三分之一"), F.lit(33.0))
        .when(t.contains("三分之二"), F.lit(67.0))
        .when(t.contains("四分之三"), F.lit(75.0))
        .when(t.contains("四分之一"), F.lit(25.0))
        .when(contains_any(t, ["可继续", "仍可", "较多", "尚可", "充足"]), F.lit(70.0))
        .when(contains_any(t, ["较少", "不多", "快用完"]) | t.rlike("剩约?1"), F.lit(20.0))
        .when(t.rlike("剩约?[23]"), F.lit(25.0))
        .when(t.rlike("剩约?[568]"), F.lit(35.0))
        .otherwise(F.lit(50.0))
    )
    return _clamp_pct(value)


def _per_period(t: Column, period: str) -> tuple[Column, Column]:
    """(matched, midpoint) for 每<period> m次 where m is x or a range x-y."""
    pattern = period + S + NUM + "(?:" + S + "[-~到]" + S + NUM + ")?" + S + "次"
    first = _extract_num(t, pattern, 1)
    second = F.coalesce(_extract_num(t, pattern, 2), first)
    return t.rlike(pattern), (first + second) / 2.0


def weekly_use(t: Column, n: Column) -> Column:
    """Uses per week from phrases like 每天1-2次, 每周3次, 隔天, 偶尔."""
    whole_times = "^" + NUM + S + "次$"
    week_hit, week_m = _per_period(t, "每周")
    day_hit, day_m = _per_period(t, "每天")
    month_hit, month_m = _per_period(t, "每月")
    expr = (
        F.when(t == "", F.lit(1.0))
        .when(n.isNotNull(), n)
        .when(t.rlike(whole_times), _extract_num(t, whole_times))
        .when(week_hit, week_m)
        .when(day_hit, day_m * 7.0)
    )
    for numeral, value in CHINESE_NUMERALS:
        expr = expr.when(t.contains(f"每周{numeral}次"), F.lit(value))
        expr = expr.when(t.contains(f"每天{numeral}次"), F.lit(value * 7.0))
    return (
        expr.when(t.contains("每天多次"), F.lit(14.0))
        .when(t.contains("每天或隔天"), F.lit(5.0))
        .when(t.contains("每天"), F.lit(7.0))
        .when(t.contains("隔天"), F.lit(3.5))
        .when(contains_any(t, ["每周多次", "每周数次"]), F.lit(3.0))
        .when(month_hit, month_m / 4.0)
        .when(t.contains("每月"), F.lit(0.5))
        .when(contains_any(t, ["偶尔", "低频"]), F.lit(0.5))
        .otherwise(F.lit(1.0))
    )


def user_count(t: Column, n: Column) -> Column:
    """Number of users, at least 1, from 3, 2人, 寝室合用."""
    people = r"([0-9]+)" + S + "人"
    return (
        F.when(n.isNotNull(), F.greatest(F.lit(1), F.coalesce(truncate_to_int(n), F.lit(1))))
        .when(t.rlike(people),
              F.greatest(F.lit(1), F.coalesce(truncate_to_int(_extract_num(t, people)), F.lit(1))))
        .when(contains_any(t, ["全寝", "寝室", "宿舍"]), F.lit(4))
        .otherwise(F.lit(1))
    )


def is_shared(t: Column, n: Column) -> Column:
    """Shared-item flag from the users cell; 不共用 still reads as shared."""
    low = F.lower(t)
    return (
        F.when(n.isNotNull(), F.when(n > 0, F.lit(1)).otherwise(F.lit(0)))
        .when(low.isin(L.SHARED_TRUE_WORDS), F.lit(1))
        .when(low.isin(L.SHARED_FALSE_WORDS), F.lit(0))
        .when(contains_any(t, ["共用", "全寝", "寝室", "宿舍"]), F.lit(1))
        .otherwise(F.lit(0))
    )


SHELF_HINTS = ["需核对", "以包装", "注意", "有效期", "包装日期", "开封后", "建议", "个月内"]
DATE_PATTERN = r"([0-9]{4})[-/年]([0-9]{1,2})[-/月]([0-9]{1,2})"


def shelf_life(t: Column, n: Column, as_of: Column) -> tuple[Column, Column]:
    """(has_shelf_life, days_to_expire) from a date, a day count or a phrase.

    ``as_of`` is the date that day counts are measured from.
    """
    no_shelf = (t == "") | t.isin("无", "无明显保质期压力", "0", "0.0")
    date_text = F.concat_ws(
        "-",
        F.regexp_extract(t, DATE_PATTERN, 1),
        F.regexp_extract(t, DATE_PATTERN, 2),
        F.regexp_extract(t, DATE_PATTERN, 3),
    )
    expiry = F.try_to_date(date_text, "y-M-d")
    months_left = "还有" + S + "([0-9]+)" + S + "个?月"
    days = (
        F.when(no_shelf, F.lit(999))
        .when(t.rlike(DATE_PATTERN), F.coalesce(F.datediff(expiry, as_of), F.lit(90)))
        .when(n.isNotNull(), F.coalesce(truncate_to_int(n), F.lit(90)))
        .when(contains_any(t, SHELF_HINTS),
              F.when(contains_any(t, ["12个月", "12 个月"]), F.lit(365)).otherwise(F.lit(90)))
        .when(t.rlike(months_left), F.coalesce(truncate_to_int(_extract_num(t, months_left) * 30), F.lit(90)))
        .otherwise(F.lit(90))
    )
    has = F.when(no_shelf, F.lit(0)).otherwise(F.lit(1))
    return has, days


def damage_text(*cells: Column) -> Column:
    """The cells joined and stripped of all white space, as damage rules read them."""
    return strip_all_ws(F.concat_ws(" ", *[text_or_empty(c) for c in cells]))


def damage_flag(joined: Column) -> Column:
    """1 when ``damage_text`` names damage that none of its own negations cancel."""
    cond = F.lit(False)
    for keyword, negations in L.DAMAGE_NEGATIONS:
        cond = cond | (joined.contains(keyword) & ~contains_any(joined, negations))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
