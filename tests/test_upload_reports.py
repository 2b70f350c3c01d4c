"""Header canonicalisation, contact redaction and the laws of the scored-upload outputs."""

from __future__ import annotations

from pyspark.sql import functions as F
from larder.operators import cleaning
from larder.plans import uploads


def test_canonicalize_headers(spark):
    headers = [
        (1, " 物品名称 ,物品描述,剩余量百分比,每周使用次数,距离过期天数"),
        (2, "物品名称,物品描述,用户描述,周频次,备注"),
        (3, "编号,用户描述,是否破损,是否破损"),
        (4, ""),
    ]
    df = spark.createDataFrame(headers, "upload_id bigint, header_line string")
    got = {r["upload_id"]: (r["columns"], r["missing"], r["extra"])
           for r in cleaning.canonicalize_columns(df).collect()}
    assert got[1] == (["物品名称", "用户描述", "剩余量(%)", "周频次", "保质期(天)"], [], [])
    # 用户描述 is present, so 物品描述 stays as it is and counts as extra.
    assert got[2] == (["物品名称", "用户描述", "周频次"], ["剩余量(%)"], ["物品描述", "备注"])
    assert got[3] == (["用户描述", "是否破损"], ["物品名称", "剩余量(%)", "周频次"], ["编号"])
    assert got[4] == ([], ["物品名称", "剩余量(%)", "周频次"], [""])


def test_redact_contacts(spark):
    # Made-up interview notes with invented names, handles and phone numbers.
    notes = [
        (1, "交付对象：张三同学\n联系方式: 138 0000 0000\n备注：正常"),
        (2, "用户签字：李四\n签名:王五"),
        (3, "微信 abc_123\nQQ：99887766\n电话13912345678"),
        (4, "编号 2213912345678901 结束"),
        (5, None),
        (6, "微信\u00a0abc\n手机 13９１２３４５６７８"),
        (7, "电话\n下一行"),
        (8, "签名：\n\n 王五\n正常"),
        (9, "签名：\n"),
        (10, "联系方式:\r\n微信 王五\r\n正常"),
    ]
    df = spark.createDataFrame(notes, "row_uid bigint, notes_cell string")
    got = {r[0]: r[1] for r in df.select("row_uid", cleaning.redact_contacts(F.col("notes_cell"))).collect()}
    assert got[1] == "交付对象：目标用户A\n联系方式: 已脱敏，详见正式交付回执单\n备注：正常"
    assert got[2] == "用户签字：[已脱敏]\n签名:[已脱敏]"
    assert got[3] == "微信 [已脱敏]\nQQ：[已脱敏]\n电话[已脱敏]"
    assert got[4] == "编号 22[已脱敏]901 结束"
    assert got[5] is None
    # Any white space may follow a handle; the nine digits after 1 and 3-9 may be full-width.
    assert got[6] == "微信\u00a0[已脱敏]\n手机 [已脱敏]"
    # A label or handle that ends its line masks the next line with text.
    assert got[7] == "电话\n[已脱敏]"
    assert got[8] == "签名：\n\n [已脱敏]\n正常"
    assert got[9] == "签名：\n"
    assert got[10] == "联系方式:\r\n已脱敏，详见正式交付回执单\n正常"


def test_days_left_quantiles_within_rank_tolerance(spark, small):
    scored = uploads.rule_scored(spark, small)
    got = {r["rule_risk"]: r for r in uploads.approx_days_left_quantiles(spark, small).collect()}
    values: dict[str, list[int]] = {}
    for r in scored.select("rule_risk", "estimated_remaining_days").collect():
        values.setdefault(r[0], []).append(r[1])
    assert got.keys() == values.keys()
    for risk, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[risk]["items"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[risk][col]
            lo, hi = vs.index(v), n - 1 - vs[::-1].index(v)  # ranks holding that value
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (risk, col, v, lo, hi, target)
