"""File sources and sinks: CSV datasets, mixed-encoding lists and workbooks, read back exactly."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from larder.sources import files
from larder.sources.tables import load

COLUMNS = ["sample_id", "item_name", "category"]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="larder-files-")


def test_dataset_round_trip_bom_and_gzip(spark, folder):
    rows = [("a1", "抽纸, 三层", "清洁日用"), ("a2", '带"引号"的\n两行', None), ("a3", "𠀀测试物品😀", "其他用品")]
    df = spark.createDataFrame(rows, "sample_id string, item_name string, category string")
    for name, kwargs in [("bom", {"bom": True}), ("gz", {"compression": "gzip"})]:
        path = os.path.join(folder, name)
        files.write_dataset(df.coalesce(1), path, COLUMNS, **kwargs)
        back = files.read_dataset(spark, path, COLUMNS + ["extra"])
        assert back.columns == COLUMNS + ["extra"]
        assert sorted(tuple(r)[:3] for r in back.collect()) == sorted(rows)
        assert back.filter(F.col("extra").isNotNull()).count() == 0
    part = [f for f in os.listdir(os.path.join(folder, "bom")) if f.endswith(".csv")][0]
    with open(os.path.join(folder, "bom", part), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"


def test_missing_dataset_is_empty(spark, folder):
    back = files.read_dataset(spark, os.path.join(folder, "absent"), COLUMNS)
    assert back.columns == COLUMNS and back.count() == 0


def test_datasets_with_differing_headers(spark, folder):
    rows = [("a1", " 抽纸\n三层\r\n", "清洁日用"), ("a2", '带"引号", 逗号', None), ("a3", "牙膏", "洗漱用品")]
    df = spark.createDataFrame(rows, "sample_id string, item_name string, category string").coalesce(1)
    files.write_dataset(df, f"{folder}/in order", COLUMNS, bom=True)
    files.write_dataset(df, f"{folder}/倒序", COLUMNS[::-1], compression="gzip")
    files.write_dataset(df.withColumn("batch", F.lit("x")), f"{folder}/other", ["batch", "sample_id"])
    open(f"{folder}/empty.csv", "w").close()
    back = files.read_mixed_datasets(spark, folder, COLUMNS)
    assert back.columns == COLUMNS
    want = rows * 2 + [(r[0], None, None) for r in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)


def _write(path: str, text: str, encoding: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))


def test_lists_in_mixed_encodings(spark, folder):
    header = "物品名称,物品描述,剩余量(%),周频次\n"
    _write(os.path.join(folder, "a", "gbk.csv"), header + "感冒药,药箱里,30,1\n", "gbk")
    _write(os.path.join(folder, "b", "gb18030.csv"), header + "𠀀测试物品,,50,2\n", "gb18030")
    _write(os.path.join(folder, "c", "utf8.csv"), "\ufeff" + header + '"牙膏, 薄荷",有逗号,20,7\n', "utf-8")
    got = {r["item_name"]: r for r in files.read_inventory_files(files.folder_files(spark, folder)).collect()}
    assert set(got) == {"感冒药", "𠀀测试物品", "牙膏, 薄荷"}
    # GBK bytes also decode as GB18030, its superset, which is tried first.
    assert got["感冒药"]["encoding"] in ("gbk", "gb18030")
    assert got["感冒药"]["description"] == "药箱里"  # legacy 物品描述 renamed to 用户描述
    assert got["牙膏, 薄荷"]["remaining_pct"] == "20" and got["牙膏, 薄荷"]["row_no"] == 1
    assert got["𠀀测试物品"]["used_days"] is None  # a column the header lacks


def test_unreadable_lists_are_reported(spark):
    """The contents are made up for the test; two are damaged on purpose."""
    header = "物品名称,周频次\r\n"
    table = spark.createDataFrame([
        (1, "good.csv", (header + '\r\n"抽纸\n三层",7\r\n牙膏\r\n').encode("gb18030")),
        (2, "bytes.csv", header.encode() + b"\xff\xff\xff"),
        (3, "cut.XLSX", b"PK\x03\x04 cut short"),
        (4, "empty.csv", b""),
        (5, None, None),
        (6, "header only.csv", header.encode()),
    ], "file_id long, file_name string, content binary")
    got = files.read_inventory_files(table, "file_id", "file_name").orderBy("file_id", "row_no").collect()
    assert [(r["row_no"], r["item_name"], r["weekly_use_count"]) for r in got if r["file_id"] == 1] == [
        (1, "抽纸\n三层", "7"), (2, "牙膏", None)]
    assert [r["file_id"] for r in got if r["error"]] == [2, 3, 4, 5]


def test_interview_workbooks(spark, small):
    table = load(spark, small, "interview_files")
    got = files.read_interview_workbooks(table, "file_id", "file_name").persist()
    assert got.select("file_id").distinct().count() == table.count()
    items = got.filter(F.col("sheet") == files.SURVEY_SHEET)
    assert items.agg(F.min("row_no")).first()[0] == 6
    assert items.filter("item_name is null and field is null and notes_cell is null").count() < items.count() / 2
    days = got.filter("field = '访谈日期'").select("value").collect()
    assert days and all(d["value"] is None or d["value"].startswith("2026") for d in days)
    failed = got.filter("error is not null")
    assert failed.filter("sheet is not null or item_name is not null or field is not null").count() == 0


def _tiny_workbook(path: str) -> None:
    """A workbook with shared strings, a number and a boolean, as spreadsheet programs save them."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>'
                   '<sheet name="清单" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>物品名称</t></si><si><t>周频次</t></si>'
                   '<si><t>是否破损</t></si><si><r><t>纸</t></r><r><t>巾</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2"><f>1+2</f><v>3.0</v></c>'
                   '<c r="C2" t="b"><v>0</v></c></row></sheetData></worksheet>')


def test_workbook_list_reads_cached_values(spark, folder):
    _tiny_workbook(os.path.join(folder, "list.xlsx"))
    rows = files.read_inventory_files(files.folder_files(spark, folder)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["item_name"], r["weekly_use_count"], r["is_damaged"], r["row_no"]) == ("纸巾", "3", "FALSE", 1)
