"""File sources and sinks: header CSV datasets, uploaded lists and interview workbooks.

Lists and workbooks come as a table with one row per file: its name and its bytes.
That is what Spark's ``binaryFile`` source gives for a folder (``folder_files``), or
what a table of handed-in files holds. Each file is decoded once, inside
``mapInPandas``: one row per record, with its cells as strings. What follows are
Spark expressions. A file that cannot be decoded gives one row with its ``error``.

Workbooks (.xlsx) are zip archives of XML parts. The reader takes each cell's
stored value, never its formula. It needs only the standard library.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import lexicon as L
from larder.functions.text import trim_ws

# Encodings tried, in order, for a list without a declared encoding.
UPLOAD_ENCODINGS = ["utf-8-sig", "gb18030", "gbk"]
BOM = "\ufeff"
SURVEY_SHEET = "真实物品样本"
PROFILE_SHEET = "用户基本信息"
SURVEY_FIRST_ROW = 6
# Cells of the interview sheet, columns A to M.
SURVEY_CELLS = ["seq_cell", "item_name", "description", "category_cell", "used_time_cell", "remaining_cell",
                "frequency_cell", "users_cell", "shelf_life_cell", "judgment_cell", "price_cell", "photo_cell",
                "notes_cell"]

RECORD_SCHEMA = ("encoding string, sheet string, row_no int, header array<string>, cells array<string>, "
                 "error string")


# ------------------------------------------------------------------ CSV datasets


def read_dataset(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A header CSV dataset (UTF-8 with or without BOM, plain or gzip) as strings.

    All files have the same header; ``read_mixed_datasets`` reads those that differ.
    Columns come out in ``columns`` order; a column the files lack is NULL,
    extra file columns are dropped. Every value returns as it was written, but
    an empty text is NULL. A missing or empty path gives an empty table with the
    same columns.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    try:
        df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("encoding", "UTF-8").option("inferSchema", False).csv(path))
    except AnalysisException as exc:  # only a path that does not exist means "no rows yet"
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    present = {c.lstrip(BOM).strip(): c for c in df.columns}
    return df.select(*[(F.nullif(F.col(f"`{present[c]}`"), F.lit("")) if c in present else F.lit(None)).cast("string").alias(c)
                       for c in columns])


def read_mixed_datasets(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All header CSV files under ``path``, each with its own header, as one table of strings.

    Values are matched by column name, so files may order their columns
    differently, lack some (NULL) or have others (dropped). Files may be plain or
    gzip, with or without a byte order mark; empty files add no rows. Names hold
    no commas. One pass over the text finds the headers, a second one reads the
    values by position.
    """
    source = spark.read.option("recursiveFileLookup", True).option("encoding", "UTF-8")
    first = F.min_by("value", F.struct("start", "line"))
    headers = (source.text(path).filter("value <> ''")
               .select("value", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"))
               .groupBy("_file").agg(first.alias("names"))
               .select("_file", F.transform(F.split("names", ","), lambda n: F.btrim(n, F.lit(f'{BOM}" '))).alias("_names")))
    width = headers.agg(F.max(F.size("_names"))).first()[0] or 1
    cells = [f"_{i}" for i in range(width)]
    rows = (source.schema(", ".join(f"{c} string" for c in cells)).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path).select(F.array(*cells).alias("_cells"), F.col("_metadata.file_path").alias("_file")))
    place = {c: F.array_position("_names", F.lit(c)).cast("int") for c in columns}
    return rows.join(headers, "_file").select(*[
        F.when(place[c] > 0, F.nullif(F.try_element_at("_cells", place[c]), F.lit(""))).alias(c) for c in columns])


def write_dataset(df: DataFrame, path: str, columns: list[str], compression: str | None = None,
                  bom: bool = False, mode: str = "errorifexists") -> None:
    """Write ``columns`` of ``df`` in that order as header CSV.

    ``compression="gzip"`` writes gzip parts; ``bom=True`` starts every part
    with a UTF-8 byte-order mark (spreadsheet programs then detect UTF-8).
    """
    names = [(BOM + c) if bom and i == 0 else c for i, c in enumerate(columns)]
    writer = df.select(*[F.col(c).alias(n) for c, n in zip(columns, names)]).write.mode(mode).option(
        "header", True).option("escape", '"').option("encoding", "UTF-8").option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


# ------------------------------------------------------------------ file decoding


class UnreadableFile(ValueError):
    """A file that is damaged, or not what its name says."""


def decode_text(data: bytes) -> tuple[str, str]:
    """(text, encoding): the first of UTF-8, GB18030 and GBK that fits every byte."""
    for encoding in UPLOAD_ENCODINGS:
        try:
            return data.decode(encoding), encoding
        except UnicodeDecodeError:
            continue
    raise UnreadableFile("the bytes fit none of " + ", ".join(UPLOAD_ENCODINGS))


def csv_records(data: bytes) -> tuple[str, list[tuple[int, list[str]]]]:
    """(encoding, [(record number, cells)]) of a CSV file, without its blank lines."""
    text, encoding = decode_text(data)
    csv.field_size_limit(max(len(text) + 1, csv.field_size_limit()))
    try:
        return encoding, [(n, cells) for n, cells in enumerate(filter(None, csv.reader(io.StringIO(text, newline=""))))]
    except csv.Error as exc:
        raise UnreadableFile(f"not a CSV file: {exc}") from exc


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}


def _column_index(reference: str) -> int:
    """The 0-based column of a cell such as ``AB12``."""
    n = 0
    for letter in re.match("[A-Z]+", reference).group():
        n = n * 26 + ord(letter) - 64
    return n - 1


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """The numbers of the cell styles that show a date."""
    if "xl/styles.xml" not in archive.namelist():
        return set()
    root = ElementTree.fromstring(archive.read("xl/styles.xml"))
    dates = _DATE_FORMATS | {int(f.get("numFmtId")) for f in root.iterfind("m:numFmts/m:numFmt", _NS)
                             if re.search("[ymdhs]", re.sub(r'"[^"]*"|\\.|\[[^]]*]', "", f.get("formatCode", "").lower()))}
    return {i for i, style in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)) if int(style.get("numFmtId", 0)) in dates}


def _cell_text(cell: ElementTree.Element, shared: list[str], dates: set[int]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iterfind(".//m:t", _NS))
    text = cell.findtext("m:v", None, _NS)
    if not text:
        return None
    if kind == "s":
        return shared[int(text)]
    if kind == "b":
        return "TRUE" if text == "1" else "FALSE"
    if kind == "n" and int(cell.get("s", 0)) in dates:
        moment = datetime(1899, 12, 30) + timedelta(seconds=round(float(text) * 86400))
        return moment.isoformat(" ").removesuffix(" 00:00:00")
    return re.sub(r"^(-?\d+)\.0+$", r"\1", text) if kind == "n" else text


def workbook_records(data: bytes, names: list[str] | None = None) -> dict[str, list[tuple[int, list[str | None]]]]:
    """Sheet name -> [(row number, cells)] for the sheets in ``names``, or the first sheet.

    Dates come as ``2026-05-19``, with the time if there is one. Rows without a value are left out.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            def part(name: str) -> ElementTree.Element:
                return ElementTree.fromstring(archive.read(name))

            shared = []
            if "xl/sharedStrings.xml" in archive.namelist():
                shared = ["".join(t.text or "" for t in item.iterfind(".//m:t", _NS))
                          for item in part("xl/sharedStrings.xml").iterfind("m:si", _NS)]
            dates = _date_styles(archive)
            targets = {r.get("Id"): r.get("Target") for r in part("xl/_rels/workbook.xml.rels").iterfind("p:Relationship", _NS)}
            parts = {s.get("name"): posixpath.normpath(posixpath.join("/xl", targets[s.get(f"{{{_NS['r']}}}id")])).lstrip("/")
                     for s in part("xl/workbook.xml").iterfind("m:sheets/m:sheet", _NS)}
            found = {}
            for name in names or list(parts)[:1]:
                found[name] = rows = []
                for row in part(parts[name]).iterfind("m:sheetData/m:row", _NS):
                    cells = {_column_index(c.get("r")): _cell_text(c, shared, dates) for c in row.iterfind("m:c", _NS)}
                    if any(value is not None for value in cells.values()):
                        rows.append((int(row.get("r")), [cells.get(i) for i in range(max(cells) + 1)]))
            return found
    except (zipfile.BadZipFile, zlib.error, EOFError, ElementTree.ParseError, LookupError) as exc:
        raise UnreadableFile(f"not a whole workbook: {exc}") from exc


def _decoded(name: str, data: bytes, sheets: dict[str, int] | None) -> list[tuple]:
    """The records of one file in the order of ``RECORD_SCHEMA``."""
    try:
        if sheets is not None:
            return [("xlsx", sheet, n, None, cells, None) for sheet, rows in workbook_records(data, list(sheets)).items()
                    for n, cells in rows if n >= sheets[sheet]]
        if name.lower().endswith(".xlsx"):
            encoding, [(sheet, rows)] = "xlsx", workbook_records(data).items()
        else:
            (encoding, rows), sheet = csv_records(data), None
        if not rows:
            raise UnreadableFile("no header")
        (top, header), *rows = rows
        return [(encoding, sheet, n - top, header, cells, None) for n, cells in rows]
    except UnreadableFile as exc:
        return [(None, None, None, None, None, str(exc))]


def file_records(files: DataFrame, key: str, name: str, sheets: dict[str, int] | None = None) -> DataFrame:
    """Every record of ``files`` (columns ``key``, ``name`` and ``content``), with its file's ``key``.

    With ``sheets`` (name -> first row), the rows of those sheets of workbooks.
    Without, the rows of a list: a CSV file, or the first sheet of a workbook. Then
    the first record is the ``header``, which each row carries, and ``row_no``
    counts from it. Tasks decode one file at a time.
    """
    schema = T.StructType([T.StructField(key, files.schema[key].dataType), *T.StructType.fromDDL(RECORD_SCHEMA)])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, title, content in zip(batch["file"], batch["title"], batch["content"]):
                yield pd.DataFrame([(file, *record) for record in _decoded(title or "", content or b"", sheets)],
                                   columns=schema.names)

    return files.select(F.col(key).alias("file"), F.col(name).alias("title"), "content").mapInPandas(decode, schema)


def folder_files(spark: SparkSession, folder: str, glob: str = "*.{csv,xlsx,CSV,XLSX}") -> DataFrame:
    """(path, content) of the matching files in ``folder`` and the folders in it."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).option(
        "recursiveFileLookup", True).load(folder).select("path", "content")


# ------------------------------------------------------------------ inventory lists


def canonical_header(raw: Column) -> Column:
    """Header cells trimmed, each legacy name renamed when its target is absent from the header."""
    trimmed = F.transform(raw, lambda h: trim_ws(h))
    renamed = trimmed
    for legacy, target in L.LEGACY_HEADERS:
        renamed = F.transform(renamed, _renamer(trimmed, legacy, target))
    return renamed


def _renamer(header: Column, legacy: str, target: str):
    has_target = F.array_contains(header, target)

    def rename(h: Column) -> Column:
        return F.when((h == legacy) & ~has_target, F.lit(target)).otherwise(h)

    return rename


def read_inventory_files(files: DataFrame, key: str = "path", name: str = "path") -> DataFrame:
    """Handed-in lists (.csv in any of the accepted encodings, or .xlsx) as one string table.

    One row per list row: ``key``, encoding, row_no (from 1), the 10 known columns
    and error. A known column that the header lacks is NULL. A file that cannot be
    read gives one row with only its ``key`` and the error.
    """
    records = file_records(files, key, name).withColumn("_header", canonical_header(F.col("header")))
    known = [F.try_element_at("cells", F.nullif(F.array_position("_header", F.lit(title)), F.lit(0)).cast("int")).alias(alias)
             for title, alias in L.UPLOAD_HEADERS]
    return records.select(key, "encoding", "row_no", *known, "error")


# ------------------------------------------------------------------ interview workbooks


def read_interview_workbooks(files: DataFrame, key: str = "path", name: str = "path") -> DataFrame:
    """The item rows and profile fields of interview workbooks, one row each.

    Rows of sheet 真实物品样本 (from row 6) fill the columns of ``SURVEY_CELLS``, rows of
    sheet 用户基本信息 fill field and value. A workbook that cannot be read gives one
    row with only its ``key`` and the error.
    """
    records = file_records(files, key, name, {SURVEY_SHEET: SURVEY_FIRST_ROW, PROFILE_SHEET: 1})

    def cells(sheet: str, names: list[str]) -> list[Column]:
        return [F.when(F.col("sheet") == sheet, F.try_element_at("cells", F.lit(i + 1))).alias(c) for i, c in enumerate(names)]

    return records.select(key, "sheet", "row_no", *cells(SURVEY_SHEET, SURVEY_CELLS),
                          *cells(PROFILE_SHEET, ["field", "value"]), "error")
