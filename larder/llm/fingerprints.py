"""Document fingerprints that stay close when a text changes a little.

A fingerprint is a quartile bucket digest. Every three neighbouring bytes are
hashed into one of 128 buckets. Each bucket is then written as two bits that say
in which quarter of all bucket counts it lies, behind one byte for the length of
the text and two for the spread of the counts. Two digests differ by a bounded
score, which gives a likeness from 0 to 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.sources.tables import ensure_checkpoint_dir, load

BUCKETS = 128
HEADER_WEIGHT = 12
WORST = 6 * BUCKETS  # of the bucket part; a header adds at most a quarter of that


def bucket_counts(data: bytes) -> np.ndarray:
    """How many byte triplets fall into each bucket."""
    b = np.frombuffer(data, np.uint8)
    if len(b) < 3:
        return np.zeros(BUCKETS, np.int64)
    key = b[:-2] * np.uint16(0x9E37) + b[1:-1] * np.uint16(0x79B9) + b[2:] * np.uint16(0x7F4B)
    return np.bincount((key ^ (key >> 7)) & np.uint16(BUCKETS - 1), minlength=BUCKETS)


def fingerprint(text: str | None) -> str:
    """The digest of a whole text as 70 hexadecimal digits. Null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = bucket_counts(data)
    q1, q2, q3 = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    level = (counts > q1).astype(np.uint8) + (counts > q2) + (counts > q3)
    body = level[0::4] | level[1::4] << 2 | level[2::4] << 4 | level[3::4] << 6
    length = min(255, round(8 * np.log2(1 + len(data))))
    spread = [round(255 * q / q3) if q3 else 0 for q in (q1, q2)]
    return bytes([length, *spread]).hex() + body.astype(np.uint8).tobytes().hex()


def difference(a: str, b: str) -> float:
    """How far two digests are apart, 0 to 1.

    A bucket adds the distance of its quarters, doubled where they are
    opposite. The header adds up to a fifth of the total.
    """
    x, y = (np.frombuffer(bytes.fromhex(d), np.uint8) for d in (a, b))
    levels = [np.stack([d[3:] >> s & 3 for s in (0, 2, 4, 6)]).astype(int) for d in (x, y)]
    apart = np.abs(levels[0] - levels[1])
    header = np.minimum(np.abs(x[:3].astype(int) - y[:3].astype(int)) / 64, 1).mean()
    return float(0.8 * (apart + 3 * (apart == 3)).sum() / WORST + 0.2 * header)


def likeness(a: str, b: str) -> float:
    """1 for equal digests, 0 for the most different ones."""
    return 1.0 - difference(a, b)


def with_borrowed_end(text: str, donor: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``donor``, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + donor[:half]


def _compared(text: str, donor: str, prints: tuple[str, str]) -> tuple:
    edited = with_borrowed_end(text, donor)
    edited_print = fingerprint(edited)
    return (len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), prints[0], edited_print,
            likeness(prints[0], edited_print), likeness(*prints))


COMPARED = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")
_NAMES = [field.split()[0] for field in COMPARED.split(", ")]


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, the text with its last half taken from the next one, and compare both and the next.

    The next row is the one with the next smaller ``key`` (nulls last, equal
    keys by text); the last row is followed by the first. Texts are sorted into
    ranges once. Each task compares neighbours as they stream by, and only the
    first and last text of each range are matched afterwards.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    down = F.col("key").desc_nulls_last()
    ranged = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
              .repartitionByRange(down).sortWithinPartitions(down, "text"))
    kind = ranged.schema["key"].dataType.simpleString()

    def neighbours(batches: Iterator) -> Iterator:
        import pyarrow as pa

        task, last = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for key_, text_ in zip(*(column.to_pylist() for column in batch.columns)):
                now = (key_, text_, fingerprint(text_))
                if last is None:
                    rows.append((key_, text_, task, True, *[None] * len(_NAMES)))
                else:
                    rows.append((last[0], None, None, None, *_compared(last[1], text_, (last[2], now[2]))))
                last = now
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema) if rows else batch[:0]
        if last is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (last[0], last[1], task, False)))], schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    spark_schema = StructType.fromDDL(f"key {kind}, text string, task int, first boolean, {COMPARED}")
    schema = to_arrow_schema(spark_schema)
    found = ranged.mapInArrow(neighbours, spark_schema).checkpoint()

    firsts = found.filter("first").select("task", F.col("text").alias("donor"))
    order = Window.orderBy("task")  # one narrow row per range
    follows = firsts.select("task", F.lead("task").over(order).alias("then"), F.min("task").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("start"))
    ends = (found.filter("not first").select("key", "text", "task").join(follows, "task")
            .select("key", "text", F.coalesce("then", "start").alias("task")).join(firsts, "task"))

    @F.pandas_udf(COMPARED)
    def compared(texts: pd.Series, donors: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_compared(a, b, (fingerprint(a), fingerprint(b))) for a, b in zip(texts, donors)],
                            columns=_NAMES)

    return (found.filter("task is null").select("key", *_NAMES)
            .unionByName(ends.select("key", compared("text", "donor").alias("_c")).select("key", "_c.*"))
            .withColumnRenamed("key", key))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all of ``documents`` and measure how the digest reacts to half a text being replaced.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. Every row of the table gives one row.
    """
    return compare_with_next(load(spark, tables_dir, "documents"))
