"""Near-duplicate documents: weighted minhash signatures by throwing darts, joined in bands.

A document is the set of its runs of five words. Every element owns a region as
wide as its weight. Hashed darts fall on the plane at a fixed rate, the same ones
for every document, and those inside a document's regions count for it. Each dart
belongs to one coordinate of the signature, which keeps the earliest dart. Two
documents then agree in a coordinate as often as they are similar. The work for
a signature grows with the size of the document plus k log k, not with their product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.components import components_of_buckets
from larder.llm.hashing import blocks, comparable, mix, word_hashes
from larder.sources.tables import bounded_broadcast, ensure_checkpoint_dir, load

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 5  # finds a pair of similarity 0.8 with probability 0.9996
COORDINATES = 384  # of a signature; the bands use the first of them, the sketch the two lowest bits of all
MOST_CHANGED = 84  # coordinates of the sketch; nearly all pairs of similarity 0.8 differ in no more

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Where a uniform 32-bit number reaches the next count of a Poisson distribution with mean 1.
_POISSON = [int(sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) * 2**32) for n in range(12)]


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x100000001B3) + words[i: len(words) - size + 1 + i]
    return np.unique(mix(total))


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None, k: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each of ``k`` coordinates for a set of hashed elements.

    ``weights`` are positive numbers, 1 where not given. The plane is cut into
    cells of width and time 1, each with a Poisson number of darts. A cell that an
    element covers only in part takes the darts within that part.
    """
    if weights is None:
        cells, covered = elements, None
    else:
        width = np.ceil(weights).astype(int)
        number = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        cells = mix(np.repeat(elements, width) + number.astype(np.uint64) * _STEP)
        covered = np.minimum(np.repeat(weights, width) - number, 1)
        cells, covered = np.where(number == 0, np.repeat(elements, width), cells), covered
    earliest = np.full(k, np.iinfo(np.uint64).max)
    if not len(cells):
        return earliest
    time, span = 0, -(-int(k * (math.log(k) + 5)) // len(cells))
    while True:
        times = np.tile(np.arange(time, time + span, dtype=np.uint64), len(cells))
        seeds = mix(np.repeat(cells, span) + (times + np.uint64(1)) * _STEP)
        draw, counts = seeds & np.uint64(0xFFFFFFFF), np.zeros(len(seeds), np.int64)
        for bound in _POISSON[:8]:
            counts += draw >= np.uint64(bound)
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        darts = mix(np.repeat(seeds, counts) + number.astype(np.uint64) + np.uint64(1))
        when = np.repeat(times, counts) << np.uint64(44) | darts >> np.uint64(20)
        coordinate = (darts & np.uint64(0xFFFFF)) % np.uint64(k)
        if covered is not None:
            place = (mix(darts) >> np.uint64(11)) / 2.0**53
            inside = place < np.repeat(np.repeat(covered, span), counts)
            when, coordinate = when[inside], coordinate[inside]
        np.minimum.at(earliest, coordinate.astype(np.int64), when)
        if earliest.max() < np.iinfo(np.uint64).max:
            return earliest
        time, span = time + span, span * 2


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash for each band of ``BAND_ROWS`` coordinates; the band's number is part of it."""
    rows = signature[:bands * BAND_ROWS].reshape(bands, -1)
    key = np.arange(bands, dtype=np.uint64)
    for i in range(rows.shape[1]):
        key = mix(key * np.uint64(0x100000001B3) + rows[:, i])
    return key.view(np.int64)


def sketch(signature: np.ndarray) -> np.ndarray:
    """The lowest bit of each coordinate, 64 to a number, and then the next bit of each."""
    return np.packbits(np.concatenate((signature & np.uint64(1), signature >> np.uint64(1) & np.uint64(1))).astype(np.uint8)).view(np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The band keys of each text and then its sketch; nothing for a text without a word."""
    for batch in batches:
        found = []
        for texts in blocks(batch):
            words, offsets = word_hashes([comparable(text) for text in texts])
            for a, b in zip(offsets, offsets[1:]):
                signature = dart_signature(shingles(words[a:b])) if a < b else None
                found.append(np.zeros(0, np.int64) if signature is None else np.concatenate((band_keys(signature), sketch(signature))))
        yield pd.Series(found)


def jaccard(a: str, b: str) -> float:
    """The share of common five-word runs of two texts."""
    words, offsets = word_hashes([comparable(a), comparable(b)])
    x, y = shingles(words[: offsets[1]]), shingles(words[offsets[1]:])
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common / max(1, len(x) + len(y) - common)


@F.pandas_udf(T.DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([jaccard(x, y) for x, y in zip(a, b)], dtype=float)


@F.pandas_udf(T.StructType().add("shingles", T.IntegerType()).add("differing", T.ArrayType(T.LongType())))
def _differences(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """The number of five-word runs of each text ``a``, and the runs that only one of ``a`` and ``b`` has."""
    found = []
    for x, y in zip(a, b):
        words, offsets = word_hashes([comparable(x), comparable(y)])
        own = shingles(words[: offsets[1]])
        found.append((len(own), np.setxor1d(own, shingles(words[offsets[1]:]), assume_unique=True).view(np.int64)))
    return pd.DataFrame(found, columns=["shingles", "differing"])


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: its ``key``, ``text_id``, ``component``, and ``class_id``, the smallest key of its class.

    ``component`` tells classes apart even where keys are null or repeated.

    A class holds equal texts and all that verified links of at least
    ``similarity`` connect. Equal texts are folded into one before any join, so a
    text that a third of all rows share is compared once. All texts that share a band
    are compared, except those that other links connect already and those whose sketches
    differ too much. Null texts count as
    empty. Empty texts, and texts without a word, only match equal ones.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    plain = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "text_id", F.unhex(F.md5("text")))
    signed = plain.select("key", "text_id", _bands("text").alias("bands")).checkpoint()
    nodes = signed.filter(F.size("bands") > 0).select(F.col("text_id").alias("node"), "bands").dropDuplicates(["node"])
    buckets = nodes.select(F.explode(F.slice("bands", 1, BANDS)).alias("bucket"), "node")
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("bucket")
    # Most buckets hold one text. The sketches join only the rest, so they are not shuffled twenty times.
    members = buckets.join(shared, "bucket").join(
        nodes.select("node", F.slice("bands", BANDS + 1, COORDINATES // 32).alias("sketch")), "node").checkpoint()

    def with_texts(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) with their texts."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
        texts = plain.select("text_id", "text").join(bounded_broadcast(wanted), "text_id", "left_semi").dropDuplicates(["text_id"])
        return (pairs.join(texts.select(F.col("text_id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("text_id").alias("b"), F.col("text").alias("text_b")), "b"))

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of texts that are similar enough."""
        return with_texts(pairs).filter(_similarity("text_a", "text_b") >= similarity).select("a", "b")

    half = COORDINATES // 64
    differ = [F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i]) for i in range(2 * half)]
    changed = sum(F.bit_count(low.bitwiseOR(high)) for low, high in zip(differ, differ[half:]))

    def rest(members: DataFrame) -> DataFrame:
        """The links (a, b) between texts around one centre that are in different components.

        Where two texts differ from their centre tells exactly where they differ from each other. So each text is
        read once for each of its centres, not once for each pair, and only links leave the join.
        """
        around = members.groupBy("node", "centre").agg(F.first("component").alias("component"), F.first("sketch").alias("sketch")).checkpoint()
        compared = with_texts(around.select(F.col("node").alias("a"), F.col("centre").alias("b"))).select(
            F.col("a").alias("node"), F.col("b").alias("centre"), _differences("text_a", "text_b").alias("to"))
        known = around.join(compared, ["node", "centre"]).select("node", "centre", "component", "sketch", "to.*").checkpoint()
        both = F.col("x.shingles") + F.col("y.shingles")
        apart = (F.size("x.differing") + F.size("y.differing")
                 - 2 * F.size(F.array_intersect("x.differing", "y.differing")))
        return known.alias("x").join(known.alias("y"), (
            (F.col("x.centre") == F.col("y.centre")) & (F.col("x.node") < F.col("y.node"))
            & (F.col("x.component") != F.col("y.component")) & (changed <= MOST_CHANGED)
            & ((both - apart) / (both + apart) >= similarity))).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()

    groups = components_of_buckets(members, links, changed, MOST_CHANGED, rest).withColumnRenamed("node", "text_id")
    grouped = signed.select("key", "text_id").join(groups, "text_id", "left").withColumn(
        "component", F.coalesce("component", "text_id"))
    smallest = grouped.groupBy("component").agg(F.min("key").alias("class_id"))
    return grouped.join(smallest, "component").select(F.col("key").alias(key), "text_id", "component", "class_id")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate class of each row of ``documents``: doc_id and class_id, the smallest doc_id of the class."""
    return duplicate_classes(load(spark, tables_dir, "documents")).select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the row with the smallest ``key`` of each duplicate class; all columns stay as they are."""
    classes = duplicate_classes(docs, key, text)
    first = F.min(F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), "text_id"))
    kept = classes.groupBy("component").agg(first.alias("first")).select(F.struct("first.key", "first.text_id").alias("id"))
    # The input columns stay in one struct, where their names cannot clash. One column tells rows apart, nulls too,
    # so the texts are shuffled once for the join and for the repeated rows.
    rows = docs.select(F.struct("*").alias("row"), F.struct(
        F.col(key).alias("key"), F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("text_id")).alias("id"))
    one = rows.join(kept, "id", "left_semi").dropDuplicates(["id"])
    return one.select(*[F.col("row")[name].alias(name) for name in docs.columns])
