"""Benchmark decontamination: spaced-seed hashes and substitution-tolerant overlaps.

A seed is a fixed mask over a run of words. It ignores some positions, so a
passage is found although words in it were replaced. The seeds of all positions
of the benchmark are joined with those of all positions of the corpus. Items
shorter than the masks are looked up by masks cut to their own length.
Around each hit, both texts are laid side by side and their equal words counted.
All of it is column expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import bounded_broadcast, ensure_checkpoint_dir, load

#: Positions that count, in runs of up to 11 words. They hit nine of ten items of 15 words with three words replaced.
MASKS = ((0, 1, 3, 4, 7, 9), (0, 2, 3, 7, 8, 10))
SPAN = 11
LEAST_SHARE = 0.5
#: A text of ``SPAN`` words or more. It never steps back, so a huge word costs one pass.
_LONG = r"\A[^\p{L}\p{N}]*+(?:[\p{L}\p{N}]++[^\p{L}\p{N}]++){%d}[\p{L}\p{N}]" % (SPAN - 1)


def words_of(text: str | Column) -> Column:
    """The lower-case words of a text, without punctuation. A null text has none."""
    column = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    return F.split(F.trim(F.regexp_replace(column, r"[^\p{L}\p{N}]+", " ")), " ")


def _seeds_at(at: Column, length: int) -> Column:
    """The seeds of the run of ``length`` words that starts at a position: the masks, cut to that length."""
    return F.array(*[F.xxhash64(F.lit(length * len(MASKS) + number), *[F.get("words", at + i) for i in mask if i < length])
                     for number, mask in enumerate(MASKS)])


def _seed_rows(frame: DataFrame, columns: list[str], length: int) -> DataFrame:
    """One row for each seed of ``words`` at any position: the given narrow columns, the position and the seed."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
    seeds = F.flatten(F.transform(starts, lambda at: _seeds_at(at, length)))
    return frame.filter(F.size("words") >= length).select(*columns, F.posexplode(seeds).alias("place", "seed")).select(
        *columns, F.floor(F.col("place") / len(MASKS)).cast("int").alias("at"), "seed")


def _whole_seeds(frame: DataFrame, columns: list[str]) -> DataFrame:
    """The seeds of texts of fewer than ``SPAN`` words, each taken as one run."""
    seeds = F.coalesce(*[F.when(F.size("words") == n, _seeds_at(F.lit(0), n)) for n in range(1, SPAN)])
    return frame.select(*columns, F.lit(0).alias("at"), F.explode(seeds).alias("seed"))


def _row_id(key: str, text: str) -> Column:
    """Tells rows apart by key and text, so that repeated keys do no harm."""
    return F.xxhash64(F.col(key), F.col(text))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold ``least_share`` of the words of a benchmark item, in place.

    At least nine of ten of those are found that hold 80% of an item of 15 words or
    more, and nearly all that hold more or longer items; with fewer words in place, a seed may hit none.
    Returns ``key``, row_id, ``item``, matched_words and item_words, one row per pair, with
    the best alignment's count. Null and empty texts match nothing, nor do items without
    words. Small tables (the benchmark's seeds, the hits) are broadcast after their rows
    are counted; larger ones are joined by a shuffle.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col(item).alias("item"), words_of(item_text).alias("words")).filter(F.get("words", F.lit(0)) != "")
    size = F.size("words")
    length = F.least(size, F.lit(SPAN))
    lengths = sorted({SPAN, *(r[0] for r in items.select(length).distinct().collect())})
    # An item is looked up by runs of the masks' length, or its own; and by shorter ones for documents that hold only a part of it.
    parts = [_seed_rows(items.filter((length == n) | (size > n) & (F.lit(n) >= least_share * size)), ["item"], n) for n in range(1, SPAN + 1)]
    seeds = reduce(DataFrame.union, parts).withColumnRenamed("at", "item_at")
    rows = docs.select(F.col(key).alias("key"), _row_id(key, text).alias("row_id"), F.col(text).alias("text"))
    worded = rows.select("row_id", words_of("text").alias("words"))
    short = rows.filter(~F.col("text").rlike(_LONG)).select("row_id", words_of("text").alias("words"))
    hits = (reduce(DataFrame.union, [_whole_seeds(short, ["row_id"]), *[_seed_rows(worded, ["row_id"], n) for n in lengths]])
            .join(bounded_broadcast(seeds), "seed")
            .select("row_id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct().checkpoint())
    beside = F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.size("item_words"))
    aligned = F.slice("item_words", F.greatest(-F.col("shift"), F.lit(0)) + 1, F.size("item_words"))
    equal = F.size(F.filter(F.zip_with(beside, aligned, lambda a, b: a == b), lambda same: same))
    return (rows.join(bounded_broadcast(hits), "row_id")
            .select("key", "row_id", "item", "shift", words_of("text").alias("words"))
            .join(bounded_broadcast(items.withColumnRenamed("words", "item_words")), "item")
            .select("key", "row_id", "item", F.size("item_words").alias("item_words"), equal.alias("matched_words"))
            .filter(F.col("matched_words") >= least_share * F.col("item_words"))
            .groupBy("key", "row_id", "item")
            .agg(F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words"))
            .withColumnsRenamed({"key": key, "item": item}))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairs of ``documents`` and ``benchmark`` items that overlap: doc_id, item_id, matched_words, item_words."""
    return find_overlaps(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark")).drop("row_id")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop the documents that hold a benchmark item; all columns stay as they are."""
    gone = find_overlaps(docs, benchmark, key, text).select("row_id").distinct().checkpoint()
    # The input columns stay in one struct, where their names cannot clash.
    rows = docs.select(F.struct("*").alias("row"), _row_id(key, text).alias("row_id"))
    return rows.join(bounded_broadcast(gone), "row_id", "left_anti").select(*[F.col("row")[name].alias(name) for name in docs.columns])
