"""Matching typed item names with catalog titles by the endings of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.catalog import TITLE_KEY_DROP, TITLE_MAX_CHARS

SHORTEST = 2  # characters that a name and a title must share


def words(text: Column) -> Column:
    """The words of a text in lower case: runs of digits, a-z and Chinese characters."""
    return F.filter(F.split(F.lower(text), TITLE_KEY_DROP), lambda w: F.length(w) >= SHORTEST)


def _title_pieces(titles: DataFrame) -> DataFrame:
    """Every piece of every title word, with the title that answers for it: the shortest, then smallest source_id.

    Titles share most of their words, so they are first reduced to one title for
    each word, and only distinct words are cut.
    """
    best = F.min(F.struct(F.length("item_name").alias("chars"), "source_id", F.col("item_name").alias("title"), "category"))
    by_word = titles.select("*", F.explode(F.array_distinct(words(F.col("item_name")))).alias("word")).groupBy("word").agg(best.alias("best"))
    starts = by_word.select("*", F.explode(F.sequence(F.lit(1), F.length("word") - (SHORTEST - 1))).alias("start"))
    pieces = starts.select("best", F.explode(F.transform(
        F.sequence(F.lit(SHORTEST), F.length("word") - F.col("start") + 1),
        lambda size: F.substring(F.col("word"), F.col("start"), size))).alias("shared"))
    return pieces.groupBy("shared").agg(F.min("best").alias("best"))


def match_names(names: DataFrame, titles: DataFrame) -> DataFrame:
    """The catalog title that fits each ``item_name`` of ``names`` best (one row per name).

    The end of a Chinese word says what a thing is. So a name shares with a title
    the longest ending of one of its words that lies inside a word of the title,
    of equal ones the later word's. Names that share nothing keep their row.
    Both sides are cut into pieces and meet in one equi-join.
    """
    endings = names.select("item_name", F.posexplode(words(F.col("item_name"))).alias("place", "word")).select(
        "item_name", "place", F.explode(F.transform(
            F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(TITLE_MAX_CHARS))),
            lambda size: F.right(F.col("word"), size))).alias("shared"))
    found = endings.join(_title_pieces(titles), "shared").groupBy("item_name").agg(
        F.max_by(F.struct("shared", "best"), F.struct(F.length("shared"), "place")).alias("m"))
    return names.join(found, "item_name", "left").select(
        "item_name", "m.shared", "m.best.source_id", "m.best.title", "m.best.category")
