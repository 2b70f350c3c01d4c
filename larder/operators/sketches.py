"""Small summaries of catalog files that answer for any set of files without reading them again.

A summary holds the number of titles, a HyperLogLog sketch of the distinct ones,
and the terms found in at least one of every 200 titles of its file, with their
counts. A term in 2% of the titles of several files is kept by enough of them for its
stored counts to reach 1.5%, and no count is ever too high. So a limit of 1.5% finds every
term above 2% and none below 1%.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.catalog import parse_catalog_lines, title_key
from larder.sources.tables import bounded_broadcast, ensure_checkpoint_dir

SKETCH_BITS = 14  # a standard error of under 1% in 16 kB
KEPT_SHARE = 0.005
FREQUENT_SHARE = 0.015
SUMMARY = "file_name string, titles long, distinct_titles binary, terms array<struct<term string, titles long>>"


def summarize(lines: DataFrame) -> DataFrame:
    """One summary for each ``file_name`` of catalog lines (file_name, line); files without a parsed line have none."""
    ensure_checkpoint_dir(lines.sparkSession)
    # Parsing carries one column along to tell lines apart; here that is the file.
    parsed = parse_catalog_lines(lines.select(F.col("file_name").alias("line_id"), "line")).select(F.col("line_id").alias("file_name"), "title")
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("titles"), F.hll_sketch_agg(title_key(F.col("title")), SKETCH_BITS).alias("distinct_titles")).checkpoint()  # read twice below
    # A parsed title holds no white space but single ASCII spaces.
    terms = F.filter(F.array_distinct(F.split(F.lower("title"), " ")), lambda t: t != "")
    by_term = parsed.select("file_name", F.explode(terms).alias("term")).groupBy("file_name", "term").agg(F.count(F.lit(1)).alias("n"))
    kept = by_term.join(counts.select("file_name", "titles"), "file_name").filter(F.col("n") >= KEPT_SHARE * F.col("titles")).groupBy(
        "file_name").agg(F.collect_list(F.struct("term", F.col("n").alias("titles"))).alias("terms"))  # 200 for each term of a title at most
    return counts.join(kept, "file_name", "left").select(
        "file_name", "titles", "distinct_titles", F.coalesce("terms", F.array().cast(kept.schema["terms"].dataType)).alias("terms"))


def stored_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The summaries at ``store``, none if there is no such folder yet."""
    try:
        return spark.read.schema(SUMMARY).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARY)


def add_files(lines: DataFrame, store: str) -> None:
    """Store the summaries of those files that ``store`` lacks; lines of known files are filtered out first."""
    known = stored_summaries(lines.sparkSession, store).select("file_name")
    summarize(lines.join(bounded_broadcast(known), "file_name", "left_anti")).write.mode("append").parquet(store)


def describe(summaries: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Combine summaries, all of them or those of each ``group``, into file_name, titles, distinct_titles and frequent_terms.

    Without a group, file_name is null; pick files by filtering ``summaries``.
    """
    keys = group or []
    totals = summaries.groupBy(*keys).agg(F.sum("titles").alias("titles"), F.hll_union_agg("distinct_titles").alias("sketch")).filter("titles > 0")
    named = summaries.select(*keys, F.explode("terms").alias("t")).groupBy(*keys, "t.term").agg(F.sum("t.titles").alias("n"))
    joined = named.join(totals, keys) if keys else named.join(F.broadcast(totals.select("titles")))  # one row
    frequent = joined.filter(F.col("n") >= FREQUENT_SHARE * F.col("titles")).groupBy(*keys).agg(
        F.array_sort(F.collect_list("term")).alias("frequent_terms"))
    both = totals.join(frequent, keys, "left") if keys else totals.join(F.broadcast(frequent), how="left")
    return both.select(F.col("file_name") if keys else F.lit(None).cast("string").alias("file_name"), "titles",
                       F.hll_sketch_estimate("sketch").alias("distinct_titles"),
                       F.coalesce("frequent_terms", F.array().cast("array<string>")).alias("frequent_terms"))
