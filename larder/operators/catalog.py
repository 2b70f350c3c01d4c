"""Product-catalog curation: parse lines, map taxonomy, dedup titles, sample.

The catalog is the largest input. Every step here is a narrow projection,
a broadcast lookup against the fixed taxonomy, or a hash aggregation with
map-side partial aggregation. The balanced sampler never sorts a whole
category in one task: it keeps, per category, only the rows whose seeded
hash falls under a threshold sized for slightly more than k rows, checks
the count, and ranks that small remainder.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.functions.text import WS_CLASS, collapse_ws, trim_ws
from larder.sources.tables import bounded_broadcast, ensure_checkpoint_dir

TITLE_MAX_CHARS = 180
# Characters a title key keeps after lower-casing: digits, a-z, CJK ideographs.
TITLE_KEY_DROP = "[^0-9a-z\\u4e00-\\u9fff]+"
# Two fields that are not blank, each with its comma, and a title with at least two characters that are not white space.
WELL_FORMED_LINE = (f"^(?:{WS_CLASS}*+[^,{WS_CLASS[1:-1]}][^,]*+,){{2}}"
                    f"(?:{WS_CLASS}*+[^{WS_CLASS[1:-1]}]){{2}}")


def _annotated_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line split into level2, level3 and title, with ``_ok`` true when it parses."""
    text = F.replace(F.make_valid_utf8(F.col(line_col).cast("string")), F.lit("\ufffd"), F.lit(""))
    parts = F.split(text, ",", 3)
    # Once its runs are collapsed, a title holds no white space but single ASCII spaces.
    title = F.substring(F.trim(collapse_ws(F.get(parts, 2))), 1, TITLE_MAX_CHARS)
    return lines.select(
        "line_id",
        trim_ws(F.get(parts, 0)).alias("level2"),
        trim_ws(F.get(parts, 1)).alias("level3"),
        title.alias("title"),
        # Tested on the line itself: a filter on the fields would cut and clean them a second time.
        F.coalesce(text.rlike(WELL_FORMED_LINE), F.lit(False)).alias("_ok"),
    )


def parse_catalog_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Catalog lines ``level2,level3,title`` split into typed columns.

    Bytes are decoded as UTF-8 with invalid sequences dropped; the line is
    split at its first two commas; parts are trimmed; title white-space
    runs collapse to one space and the title keeps its first 180 code
    points. Lines with fewer than 3 parts, an empty level or a title under
    2 characters are dropped.
    """
    return _annotated_lines(lines, line_col).filter(F.col("_ok")).drop("_ok")


def map_taxonomy(parsed: DataFrame, taxonomy: DataFrame, keep_unmapped: bool = False) -> DataFrame:
    """Adds ``category`` from the (level, key) map, level 3 before level 2.

    Lines matching neither level are dropped unless ``keep_unmapped`` (then
    their category is NULL). The map is a fixed lookup of
    tens of rows, broadcast after a row-count check.
    """
    tax = taxonomy.select("level", "map_key", "category").dropDuplicates(["level", "map_key"])
    l3 = bounded_broadcast(tax.filter(F.col("level") == 3).select(
        F.col("map_key").alias("_k3"), F.col("category").alias("_c3")))
    l2 = bounded_broadcast(tax.filter(F.col("level") == 2).select(
        F.col("map_key").alias("_k2"), F.col("category").alias("_c2")))
    joined = (
        parsed.join(l3, F.col("level3") == F.col("_k3"), "left")
        .join(l2, F.col("level2") == F.col("_k2"), "left")
    )
    mapped = joined.withColumn("category", F.coalesce("_c3", "_c2")).drop("_k3", "_c3", "_k2", "_c2")
    return mapped if keep_unmapped else mapped.filter(F.col("category").isNotNull())


def title_key(title: Column) -> Column:
    """Lower-cased title keeping only digits, a-z and CJK ideographs."""
    return F.regexp_replace(F.lower(title), TITLE_KEY_DROP, "")


def content_id(key: Column) -> Column:
    """First 16 hex digits of the SHA-256 of the key's UTF-8 bytes."""
    return F.substring(F.sha2(key, 256), 1, 16)


def dedup_titles(mapped: DataFrame) -> DataFrame:
    """One row per normalised title: the line with the smallest line_id.

    A hash aggregation on the key with ``min_by``; its partial aggregation
    keeps one row per key per map task, so a title repeated across many
    files (or the empty key) is no hot spot.
    """
    keyed = mapped.withColumn("_key", title_key(F.col("title")))
    kept = keyed.groupBy("_key").agg(
        F.min_by(F.struct("line_id", "title", "category", "level2", "level3"), F.col("line_id")).alias("_r")
    )
    return kept.select(
        content_id(F.col("_key")).alias("source_id"),
        F.col("_r.line_id").alias("line_id"),
        F.col("_r.title").alias("item_name"),
        F.col("_r.category").alias("category"),
        F.col("_r.level2").alias("source_category_2"),
        F.col("_r.level3").alias("source_category_3"),
    )


class ShortCategories(ValueError):
    """Raised when some category has fewer rows than the sample needs."""


def _seeded_key(seed: int) -> Column:
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col("source_id")), 256)


def sample_balanced(deduped: DataFrame, k: int = 7000, seed: int = 42,
                    categories: list[str] = L.CATEGORIES) -> DataFrame:
    """Exactly ``k`` rows per category, a uniform draw fixed by ``seed``.

    Each row's rank key is the SHA-256 of ``seed:source_id``, so the draw
    does not depend on partitioning. Fails, naming every short category
    with its count, when some category has fewer than ``k`` rows. Adds
    ``sample_rank`` (1..k within the category, in draw order).
    """
    # The draw reads its input up to three times (sizes, threshold check,
    # ranking): cut the lineage once so parsing and dedup run only once.
    ensure_checkpoint_dir(deduped.sparkSession)
    deduped = deduped.checkpoint(eager=True)
    counts = {r["category"]: r["n"] for r in
              deduped.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
    short = {c: counts.get(c, 0) for c in categories if counts.get(c, 0) < k}
    if short:
        listed = ", ".join(f"{c}: {n}" for c, n in short.items())
        raise ShortCategories(f"fewer than {k} rows in: {listed}")
    spark = deduped.sparkSession
    keyed = deduped.filter(F.col("category").isin(categories)).withColumn("_key", _seeded_key(seed))
    # A hash prefix read as a fraction in [0, 1): uniform per row.
    keyed = keyed.withColumn("_u", F.conv(F.substring("_key", 1, 12), 16, 10).cast("double") / float(16 ** 12))
    margin = 8.0
    while True:
        frac = {c: min(1.0, (k + margin * math.sqrt(k) + 64) / counts[c]) for c in categories}
        limits = spark.createDataFrame([(c, f) for c, f in frac.items()], "category string, _limit double")
        # One row per category.
        candidates = keyed.join(F.broadcast(limits), "category").filter(F.col("_u") < F.col("_limit"))
        below = {r["category"]: r["n"] for r in
                 candidates.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
        if all(below.get(c, 0) >= k for c in categories):
            break
        margin *= 4
    w = Window.partitionBy("category").orderBy("_key", "source_id")
    return (
        candidates.withColumn("sample_rank", F.row_number().over(w))
        .filter(F.col("sample_rank") <= k)
        .drop("_key", "_u", "_limit")
    )


def split_stratified(sample: DataFrame, e: int = 1000, k: int | None = None,
                     source_tag: str = L.CATALOG_SOURCE_TAG) -> DataFrame:
    """Tags the first ``e`` rows of each category's draw external_eval, the rest external_train.

    Requires 0 < e < k. Sorted by split, category and source_id.
    """
    if k is not None and not 0 < e < k:
        raise ValueError(f"eval rows per category must be between 1 and {k - 1}, got {e}")
    if e <= 0:
        raise ValueError("eval rows per category must be positive")
    split = F.when(F.col("sample_rank") <= e, F.lit("external_eval")).otherwise(F.lit("external_train"))
    return sample.select(
        "source_id",
        "item_name",
        F.lit("").alias("user_description"),
        "category",
        "source_category_2",
        "source_category_3",
        F.lit(source_tag).alias("source"),
        split.alias("dataset_split"),
    ).orderBy("dataset_split", "category", "source_id")


def profile_splits(lines: DataFrame, taxonomy: DataFrame, categories: list[str] = L.CATEGORIES) -> DataFrame:
    """Row counts per curation stage (read, parsed, mapped, deduplicated) and category.

    One scan: every line is tagged (parsed or not, its category when mapped,
    its title key) and aggregated by (key, category) with map-side partial
    aggregation, then by key. A key's row counts for all four stages at once,
    so no branch of the plan reads the catalog again. Categories are
    zero-filled over the domain.
    """
    spark = lines.sparkSession
    tagged = map_taxonomy(_annotated_lines(lines), taxonomy, keep_unmapped=True)
    category = F.when(F.col("_ok"), F.col("category"))
    key = F.when(category.isNotNull(), title_key(F.col("title")))
    per_key = tagged.select("line_id", "_ok", category.alias("category"), key.alias("_key")).groupBy(
        "_key", "category").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if("_ok").alias("_parsed"), F.min("line_id").alias("_first"))
    # At most one entry per category of the taxonomy.
    merged = per_key.groupBy("_key").agg(
        F.sum("_lines").alias("_lines"), F.sum("_parsed").alias("_parsed"), F.min_by("category", "_first").alias("_kept"),
        F.collect_list(F.struct("category", F.col("_lines").alias("rows"))).alias("_mapped"))

    def entry(stage: str, category: Column, rows: Column) -> Column:
        return F.struct(F.lit(stage).alias("stage"), category.cast("string").alias("category"), rows.cast("long").alias("rows"))

    whole = F.array(entry("read", F.lit(None), F.col("_lines")), entry("parsed", F.lit(None), F.col("_parsed")))
    by_category = F.concat(F.transform("_mapped", lambda m: entry("mapped", m["category"], m["rows"])),
                           F.array(entry("deduplicated", F.col("_kept"), F.lit(1))))
    counts = merged.select(F.inline(F.when(F.col("_key").isNull(), whole).otherwise(F.concat(whole, by_category))))
    domain = spark.createDataFrame(
        [("read", None, 0), ("parsed", None, 0)] + [(stage, c, 0) for stage in ("mapped", "deduplicated") for c in categories],
        "stage string, category string, rows long")
    return counts.unionByName(domain).groupBy("stage", "category").agg(F.sum("rows").alias("rows"))


def approx_distinct_titles(mapped: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct title keys per category (HyperLogLog++, no dedup shuffle)."""
    return mapped.groupBy("category").agg(
        F.approx_count_distinct(title_key(F.col("title")), rsd).alias("distinct_titles")
    )


def leakage_hits(deduped: DataFrame, expanded: DataFrame) -> DataFrame:
    """(source_id, term, category) where a deduplicated title holds a holdout or similar term.

    Titles are compared with ASCII spaces removed, case-sensitively; the
    term list is a small fixed lookup joined by broadcast nested loop.
    """
    terms = bounded_broadcast(expanded.filter(F.col("type").isin("holdout", "similar")).select("term").distinct())
    titles = deduped.select("source_id", "category", F.replace(F.col("item_name"), F.lit(" "), F.lit("")).alias("_c"))
    return titles.join(terms, F.col("_c").contains(F.col("term"))).select("source_id", "term", "category")

