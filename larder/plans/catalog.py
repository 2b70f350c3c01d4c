"""Jobs that curate the product catalog into a balanced, labelled sample.

Every function takes ``(spark, tables_dir)`` and reads ``catalog_lines``,
``taxonomy_map`` and, for the leakage check, ``holdout_terms``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.operators import catalog, datasets, matching, sketches
from larder.plans import sql_parts as P
from larder.plans import training_data
from larder.sources.tables import load, output_dir

DEFAULT_K = 7000
DEFAULT_E = 1000
DEFAULT_SEED = 42


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "catalog_lines").select("line_id", "line")


def ingest_catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines parsed into level 2, level 3 and a cleaned title."""
    return catalog.parse_catalog_lines(_lines(spark, tables_dir))


def map_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed catalog lines with one of the 7 categories; unmapped lines dropped."""
    return catalog.map_taxonomy(ingest_catalog_lines(spark, tables_dir), load(spark, tables_dir, "taxonomy_map"))


def dedup_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per normalised title with a content-hash id."""
    return catalog.dedup_titles(map_taxonomy(spark, tables_dir))


def sample_balanced(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``k`` seeded-random deduplicated rows per category."""
    return catalog.sample_balanced(dedup_titles(spark, tables_dir), k, seed).select(
        "source_id", "item_name", "category")


def _split(spark: SparkSession, tables_dir: str, k: int, e: int, seed: int) -> DataFrame:
    if not 0 < e < k:
        raise ValueError(f"eval rows per category must be between 1 and {k - 1}, got {e}")
    sample = catalog.sample_balanced(dedup_titles(spark, tables_dir), k, seed)
    return catalog.split_stratified(sample, e, k)


def split_stratified(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, e: int = DEFAULT_E,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """The balanced sample tagged train or eval, written as gzip CSV."""
    split = _split(spark, tables_dir, k, e, seed)
    out = output_dir(spark, "split_stratified")
    split.write.option("header", True).option("compression", "gzip").option("escape", '"').csv(out)
    return split.select("source_id", "item_name", "user_description", "category", "dataset_split")


def curate_catalog_sample(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, e: int = DEFAULT_E,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Parse, map, dedup, sample and split the catalog; writes the sample as gzip CSV
    and as Parquet partitioned by split, and returns the Parquet copy."""
    split = _split(spark, tables_dir, k, e, seed)
    out = output_dir(spark, "curate_catalog_sample")
    split.write.partitionBy("dataset_split").parquet(f"{out}/parquet")
    written = spark.read.parquet(f"{out}/parquet")
    written.orderBy("dataset_split", "category", "source_id").write.option("header", True).option(
        "compression", "gzip").option("escape", '"').csv(f"{out}/csv")
    return written


def profile_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog row counts per curation stage and category."""
    return catalog.profile_splits(_lines(spark, tables_dir), load(spark, tables_dir, "taxonomy_map"))


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct normalised titles per category."""
    return catalog.approx_distinct_titles(map_taxonomy(spark, tables_dir))


def catalog_leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated catalog titles holding a holdout or similar term."""
    terms = datasets.expand_terms(load(spark, tables_dir, "holdout_terms"))
    return catalog.leakage_hits(dedup_titles(spark, tables_dir), terms)


def match_items_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest catalog title, and with it a category, for every item name that users upload."""
    from larder.plans import uploads

    names = uploads.scoring_input(spark, tables_dir).select("item_name").distinct()
    return matching.match_names(names, dedup_titles(spark, tables_dir))


def catalog_sketches(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Titles, distinct titles and frequent terms of each catalog file and of all files together.

    Every file's summary is kept at ``store`` (a new folder by default); with the folder of an
    earlier run, only files that it lacks are read.
    """
    store = store or output_dir(spark, "catalog_sketches")
    lines = load(spark, tables_dir, "catalog_lines").select("file_name", "line")
    sketches.add_files(lines, store)
    stored = sketches.stored_summaries(spark, store)
    return sketches.describe(stored, ["file_name"]).unionByName(sketches.describe(stored))


def catalog_train_rows(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, e: int = DEFAULT_E,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """The sample's external_train rows."""
    return _split(spark, tables_dir, k, e, seed).filter(F.col("dataset_split") == "external_train")


SOURCE_TAG = L.CATALOG_SOURCE_TAG


# SQL (DuckDB) stating what the jobs above return.

_PARSED = f"""
WITH raw AS (SELECT line_id, decode(line, 'ignore') AS text FROM catalog_lines),
parts AS (SELECT line_id, string_split(text, ',') AS p FROM raw),
parsed AS (
  SELECT line_id, {P.trim('p[1]')} AS level2, {P.trim('p[2]')} AS level3,
    substring({P.trim("regexp_replace(" + P.trim("array_to_string(p[3:], ',')") + ", '" + P.S[:-1] + "+', ' ', 'g')")}, 1, 180)
      AS title
  FROM parts WHERE len(p) >= 3),
kept AS (SELECT * FROM parsed WHERE level2 <> '' AND level3 <> '' AND length(title) >= 2),
tax AS (SELECT DISTINCT level, map_key, category FROM taxonomy_map),
mapped AS (
  SELECT k.*, coalesce(t3.category, t2.category) AS category FROM kept k
  LEFT JOIN tax t3 ON t3.level = 3 AND t3.map_key = k.level3
  LEFT JOIN tax t2 ON t2.level = 2 AND t2.map_key = k.level2
  WHERE coalesce(t3.category, t2.category) IS NOT NULL),
keyed AS (SELECT *, regexp_replace(lower(title), '[^0-9a-z\\x{{4e00}}-\\x{{9fff}}]+', '', 'g') AS k FROM mapped),
deduped AS (
  SELECT substring(sha256(k), 1, 16) AS source_id, line_id, title AS item_name, category,
         level2 AS source_category_2, level3 AS source_category_3
  FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY line_id) AS rn FROM keyed) WHERE rn = 1)"""

INGEST_CATALOG_LINES_SQL = _PARSED + "\nSELECT line_id, level2, level3, title FROM kept"
MAP_TAXONOMY_SQL = _PARSED + "\nSELECT line_id, level2, level3, title, category FROM mapped"
DEDUP_TITLES_SQL = _PARSED + "\nSELECT * FROM deduped"

PROFILE_SPLITS_SQL = _PARSED + f""",
domain AS (SELECT unnest([{P.in_list(L.CATEGORIES)}]) AS category)
SELECT 'read' AS stage, NULL AS category, (SELECT count(*) FROM catalog_lines) AS rows
UNION ALL SELECT 'parsed', NULL, (SELECT count(*) FROM kept)
UNION ALL SELECT 'mapped', d.category, (SELECT count(*) FROM mapped m WHERE m.category = d.category) FROM domain d
UNION ALL SELECT 'deduplicated', d.category, (SELECT count(*) FROM deduped x WHERE x.category = d.category)
  FROM domain d"""

CATALOG_LEAKAGE_CHECK_SQL = _PARSED + f""",
{training_data._TERMS}
SELECT DISTINCT d.source_id, t.term, d.category
FROM deduped d JOIN terms t ON t.type IN ('holdout', 'similar') AND contains(replace(d.item_name, ' ', ''), t.term)"""


MATCH_ITEMS_TO_CATALOG_SQL = _PARSED + ",\n" + P.SCORING_INPUT.strip() + r""",
title_words AS (SELECT unnest(regexp_split_to_array(lower(item_name), '[^0-9a-z\x{4e00}-\x{9fff}]+')) AS word,
  length(item_name) AS chars, source_id, item_name AS title, category FROM deduped),
item_words AS (SELECT item_name, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM (
  SELECT item_name, regexp_split_to_array(lower(item_name), '[^0-9a-z\x{4e00}-\x{9fff}]+') AS w FROM (SELECT DISTINCT item_name FROM typed))),
endings AS (SELECT item_name, place, right(word, CAST(n AS INTEGER)) AS shared FROM item_words, LATERAL (SELECT unnest(range(2, length(word) + 1)) AS n)),
hits AS (SELECT DISTINCT ON (shared) shared, source_id, title, category FROM (SELECT DISTINCT shared FROM endings) e
  JOIN title_words t ON contains(t.word, e.shared) ORDER BY shared, chars, source_id),
best AS (SELECT DISTINCT ON (item_name) * FROM endings JOIN hits USING (shared) ORDER BY item_name, length(shared) DESC, place DESC)
SELECT i.item_name, shared, source_id, title, category FROM (SELECT DISTINCT item_name FROM typed) i LEFT JOIN best USING (item_name)"""


def sample_balanced_sql(k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> str:
    """SQL for the seeded draw: per category, the k rows with the smallest SHA-256 of 'seed:source_id'."""
    return _PARSED + f"""
SELECT source_id, item_name, category FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY sha256('{seed}:' || source_id), source_id) AS rank
  FROM deduped)
WHERE rank <= {k}"""


SAMPLE_BALANCED_SQL = sample_balanced_sql()


def split_stratified_sql(k: int = DEFAULT_K, e: int = DEFAULT_E, seed: int = DEFAULT_SEED) -> str:
    """SQL for the split: the first e rows of each category's seeded draw are eval rows, the rest train rows."""
    return _PARSED + f""",
drawn AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY sha256('{seed}:' || source_id), source_id)
                 AS rank FROM deduped)
SELECT source_id, item_name, '' AS user_description, category,
  CASE WHEN rank <= {e} THEN 'external_eval' ELSE 'external_train' END AS dataset_split
FROM drawn WHERE rank <= {k}
ORDER BY dataset_split, category, source_id"""


SPLIT_STRATIFIED_SQL = split_stratified_sql()
