"""Jobs that build labelled training data from interviews and manual samples.

Every function takes ``(spark, tables_dir)`` and reads ``survey_rows``,
``profile_fields``, ``blueprints`` and ``holdout_terms`` from that folder.
``as_of`` is the date that shelf-life day counts are measured from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import cleaning, datasets, survey
from larder.operators.survey import DEFAULT_AS_OF
from larder.functions import lexicon as L
from larder.plans import sql_parts as P
from larder.sources import files
from larder.sources.tables import load, output_dir

SURVEY_COLUMNS = ["row_uid", "seq_cell", "item_name", "description", "category_cell", "used_time_cell",
                  "remaining_cell", "frequency_cell", "users_cell", "shelf_life_cell", "judgment_cell", "notes_cell"]


def survey_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "survey_rows").select(*SURVEY_COLUMNS)


def _parsed(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return survey.with_parsed_features(survey_rows(spark, tables_dir), as_of)


def extract_used_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days in use parsed from each interview row's duration phrase."""
    return _parsed(spark, tables_dir).select("row_uid", "used_days")


def extract_remaining_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remaining stock percent parsed from each interview row."""
    return _parsed(spark, tables_dir).select("row_uid", "remaining_pct")


def extract_weekly_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses per week parsed from each interview row's frequency phrase."""
    return _parsed(spark, tables_dir).select("row_uid", "weekly_use_count")


def extract_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users parsed from each interview row."""
    return _parsed(spark, tables_dir).select("row_uid", "user_count")


def extract_is_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-item flag parsed from each interview row's users cell."""
    return _parsed(spark, tables_dir).select("row_uid", "is_shared")


def extract_shelf_life(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Shelf-life flag and days to expiry parsed from each interview row."""
    return _parsed(spark, tables_dir, as_of).select("row_uid", "has_shelf_life", "days_to_expire")


def flag_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage flag from each interview row's text, honouring negations."""
    return _parsed(spark, tables_dir).select("row_uid", "is_damaged")


def normalize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical category of each interview row from its raw label and text."""
    return _parsed(spark, tables_dir).select("row_uid", "category")


def tag_keyword_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-precision keyword category of each interview row, or NULL."""
    return _parsed(spark, tables_dir).select("row_uid", "keyword_category")


def normalize_risk_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical risk state of each interviewee's own judgment."""
    return _parsed(spark, tables_dir).select("row_uid", "risk_label")


def redact_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interview notes with contact details masked."""
    return survey.redact_notes(survey_rows(spark, tables_dir)).select("row_uid", "notes")


def mask_profile_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile sheets with names and contact details masked."""
    return cleaning.mask_profile_fields(load(spark, tables_dir, "profile_fields").select("workbook", "field", "value"))


def build_interview_samples(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Labelled samples of the usable interview rows."""
    return survey.interview_samples(survey_rows(spark, tables_dir), as_of).drop("row_uid", "description")


def blueprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "blueprints")


def complete_manual_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-written samples completed with ids, typed features and provenance."""
    return datasets.complete_manual_samples(blueprints(spark, tables_dir)).drop("user_description")


def expand_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable holdout and similar terms, one per row."""
    return datasets.expand_terms(load(spark, tables_dir, "holdout_terms"))


def split_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test split of each usable interview row."""
    samples = survey.interview_samples(survey_rows(spark, tables_dir))
    return datasets.split_holdout(samples, expand_terms(spark, tables_dir)).select("row_uid", "split")


def filter_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of the hand-written samples kept by the leakage filter."""
    bp = blueprints(spark, tables_dir).select("position", F.col("item_name"))
    return datasets.filter_leakage(bp, expand_terms(spark, tables_dir)).select("position")


def _assembled(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    terms = expand_terms(spark, tables_dir)
    interview = datasets.split_holdout(survey.interview_samples(survey_rows(spark, tables_dir), as_of), terms)
    manual = datasets.complete_manual_samples(blueprints(spark, tables_dir))
    kept_positions = datasets.filter_leakage(
        blueprints(spark, tables_dir).select("position", "item_name"), terms).select("position")
    kept = manual.join(kept_positions, "position", "left_semi")
    return datasets.assemble_datasets(interview, kept)


def assemble_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the all, train and test sets; writes each set."""
    assembled = _assembled(spark, tables_dir)
    out = output_dir(spark, "assemble_datasets")
    assembled.write.partitionBy("dataset").parquet(out)
    return spark.read.parquet(out).select("dataset", "sample_id", "source")


def prepare_training_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full preparation: samples, split and leakage filter; writes all sets.

    Returns one row per (dataset, sample) with the labelled sample columns.
    """
    assembled = _assembled(spark, tables_dir)
    out = output_dir(spark, "prepare_training_sets")
    assembled.write.partitionBy("dataset").parquet(out)
    return spark.read.parquet(out)


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validation fold of each training row, stratified by risk label."""
    train = _assembled(spark, tables_dir).filter(F.col("dataset") == "train")
    return datasets.stratified_folds(train)


def split_disjointness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row check that train and test share nothing and no term leaks."""
    return datasets.split_audit(_assembled(spark, tables_dir), expand_terms(spark, tables_dir))


def audit_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row audit of the hand-written samples.

    The row is written to the shared folder first. Then the job fails with
    ``TrainingDataRejected`` if the audit did not pass.
    """
    result = cleaning.audit_training_set(blueprints(spark, tables_dir))
    out = output_dir(spark, "audit_training_set")
    result.write.parquet(out)
    written = spark.read.parquet(out)
    require_passed(written)
    return written


class TrainingDataRejected(RuntimeError):
    """Raised when the training-set audit finds forbidden or unknown labels."""


def require_passed(audit: DataFrame) -> None:
    """Raise ``TrainingDataRejected`` unless the one-row audit passed."""
    row = audit.first()
    if row is not None and not row["passed"]:
        raise TrainingDataRejected(
            f"training data rejected: {row['rule_initial_rows']} rule_initial rows "
            f"(positions {list(row['offending_positions'])}), {row['bad_category_rows']} unknown categories, "
            f"{row['bad_risk_rows']} unknown risk labels"
        )


def write_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand the interview rows over as CSV with a byte order mark and as gzip CSV, and read both back.

    One row per format and row, with the table's columns and types.
    """
    rows = load(spark, tables_dir, "survey_rows")
    folder, back = output_dir(spark, "write_dataset"), []
    for name, options in (("bom_csv", {"bom": True}), ("gzip_csv", {"compression": "gzip"})):
        files.write_dataset(rows, f"{folder}/{name}", rows.columns, **options)
        read = files.read_dataset(spark, f"{folder}/{name}", rows.columns)
        back.append(read.select(F.lit(name).alias("format"), *[F.col(f.name).cast(f.dataType) for f in rows.schema]))
    return back[0].unionByName(back[1])


# SQL (DuckDB) stating what the jobs above return.

WRITE_DATASET_SQL = """
SELECT format, row_uid, nullif(workbook, '') AS workbook, nullif(sheet, '') AS sheet, row_no, """ + ", ".join(
    f"nullif({c}, '') AS {c}" for c in (
        "seq_cell", "item_name", "description", "category_cell", "used_time_cell", "remaining_cell", "frequency_cell",
        "users_cell", "shelf_life_cell", "judgment_cell", "notes_cell")) + """
FROM survey_rows CROSS JOIN (VALUES ('bom_csv'), ('gzip_csv')) AS f(format)"""

_AS_OF = DEFAULT_AS_OF.isoformat()
_T = {c: P.text_or_empty(c) for c in ["used_time_cell", "remaining_cell", "frequency_cell", "users_cell",
                                       "shelf_life_cell"]}
_SHELF_HAS, _SHELF_DAYS = P.shelf_life(_T["shelf_life_cell"], _AS_OF)
_SURVEY_TEXT = P.item_text("item_name", "description")

EXTRACT_USED_DAYS_SQL = f"SELECT row_uid, {P.used_days(_T['used_time_cell'])} AS used_days FROM survey_rows"
EXTRACT_REMAINING_PCT_SQL = f"SELECT row_uid, {P.remaining_pct(_T['remaining_cell'])} AS remaining_pct FROM survey_rows"
EXTRACT_WEEKLY_USE_SQL = f"SELECT row_uid, {P.weekly_use(_T['frequency_cell'])} AS weekly_use_count FROM survey_rows"
EXTRACT_USER_COUNT_SQL = f"SELECT row_uid, {P.user_count(_T['users_cell'])} AS user_count FROM survey_rows"
EXTRACT_IS_SHARED_SQL = f"SELECT row_uid, {P.is_shared(_T['users_cell'])} AS is_shared FROM survey_rows"
EXTRACT_SHELF_LIFE_SQL = f"SELECT row_uid, {_SHELF_HAS} AS has_shelf_life, {_SHELF_DAYS} AS days_to_expire FROM survey_rows"
FLAG_DAMAGE_SQL = (f"SELECT row_uid, {P.damage('item_name', 'description', 'remaining_cell', 'shelf_life_cell', 'notes_cell')}"
                   f" AS is_damaged FROM survey_rows")
NORMALIZE_CATEGORIES_SQL = (f"SELECT row_uid, {P.normalize_category('category_cell', _SURVEY_TEXT)} AS category "
                            f"FROM survey_rows")
TAG_KEYWORD_CATEGORY_SQL = f"SELECT row_uid, {P.keyword_category(_SURVEY_TEXT)} AS keyword_category FROM survey_rows"
NORMALIZE_RISK_LABELS_SQL = f"SELECT row_uid, {P.risk_label('judgment_cell')} AS risk_label FROM survey_rows"

MASK_PROFILE_FIELDS_SQL = """
SELECT DISTINCT workbook, field,
  CASE field WHEN '姓名或称呼' THEN '目标用户A' WHEN '联系方式' THEN '[已脱敏]' ELSE value END AS value
FROM profile_fields"""

EXPAND_TERMS_SQL = f"""
WITH pieces AS (
  SELECT DISTINCT {P.trim('type')} AS type, {P.trim('piece')} AS term
  FROM (SELECT type, unnest(string_split(term, '/')) AS piece FROM holdout_terms)
  WHERE {P.trim('type')} IN ('holdout', 'similar') AND {P.trim('piece')} <> ''),
defaults AS (SELECT * FROM (VALUES {', '.join(f"('holdout', {P.quote(t)})" for t in L.DEFAULT_HOLDOUT_TERMS)},
                                   {', '.join(f"('similar', {P.quote(t)})" for t in L.DEFAULT_SIMILAR_TERMS)}) v(type, term))
SELECT * FROM pieces
UNION
SELECT * FROM defaults WHERE type NOT IN (SELECT type FROM pieces)"""

_TERMS = "terms AS (" + EXPAND_TERMS_SQL.replace("WITH pieces AS", "SELECT * FROM (WITH pieces AS", 1) + "))"

FILTER_LEAKAGE_SQL = f"""
WITH {_TERMS}
SELECT position FROM blueprints b
WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE t.type = 'similar'
                  AND contains(replace(b.item_name, ' ', ''), t.term))"""

_KEPT_INTERVIEW = (f"{P.null_token('item_name', L.CORE_NULL_TOKENS)} IS NOT NULL "
                   f"AND NOT coalesce(contains(seq_cell, '示例'), false) "
                   f"AND NOT coalesce(starts_with({P.trim('item_name')}, '示例'), false)")

SPLIT_HOLDOUT_SQL = f"""
WITH {_TERMS}
SELECT row_uid, CASE WHEN EXISTS (SELECT 1 FROM terms t WHERE t.type = 'holdout'
                                   AND contains({P.trim('s.item_name')}, t.term)) THEN 'test' ELSE 'train' END AS split
FROM survey_rows s WHERE {_KEPT_INTERVIEW}"""

BUILD_INTERVIEW_SAMPLES_SQL = f"""
SELECT 'real_' || row_uid AS sample_id, {P.trim('item_name')} AS item_name,
  {P.normalize_category('category_cell', _SURVEY_TEXT)} AS category, {P.risk_label('judgment_cell')} AS risk_label,
  {P.used_days(_T['used_time_cell'])} AS used_days, {P.remaining_pct(_T['remaining_cell'])} AS remaining_pct,
  {P.weekly_use(_T['frequency_cell'])} AS weekly_use_count, {P.user_count(_T['users_cell'])} AS user_count,
  {P.is_shared(_T['users_cell'])} AS is_shared, {_SHELF_HAS} AS has_shelf_life, {_SHELF_DAYS} AS days_to_expire,
  {P.damage('item_name', 'description', 'remaining_cell', 'shelf_life_cell', 'notes_cell')} AS is_damaged,
  'real_user' AS source, 'user_interview' AS label_source,
  category_cell AS original_category, judgment_cell AS original_user_judgment
FROM survey_rows WHERE {_KEPT_INTERVIEW}"""

AUDIT_TRAINING_SET_SQL = f"""
SELECT
  count(*) FILTER (WHERE {P.trim('label_source')} = 'rule_initial') AS rule_initial_rows,
  count(*) FILTER (WHERE {P.trim('category')} IS NULL OR {P.trim('category')} NOT IN ({P.in_list(L.CATEGORIES)}))
    AS bad_category_rows,
  count(*) FILTER (WHERE {P.trim('risk_label')} IS NULL OR {P.trim('risk_label')} NOT IN ({P.in_list(L.RISKS)}))
    AS bad_risk_rows,
  coalesce((SELECT list(position ORDER BY position) FROM (
     SELECT position FROM blueprints WHERE {P.trim('label_source')} = 'rule_initial' ORDER BY position LIMIT 10)),
     []) AS offending_positions,
  count(*) FILTER (WHERE {P.trim('label_source')} = 'rule_initial') = 0
    AND count(*) FILTER (WHERE {P.trim('category')} IS NULL OR {P.trim('category')} NOT IN ({P.in_list(L.CATEGORIES)})) = 0
    AND count(*) FILTER (WHERE {P.trim('risk_label')} IS NULL OR {P.trim('risk_label')} NOT IN ({P.in_list(L.RISKS)})) = 0
    AS passed
FROM blueprints"""

COMPLETE_MANUAL_SAMPLES_SQL = f"""
SELECT CASE WHEN coalesce({P.trim('sample_id')}, '') = '' THEN printf('expanded_%03d', position)
            ELSE {P.trim('sample_id')} END AS sample_id,
  position, {P.trim('item_name')} AS item_name,
  {P.normalize_category('category', P.item_text('item_name', 'user_description'))} AS category,
  {P.trim('risk_label')} AS risk_label,
  {P.typed_features()},
  CASE WHEN coalesce({P.trim('source')}, '') = '' THEN '{L.SOURCE_MANUAL}' ELSE {P.trim('source')} END AS source,
  CASE WHEN coalesce({P.trim('label_source')}, '') = '' THEN '{L.LABEL_MANUAL}' ELSE {P.trim('label_source')} END
    AS label_source
FROM blueprints"""

# Training rows: interview samples split train, plus hand-written samples kept by the leakage filter.
_TRAIN_ROWS = f"""
WITH {_TERMS},
inter AS (SELECT 'real_' || s.row_uid AS sample_id, {P.trim('s.item_name')} AS item_name,
                 {P.risk_label('s.judgment_cell')} AS risk_label, '{L.SOURCE_INTERVIEW}' AS source,
                 EXISTS (SELECT 1 FROM terms t WHERE t.type = 'holdout'
                         AND contains({P.trim('s.item_name')}, t.term)) AS is_test
          FROM survey_rows s WHERE {_KEPT_INTERVIEW}),
manual AS (SELECT CASE WHEN coalesce({P.trim('sample_id')}, '') = '' THEN printf('expanded_%03d', position)
                       ELSE {P.trim('sample_id')} END AS sample_id,
                  item_name, {P.trim('risk_label')} AS risk_label,
                  CASE WHEN coalesce({P.trim('source')}, '') = '' THEN '{L.SOURCE_MANUAL}' ELSE {P.trim('source')} END
                    AS source
           FROM blueprints b WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE t.type = 'similar'
                                                AND contains(replace(b.item_name, ' ', ''), t.term))),
train AS (SELECT sample_id, item_name, risk_label, 'interview' AS origin FROM inter WHERE NOT is_test
          UNION ALL SELECT sample_id, item_name, risk_label, 'manual' AS origin FROM manual),
test AS (SELECT sample_id FROM inter WHERE is_test)"""

STRATIFIED_FOLDS_SQL = _TRAIN_ROWS + """
SELECT sample_id, risk_label,
  CAST((row_number() OVER (PARTITION BY risk_label ORDER BY sample_id) - 1) % 3 AS INTEGER) AS fold
FROM train"""

SPLIT_DISJOINTNESS_AUDIT_SQL = _TRAIN_ROWS + f""",
hits AS (SELECT count(*) AS n FROM train r WHERE
  (origin = 'interview' AND EXISTS (SELECT 1 FROM terms t WHERE t.type = 'holdout'
                                    AND contains({P.trim('r.item_name')}, t.term)))
  OR (origin = 'manual' AND EXISTS (SELECT 1 FROM terms t WHERE t.type = 'similar'
                                    AND contains(replace(r.item_name, ' ', ''), t.term)))),
shared AS (SELECT count(*) AS n FROM (SELECT DISTINCT sample_id FROM train
                                      INTERSECT SELECT DISTINCT sample_id FROM test))
SELECT (SELECT count(*) FROM train) AS train_rows, (SELECT count(*) FROM test) AS test_rows,
  (SELECT n FROM shared) AS shared_samples, (SELECT n FROM hits) AS train_names_with_holdout_terms,
  (SELECT n FROM shared) = 0 AND (SELECT n FROM hits) = 0 AS passed"""

ASSEMBLE_DATASETS_SQL = _TRAIN_ROWS + """
SELECT 'all' AS dataset, sample_id, source FROM inter
UNION ALL SELECT 'all', sample_id, source FROM manual
UNION ALL SELECT 'train', sample_id, source FROM inter WHERE NOT is_test
UNION ALL SELECT 'train', sample_id, source FROM manual
UNION ALL SELECT 'test', sample_id, source FROM inter WHERE is_test"""
