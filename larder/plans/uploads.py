"""Jobs over uploaded inventory lists: typing, validation, scoring and reports.

Every function takes ``(spark, tables_dir)``, reads the ``upload_rows``,
``upload_files`` and ``model_scores`` tables it needs from that folder and
returns a DataFrame. Jobs whose purpose includes writing a table write it
under the session's shared folder (``spark.checkpoint.dir``) and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.functions.text import is_blank, trim_ws
from larder.plans import sql_parts as P
from larder.operators import cleaning, scoring
from larder.operators.cleaning import UPLOAD_KEY
from larder.sources.tables import bounded_broadcast, load, output_dir

ROW_COLUMNS = ["upload_id", "row_no", "item_name", "description", *L.FEATURES, "category_override"]
SCORE_COLUMNS = [
    *UPLOAD_KEY, "predicted_category", "risk_category", "predicted_risk", "risk_decision_source",
    "estimated_remaining_days", "advice", "category_confidence", "risk_confidence",
    "needs_category_review", "needs_risk_review",
]


def upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded rows; (upload_id, row_no) is unique in the table, so there is nothing to collapse."""
    return load(spark, tables_dir, "upload_rows").select(*ROW_COLUMNS)


def scoring_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed scoring input of every uploaded row with a usable name."""
    return cleaning.prepare_scoring_input(upload_rows(spark, tables_dir))


def rule_scored(spark: SparkSession, tables_dir: str, with_dorm: bool = False,
                with_upload_time: bool = False) -> DataFrame:
    """Scoring input with rule risk, days left and rule category (and upload facts on request)."""
    df = scoring.with_rule_category(scoring.with_days_left(scoring.with_rule_risk(scoring_input(spark, tables_dir))))
    extra = (["dorm_code"] if with_dorm else []) + (["uploaded_at"] if with_upload_time else [])
    if extra:
        files = load(spark, tables_dir, "upload_files").select("upload_id", *extra)
        df = df.join(bounded_broadcast(cleaning.dedup_keyed_copies(files, ["upload_id"])), "upload_id", "left")
    return df


def normalize_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed names, descriptions and overrides with null-like tokens as NULL."""
    rows = load(spark, tables_dir, "upload_rows").select(*UPLOAD_KEY, "item_name", "description", "category_override")
    return cleaning.normalize_nulls(rows, ["item_name", "description", "category_override"])


def coerce_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight feature columns cast to int, double and 0/1 with defaults."""
    return cleaning.coerce_columns(load(spark, tables_dir, "upload_rows").select(*UPLOAD_KEY, *L.FEATURES))


def canonicalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical, missing and extra headers of each uploaded file."""
    return cleaning.canonicalize_columns(load(spark, tables_dir, "upload_files").select("upload_id", "header_line"))


def prepare_scoring_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed scoring input: blank names skipped, defaults applied."""
    return scoring_input(spark, tables_dir)


def validate_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of each scoring-input row; rejected rows are written apart."""
    checked = cleaning.validate_inventory(scoring_input(spark, tables_dir))
    out = output_dir(spark, "validate_inventory")
    checked.write.parquet(f"{out}/checked")
    written = spark.read.parquet(f"{out}/checked")
    written.filter(~F.col("valid")).write.parquet(f"{out}/rejected")
    return written.select(*UPLOAD_KEY, "violations", "valid")


def cap_rows(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """Each uploaded list's first ``n`` rows."""
    rows = load(spark, tables_dir, "upload_rows").select(*UPLOAD_KEY, "item_name")
    return cleaning.cap_rows(rows, n)


def rule_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk state of every scored item from thresholds alone."""
    return scoring.with_rule_risk(scoring_input(spark, tables_dir)).select(*UPLOAD_KEY, "rule_risk")


def estimate_days_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated days until each item runs out."""
    return scoring.with_days_left(scoring_input(spark, tables_dir)).select(*UPLOAD_KEY, "estimated_remaining_days")


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = load(spark, tables_dir, "model_scores")
    return scoring.join_stored_scores(scoring_input(spark, tables_dir), scores)


def hybrid_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of each scored item: keyword override, fallback or stored model answer."""
    return scoring.hybrid_category(_joined(spark, tables_dir)).select(*UPLOAD_KEY, "category", "category_source")


def hybrid_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of each scored item: the stored forest answer gated by rules."""
    return scoring.hybrid_risk(_joined(spark, tables_dir)).select(*UPLOAD_KEY, "risk", "decision_source")


def rebalance_category_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category probabilities after moving mass to a rule-chosen category."""
    df = scoring.rebalance_category_probs(scoring.hybrid_category(_joined(spark, tables_dir)))
    return df.select(*UPLOAD_KEY, F.col("category_probs_final").alias("probs"))


def calibrate_risk_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk probabilities after calibrating a rule-chosen risk."""
    df = scoring.calibrate_risk_probs(scoring.hybrid_risk(_joined(spark, tables_dir)))
    return df.select(*UPLOAD_KEY, F.col("risk_probs_final").alias("probs"))


def flag_for_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidences and review flags of each scored item."""
    df = scoring.hybrid_risk(scoring.rebalance_category_probs(scoring.hybrid_category(_joined(spark, tables_dir))))
    df = scoring.flag_for_review(scoring.calibrate_risk_probs(df))
    return df.select(*UPLOAD_KEY, "category_confidence", "risk_confidence",
                     "needs_category_review", "needs_risk_review")


def advise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice sentence from hybrid risk, hybrid category and days left."""
    df = scoring.with_days_left(scoring.hybrid_risk(scoring.hybrid_category(_joined(spark, tables_dir))))
    from larder.functions.decisions import advice
    return df.select(*UPLOAD_KEY, advice(F.col("risk"), F.col("category"), F.col("estimated_remaining_days")).alias("advice"))


def explain_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One to three reason sentences for each scored item's hybrid risk."""
    from larder.functions.decisions import risk_reasons
    df = scoring.with_days_left(scoring.hybrid_risk(_joined(spark, tables_dir)))
    return df.select(
        *UPLOAD_KEY, "risk",
        risk_reasons(F.col("risk"), F.col("remaining_pct"), F.col("weekly_use_count"), F.col("has_shelf_life"),
                     F.col("days_to_expire"), F.col("is_damaged"), F.col("estimated_remaining_days")).alias("reasons"),
    )


def score_uploads_rule_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every item without models and writes the scored table."""
    scored = scoring.score_rule_only(scoring_input(spark, tables_dir)).select(SCORE_COLUMNS)
    out = output_dir(spark, "score_uploads_rule_only")
    scored.write.parquet(out)
    return spark.read.parquet(out)


def score_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every item with stored model outputs where present, rules elsewhere."""
    return scoring.score_with_stored_models(scoring_input(spark, tables_dir), load(spark, tables_dir, "model_scores"))


def inventory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11-column downloadable report, most urgent risk first."""
    return scoring.inventory_report(score_uploads(spark, tables_dir))


def summarize_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: scored, priority, watch, exception and skipped rows."""
    rows = upload_rows(spark, tables_dir)
    scored = scoring.with_rule_risk(cleaning.prepare_scoring_input(rows))
    return scoring.summarize_inventory(rows, scored)


def rank_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored category probabilities as ranked rows, highest first."""
    return scoring.rank_probabilities(load(spark, tables_dir, "model_scores"))


def restock_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item needing action, most urgent first, with its position."""
    columns = [*UPLOAD_KEY, "dorm_code", "item_name", "rule_risk", "estimated_remaining_days"]
    return scoring.restock_list(rule_scored(spark, tables_dir, with_dorm=True).select(*columns)).select("position", *columns)


def dorm_priority_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten dormitories with the most items needing action."""
    return scoring.dorm_priority_top(rule_scored(spark, tables_dir, with_dorm=True))


def inventory_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item counts by dorm, rule category and rule risk with subtotals."""
    return scoring.inventory_rollup(rule_scored(spark, tables_dir, with_dorm=True))


def risk_trend_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly trend of items needing action (expiry/damage risk or restock) per rule category."""
    return scoring.risk_trend_by_week(rule_scored(spark, tables_dir, with_upload_time=True))


def approx_days_left_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days left per rule risk."""
    return scoring.days_left_quantiles(rule_scored(spark, tables_dir))


def model_vs_rule_risk_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model version: agreement of the stored forest with rules and hybrid."""
    return scoring.model_vs_rule_agreement(_joined(spark, tables_dir))


def ingest_inventory_uploads(spark: SparkSession, tables_dir: str, cap: int = 500) -> DataFrame:
    """Typed inventory of each list's first ``cap`` rows; invalid rows quarantined.

    Writes the typed table and a quarantine table of rows that break a
    constraint, and returns the typed table as written.
    """
    rows = upload_rows(spark, tables_dir).filter(F.col("row_no") <= cap)
    files = cleaning.dedup_keyed_copies(load(spark, tables_dir, "upload_files").select("upload_id", "dorm_code"),
                                        ["upload_id"])
    typed = cleaning.coerce_columns(
        rows.filter(~is_blank(F.col("item_name"))).select(
            *UPLOAD_KEY, trim_ws("item_name").alias("item_name"), *L.FEATURES)
    )
    valid = (
        (F.col("used_days") >= 0) & F.col("remaining_pct").between(0, 100)
        & (F.col("weekly_use_count") >= 0) & (F.col("user_count") >= 1)
    )
    out_df = typed.join(bounded_broadcast(files), "upload_id", "left").select(
        *UPLOAD_KEY, "dorm_code", "item_name", *L.FEATURES, valid.alias("valid")
    )
    out = output_dir(spark, "ingest_inventory_uploads")
    out_df.write.parquet(f"{out}/inventory")
    written = spark.read.parquet(f"{out}/inventory")
    written.filter(~F.col("valid")).write.parquet(f"{out}/quarantine")
    return written


# SQL (DuckDB, tables registered as views under their names) that
# states what the jobs above return; the tests compare each job with it.

_TYPED = "WITH " + P.SCORING_INPUT.strip()

PREPARE_SCORING_INPUT_SQL = _TYPED + """
SELECT upload_id, row_no, item_name, description, used_days, remaining_pct, weekly_use_count, user_count,
       is_shared, has_shelf_life, days_to_expire, is_damaged, category_override FROM typed"""

COERCE_COLUMNS_SQL = f"""
SELECT DISTINCT upload_id, row_no,
  {P.typed_features()}
FROM upload_rows"""

NORMALIZE_NULLS_SQL = f"""
SELECT DISTINCT upload_id, row_no, {P.null_token('item_name')} AS item_name,
  {P.null_token('description')} AS description, {P.null_token('category_override')} AS category_override
FROM upload_rows"""

RULE_RISK_SQL = _TYPED + f"""
SELECT upload_id, row_no, {P.rule_risk()} AS rule_risk FROM typed"""

ESTIMATE_DAYS_LEFT_SQL = _TYPED + f"""
SELECT upload_id, row_no, {P.days_left()} AS estimated_remaining_days FROM typed"""

CAP_ROWS_SQL = """
SELECT upload_id, row_no, item_name FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY row_no) AS rn
  FROM (SELECT DISTINCT upload_id, row_no, item_name FROM upload_rows))
WHERE rn <= 500"""

VALIDATE_INVENTORY_SQL = _TYPED + """
SELECT upload_id, row_no, v AS violations, len(v) = 0 AS valid FROM (
  SELECT upload_id, row_no, list_filter([
    CASE WHEN NOT used_days >= 0 THEN 'used_days' END,
    CASE WHEN NOT remaining_pct BETWEEN 0 AND 100 THEN 'remaining_pct' END,
    CASE WHEN NOT weekly_use_count >= 0 THEN 'weekly_use_count' END,
    CASE WHEN NOT user_count >= 1 THEN 'user_count' END,
    CASE WHEN is_shared NOT IN (0, 1) THEN 'is_shared' END,
    CASE WHEN has_shelf_life NOT IN (0, 1) THEN 'has_shelf_life' END,
    CASE WHEN is_damaged NOT IN (0, 1) THEN 'is_damaged' END], lambda x: x IS NOT NULL) AS v
  FROM typed)"""

SCORE_UPLOADS_RULE_ONLY_SQL = _TYPED + f""",
cat AS (SELECT *, {P.fallback_category(P.item_text('item_name', 'description'))} AS predicted_category,
               {P.rule_risk()} AS predicted_risk, {P.days_left()} AS estimated_remaining_days FROM typed),
scored AS (SELECT *, coalesce(category_override, predicted_category) AS risk_category FROM cat)
SELECT upload_id, row_no, predicted_category, risk_category, predicted_risk,
  '{L.SOURCE_DEGRADED}' AS risk_decision_source, estimated_remaining_days,
  CASE WHEN predicted_risk = '{L.RESTOCK}' THEN '建议尽快补充该物品，预计剩余可用约 ' || estimated_remaining_days || ' 天。'
       WHEN predicted_risk = '{L.WATCH}' THEN '建议近期关注库存或状态，预计剩余可用约 ' || estimated_remaining_days || ' 天。'
       WHEN predicted_risk = '{L.DANGER}' AND risk_category = '{L.ELEC}' THEN '{L.ADVICE_DANGER_ELEC}'
       WHEN predicted_risk = '{L.DANGER}' THEN '{L.ADVICE_DANGER}'
       ELSE '当前状态正常，预计剩余可用约 ' || estimated_remaining_days || ' 天，可暂不补货。' END AS advice,
  0.0 AS category_confidence, 0.0 AS risk_confidence, true AS needs_category_review, true AS needs_risk_review
FROM scored"""

_JOINED = _TYPED + f""",
scores AS (SELECT DISTINCT upload_id, row_no, model_version, model_category, category_probs, forest_risk, risk_probs
           FROM model_scores),
joined AS (SELECT t.*, s.model_version, s.model_category, s.category_probs, s.forest_risk, s.risk_probs
           FROM typed t JOIN scores s USING (upload_id, row_no)),
hybrid AS (
  SELECT *,
    CASE WHEN has_shelf_life = 1 AND days_to_expire <= 30 THEN '{L.DANGER}'
         WHEN {P.rule_risk()} = '{L.RESTOCK}' THEN '{L.RESTOCK}'
         WHEN forest_risk = '{L.DANGER}' AND has_shelf_life = 1 AND days_to_expire <= 90 THEN '{L.DANGER}'
         WHEN forest_risk = '{L.DANGER}' THEN '{L.WATCH}'
         ELSE coalesce(forest_risk, '{L.OK}') END AS risk,
    CASE WHEN has_shelf_life = 1 AND days_to_expire <= 30 THEN '{L.SOURCE_HARD}'
         WHEN {P.rule_risk()} = '{L.RESTOCK}' THEN '{L.SOURCE_STOCK}'
         WHEN forest_risk = '{L.DANGER}' AND has_shelf_life = 1 AND days_to_expire <= 90 THEN '{L.SOURCE_MODEL}'
         WHEN forest_risk = '{L.DANGER}' AND is_damaged = 1 THEN '{L.SOURCE_DAMAGE_CAL}'
         WHEN forest_risk = '{L.DANGER}' THEN '{L.SOURCE_SAFETY_CAL}'
         ELSE '{L.SOURCE_MODEL}' END AS decision_source
  FROM joined)"""

HYBRID_RISK_SQL = _JOINED + """
SELECT upload_id, row_no, risk, decision_source FROM hybrid"""

MODEL_VS_RULE_RISK_AGREEMENT_SQL = _JOINED + f"""
SELECT model_version, count(*) AS rows,
  count(*) FILTER (WHERE forest_risk = {P.rule_risk()}) AS rule_agree,
  count(*) FILTER (WHERE decision_source <> '{L.SOURCE_MODEL}') AS hybrid_overrides
FROM hybrid WHERE forest_risk IS NOT NULL GROUP BY model_version"""

_TEXT = P.item_text("item_name", "description")

_HYBRID_CATEGORY = _JOINED + f""",
c AS (SELECT *, round(coalesce(list_max(category_probs), 0.0), 4) AS top,
             {P.keyword_category(_TEXT)} AS k, {P.fallback_category(_TEXT)} AS b FROM joined),
hc AS (SELECT *,
  CASE WHEN k IS NOT NULL THEN k
       WHEN top < 0.30 OR (top < 0.40 AND b <> '{L.OTHER}') OR model_category IS NULL THEN b
       ELSE model_category END AS category,
  CASE WHEN k IS NOT NULL THEN 'keyword'
       WHEN top < 0.30 OR (top < 0.40 AND b <> '{L.OTHER}') OR model_category IS NULL THEN 'fallback'
       ELSE 'model' END AS category_source
  FROM c)"""

HYBRID_CATEGORY_SQL = _HYBRID_CATEGORY + """
SELECT upload_id, row_no, category, category_source FROM hc"""

# Scored rows with the rebalanced category vector (cp) and the calibrated risk vector (rp).
_PROBS = _HYBRID_CATEGORY + f""",
decided AS (SELECT hc.*, h.risk, h.decision_source FROM hc JOIN hybrid h USING (upload_id, row_no)),
ci AS (SELECT *, category_probs[list_position([{P.in_list(L.CATEGORIES)}], category)] AS pc,
              list_reduce(list_prepend(0.0, list_transform(range(1, len(category_probs) + 1), lambda i: CASE
                WHEN i = list_position([{P.in_list(L.CATEGORIES)}], category) THEN 0.0 ELSE category_probs[i] END)),
                lambda a, b: a + b) AS co,
              list_position([{P.in_list(L.CATEGORIES)}], category) AS ic,
              risk_probs[list_position([{P.in_list(L.RISKS)}], risk)] AS pr,
              list_reduce(list_prepend(0.0, list_transform(range(1, len(risk_probs) + 1), lambda i: CASE
                WHEN i = list_position([{P.in_list(L.RISKS)}], risk) THEN 0.0 ELSE risk_probs[i] END)),
                lambda a, b: a + b) AS ro,
              list_position([{P.in_list(L.RISKS)}], risk) AS ir,
              CAST(CASE decision_source WHEN '{L.SOURCE_HARD}' THEN 0.98 WHEN '{L.SOURCE_STOCK}' THEN 0.90
                   WHEN '{L.SOURCE_DAMAGE_CAL}' THEN 0.75 ELSE 0.70 END AS DOUBLE) AS conf
       FROM decided),
cn AS (SELECT *, CASE category_source WHEN 'keyword' THEN greatest(pc, 0.90)
                                     ELSE greatest(pc, list_max(category_probs) + 0.01) END AS pn FROM ci),
pv AS (SELECT *,
  CASE WHEN category_source NOT IN ('keyword', 'fallback') OR len(category_probs) = 0 THEN category_probs
       ELSE list_transform(range(1, len(category_probs) + 1), lambda i: CASE WHEN i = ic THEN pn WHEN co = 0 THEN 0.0
                                                                        ELSE category_probs[i] * ((1 - pn) / co) END)
  END AS cp,
  CASE WHEN decision_source = '{L.SOURCE_MODEL}' OR len(risk_probs) = 0 THEN risk_probs
       ELSE list_transform(range(1, len(risk_probs) + 1), lambda i: CASE WHEN i = ir THEN conf WHEN ro = 0 THEN (1 - conf) / 3
                                                                    ELSE CAST(round_even(CAST(risk_probs[i] * ((1 - conf) / ro) AS DECIMAL(38, 18)), 4) AS DOUBLE) END)
  END AS rp
  FROM cn)"""

REBALANCE_CATEGORY_PROBS_SQL = _PROBS + """
SELECT upload_id, row_no, cp AS probs FROM pv"""

CALIBRATE_RISK_PROBS_SQL = _PROBS + """
SELECT upload_id, row_no, rp AS probs FROM pv"""

FLAG_FOR_REVIEW_SQL = _PROBS + """
SELECT upload_id, row_no, coalesce(list_max(cp), 0.0) AS category_confidence,
  coalesce(list_max(rp), 0.0) AS risk_confidence,
  coalesce(list_max(cp), 0.0) < 0.45 AS needs_category_review, coalesce(list_max(rp), 0.0) < 0.50 AS needs_risk_review
FROM pv"""

ADVISE_SQL = _PROBS + f""",
n AS (SELECT *, {P.days_left()} AS d FROM pv)
SELECT upload_id, row_no,
  CASE WHEN risk = '{L.RESTOCK}' THEN '建议尽快补充该物品，预计剩余可用约 ' || d || ' 天。'
       WHEN risk = '{L.WATCH}' THEN '建议近期关注库存或状态，预计剩余可用约 ' || d || ' 天。'
       WHEN risk = '{L.DANGER}' AND category = '{L.ELEC}' THEN '{L.ADVICE_DANGER_ELEC}'
       WHEN risk = '{L.DANGER}' THEN '{L.ADVICE_DANGER}'
       ELSE '当前状态正常，预计剩余可用约 ' || d || ' 天，可暂不补货。' END AS advice
FROM n"""

RANK_PROBABILITIES_SQL = f"""
WITH s AS (SELECT DISTINCT upload_id, row_no, category_probs FROM model_scores WHERE len(category_probs) > 0),
e AS (SELECT upload_id, row_no, unnest(category_probs) AS probability,
             unnest(range(1, len(category_probs) + 1)) AS pos FROM s)
SELECT upload_id, row_no, ([{P.in_list(L.CATEGORIES)}])[pos] AS label, probability,
  CAST(row_number() OVER (PARTITION BY upload_id, row_no ORDER BY probability DESC, pos) AS INTEGER) AS rank
FROM e"""

SUMMARIZE_INVENTORY_SQL = _TYPED + f"""
SELECT u.upload_id,
  count(*) FILTER (WHERE {P.null_token('u.item_name')} IS NOT NULL) AS scored,
  count(*) FILTER (WHERE {P.rule_risk('t.remaining_pct', 't.weekly_use_count', 't.days_to_expire',
                                      't.has_shelf_life', 't.is_damaged')} IN ('{L.DANGER}', '{L.RESTOCK}')
                   AND t.upload_id IS NOT NULL) AS priority,
  count(*) FILTER (WHERE {P.rule_risk('t.remaining_pct', 't.weekly_use_count', 't.days_to_expire',
                                      't.has_shelf_life', 't.is_damaged')} = '{L.WATCH}'
                   AND t.upload_id IS NOT NULL) AS watch,
  0 AS exceptions,
  count(*) FILTER (WHERE {P.null_token('u.item_name')} IS NULL) AS skipped
FROM upload_rows_unique u LEFT JOIN typed t USING (upload_id, row_no)
GROUP BY u.upload_id"""

_RULE_SCORED = _TYPED + f""",
files AS (SELECT DISTINCT upload_id, dorm_code FROM upload_files),
r AS (SELECT t.*, f.dorm_code, {P.rule_risk()} AS rule_risk, {P.days_left()} AS estimated_remaining_days,
             {P.fallback_category(_TEXT)} AS rule_category
      FROM typed t LEFT JOIN files f USING (upload_id))"""

RESTOCK_LIST_SQL = _RULE_SCORED + f"""
SELECT row_number() OVER (ORDER BY CASE rule_risk WHEN '{L.DANGER}' THEN 0 ELSE 1 END,
                                   estimated_remaining_days, upload_id, row_no) AS position,
  upload_id, row_no, dorm_code, item_name, rule_risk, estimated_remaining_days
FROM r WHERE rule_risk IN ('{L.DANGER}', '{L.RESTOCK}')"""

DORM_PRIORITY_TOP_SQL = _RULE_SCORED + f"""
SELECT CAST(row_number() OVER (ORDER BY priority_items DESC, dorm_code NULLS LAST) AS INTEGER) AS rank,
  dorm_code, items, priority_items FROM (
  SELECT dorm_code, count(*) AS items,
    count(*) FILTER (WHERE rule_risk IN ('{L.DANGER}', '{L.RESTOCK}')) AS priority_items
  FROM r GROUP BY dorm_code)
ORDER BY priority_items DESC, dorm_code NULLS LAST LIMIT 10"""

INVENTORY_ROLLUP_SQL = _RULE_SCORED + """
SELECT CASE grouping(dorm_code, rule_category, rule_risk) WHEN 0 THEN 'dcr' WHEN 3 THEN 'd' WHEN 5 THEN 'c'
            ELSE 'all' END AS level,
  dorm_code, rule_category AS category, rule_risk AS risk, count(*) AS items
FROM r GROUP BY GROUPING SETS ((dorm_code, rule_category, rule_risk), (dorm_code), (rule_category), ())"""

INGEST_INVENTORY_UPLOADS_SQL = f"""
WITH r AS (SELECT DISTINCT upload_id, row_no, item_name, {', '.join(L.FEATURES)} FROM upload_rows
           WHERE row_no <= 500 AND {P.null_token('item_name')} IS NOT NULL),
t AS (SELECT upload_id, row_no, {P.trim('item_name')} AS item_name, {P.typed_features()} FROM r)
SELECT t.upload_id, t.row_no, f.dorm_code, t.item_name, {', '.join('t.' + c for c in L.FEATURES)},
  used_days >= 0 AND remaining_pct BETWEEN 0 AND 100 AND weekly_use_count >= 0 AND user_count >= 1 AS valid
FROM t LEFT JOIN (SELECT DISTINCT upload_id, dorm_code FROM upload_files) f USING (upload_id)"""

_KNOWN_HEADERS = f"[{P.in_list([h for h, _ in L.UPLOAD_HEADERS])}]"
_RENAMES = " ".join(f"WHEN h = {P.quote(legacy)} AND NOT list_contains(raw, {P.quote(target)}) THEN {P.quote(target)}"
                    for legacy, target in L.LEGACY_HEADERS)

CANONICALIZE_COLUMNS_SQL = f"""
WITH h AS (SELECT upload_id, list_transform(string_split(header_line, ','), lambda x: {P.trim('x')}) AS raw
           FROM upload_files),
r AS (SELECT upload_id, list_transform(raw, lambda h: CASE {_RENAMES} ELSE h END) AS renamed FROM h),
c AS (SELECT upload_id, renamed,
        list_transform(list_filter(range(1, len(renamed) + 1), lambda i: list_contains({_KNOWN_HEADERS}, renamed[i])
                                   AND list_position(renamed, renamed[i]) = i), lambda i: renamed[i]) AS columns
      FROM r)
SELECT upload_id, columns,
  list_filter([{P.in_list(L.REQUIRED_HEADERS)}], lambda x: NOT list_contains(columns, x)) AS missing,
  list_filter(renamed, lambda x: NOT list_contains({_KNOWN_HEADERS}, x)) AS extra
FROM c"""

RISK_TREND_BY_WEEK_SQL = _TYPED + f""",
f AS (SELECT DISTINCT upload_id, uploaded_at FROM upload_files),
w AS (SELECT CAST(date_trunc('week', f.uploaded_at) AS DATE) AS week,
             {P.fallback_category(_TEXT)} AS category, {P.rule_risk()} AS rule_risk
      FROM typed t JOIN f USING (upload_id) WHERE f.uploaded_at IS NOT NULL)
SELECT week, category, count(*) AS items,
  count(*) FILTER (WHERE rule_risk IN ('{L.DANGER}', '{L.RESTOCK}')) AS action_items,
  (count(*) FILTER (WHERE rule_risk IN ('{L.DANGER}', '{L.RESTOCK}'))) / count(*) AS action_share
FROM w GROUP BY week, category"""
