"""Jobs that score stored evaluation runs (``eval_predictions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.functions import lexicon as L
from larder.operators import evaluation
from larder.plans import sql_parts as P
from larder.sources.tables import load

PRED_COLUMNS = ["run_id", "arm", "row_uid", "actual_label", "predicted_label"]


def _preds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "eval_predictions").select(*PRED_COLUMNS)


def accuracy_macro_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and whole-domain macro F1 per evaluation arm and run."""
    return evaluation.accuracy_macro_f1(_preds(spark, tables_dir))


def class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label precision, recall, F1 and support with averages, per arm and run."""
    return evaluation.class_report(_preds(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense actual-by-predicted counts per arm and run."""
    return evaluation.confusion_matrix(_preds(spark, tables_dir))


def compare_strategies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strategies side by side with the best arm per task."""
    return evaluation.compare_strategies(evaluation.accuracy_macro_f1(_preds(spark, tables_dir)))


def prediction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evaluated item: true labels and each audited arm's prediction."""
    items = load(spark, tables_dir, "survey_rows").select("row_uid", "item_name")
    return evaluation.prediction_audit(_preds(spark, tables_dir), items)


# SQL (DuckDB) stating what the jobs above return.

_CAT_ARM = "(starts_with(arm, 'baseline_') OR starts_with(arm, 'enhanced_'))"
_DOMAIN = (f"CASE WHEN {_CAT_ARM} THEN [{P.in_list(L.CATEGORIES)}] ELSE [{P.in_list(L.RISKS)}] END")

_PER_LABEL = f"""
WITH arms AS (SELECT DISTINCT run_id, arm FROM eval_predictions),
grid AS (SELECT run_id, arm, unnest({_DOMAIN}) AS label FROM arms),
stats AS (
  SELECT g.run_id, g.arm, g.label,
    (SELECT count(*) FROM eval_predictions e WHERE e.run_id = g.run_id AND e.arm = g.arm
       AND e.actual_label = g.label AND e.predicted_label = g.label) AS tp,
    (SELECT count(*) FROM eval_predictions e WHERE e.run_id = g.run_id AND e.arm = g.arm
       AND e.predicted_label = g.label) AS n_pred,
    (SELECT count(*) FROM eval_predictions e WHERE e.run_id = g.run_id AND e.arm = g.arm
       AND e.actual_label = g.label) AS n_act
  FROM grid g),
pr AS (SELECT *, CASE WHEN n_pred = 0 THEN 0.0 ELSE tp / n_pred END AS precision,
                 CASE WHEN n_act = 0 THEN 0.0 ELSE tp / n_act END AS recall FROM stats),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END
               AS f1 FROM pr)"""

_METRICS = """,
metrics AS (
  SELECT t.run_id, t.arm, t.rows, t.correct / t.rows AS accuracy, m.macro_f1 FROM
    (SELECT run_id, arm, count(*) AS rows, count(*) FILTER (WHERE predicted_label = actual_label) AS correct
     FROM eval_predictions GROUP BY run_id, arm) t
    JOIN (SELECT run_id, arm, avg(f1) AS macro_f1 FROM f GROUP BY run_id, arm) m USING (run_id, arm))"""

ACCURACY_MACRO_F1_SQL = _PER_LABEL + _METRICS + """
SELECT run_id, arm, rows, accuracy, macro_f1 FROM metrics"""

CLASS_REPORT_SQL = _PER_LABEL + """
SELECT run_id, arm, label, precision, recall, f1, n_act AS support FROM f
UNION ALL
SELECT run_id, arm, 'macro avg', avg(precision), avg(recall), avg(f1), sum(n_act) FROM f GROUP BY run_id, arm
UNION ALL
SELECT run_id, arm, 'weighted avg',
  CASE WHEN sum(n_act) = 0 THEN 0.0 ELSE sum(precision * n_act) / sum(n_act) END,
  CASE WHEN sum(n_act) = 0 THEN 0.0 ELSE sum(recall * n_act) / sum(n_act) END,
  CASE WHEN sum(n_act) = 0 THEN 0.0 ELSE sum(f1 * n_act) / sum(n_act) END, sum(n_act)
FROM f GROUP BY run_id, arm"""

CONFUSION_MATRIX_SQL = f"""
WITH arms AS (SELECT DISTINCT run_id, arm FROM eval_predictions),
grid AS (SELECT run_id, arm, unnest({_DOMAIN}) AS actual FROM arms),
grid2 AS (SELECT run_id, arm, actual, unnest({_DOMAIN}) AS predicted FROM grid)
SELECT g.run_id, g.arm, g.actual, g.predicted,
  (SELECT count(*) FROM eval_predictions e WHERE e.run_id = g.run_id AND e.arm = g.arm
     AND e.actual_label = g.actual AND e.predicted_label = g.predicted) AS count
FROM grid2 g"""

COMPARE_STRATEGIES_SQL = _PER_LABEL + _METRICS + f""",
arm_list AS (SELECT * FROM (VALUES {', '.join(f"('{a}', {i})" for i, a in enumerate(L.ARMS))}) v(arm, arm_order)),
runs AS (SELECT DISTINCT run_id FROM eval_predictions),
full_grid AS (
  SELECT r.run_id, a.arm, a.arm_order, CASE WHEN {_CAT_ARM.replace('arm', 'a.arm')} THEN 'category' ELSE 'risk' END AS task,
    coalesce(m.rows, 0) AS rows, coalesce(m.accuracy, 0.0) AS accuracy, coalesce(m.macro_f1, 0.0) AS macro_f1
  FROM runs r CROSS JOIN arm_list a LEFT JOIN metrics m ON m.run_id = r.run_id AND m.arm = a.arm)
SELECT run_id, arm, task, rows, accuracy, macro_f1,
  row_number() OVER (PARTITION BY run_id, task ORDER BY macro_f1 DESC, arm_order) = 1 AS best
FROM full_grid"""

PREDICTION_AUDIT_SQL = f"""
SELECT p.run_id, p.row_uid, {P.trim('s.item_name')} AS item_name, p.true_category, p.enhanced_category_holdout,
  p.true_risk, p.forest_true_category, p.hybrid_risk, p.rule_risk
FROM (SELECT run_id, row_uid,
        min(actual_label) FILTER (WHERE {_CAT_ARM}) AS true_category,
        min(actual_label) FILTER (WHERE NOT {_CAT_ARM}) AS true_risk,
        min(predicted_label) FILTER (WHERE arm = 'enhanced_category_holdout') AS enhanced_category_holdout,
        min(predicted_label) FILTER (WHERE arm = 'forest_true_category') AS forest_true_category,
        min(predicted_label) FILTER (WHERE arm = 'hybrid_risk') AS hybrid_risk,
        min(predicted_label) FILTER (WHERE arm = 'rule_risk') AS rule_risk
      FROM eval_predictions GROUP BY run_id, row_uid) p
LEFT JOIN survey_rows s USING (row_uid)"""
