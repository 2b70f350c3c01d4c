"""Jobs over the review log (``feedback_log``)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.operators import cleaning, feedback
from larder.plans import sql_parts as P
from larder.sources.tables import load, output_dir


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "feedback_log")


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy and current log rows in the one current layout (plus event_seq)."""
    return cleaning.conform_feedback(_log(spark, tables_dir))


def feedback_acceptance_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and risk acceptance rates per week and predicted category."""
    return feedback.acceptance_by_week(_log(spark, tables_dir))


def correction_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (predicted, corrected) pairs among rejected category predictions."""
    return feedback.correction_flows(_log(spark, tables_dir))


def collect_feedback_candidates(spark: SparkSession, tables_dir: str,
                                run_ts: dt.datetime = feedback.DEFAULT_RUN_TS) -> DataFrame:
    """Rejected predictions as labelled candidates; writes the candidate table."""
    candidates = feedback.feedback_candidates(_log(spark, tables_dir), run_ts)
    out = output_dir(spark, "collect_feedback_candidates")
    candidates.write.parquet(out)
    return spark.read.parquet(out).drop("event_seq")


def export_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of the log as CSV and as Markdown table lines, with a row count.

    Writes ``csv/`` (with header), ``markdown/`` (header, separator, one
    line per row, in event order across the part files) and ``count.json``.
    """
    conformed = cleaning.conform_feedback(_log(spark, tables_dir))
    out = output_dir(spark, "export_feedback")
    obs = Observation("export_feedback")
    snapshot = conformed.observe(obs, F.count(F.lit(1)).alias("rows"))
    snapshot.select(*L.FEEDBACK_COLUMNS).write.option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{out}/csv")
    rows = obs.get["rows"]
    lines = feedback.markdown_lines(conformed)
    header = spark.createDataFrame(
        [(i, None, text) for i, text in enumerate(feedback.markdown_header())],
        "_part int, event_seq bigint, md_line string")
    body = lines.select(F.lit(len(feedback.markdown_header())).alias("_part"), "event_seq", "md_line")
    header.unionByName(body).orderBy("_part", "event_seq").select("md_line").write.text(f"{out}/markdown")
    spark.createDataFrame([(json.dumps({"rows": rows}),)], "value string").coalesce(1).write.text(f"{out}/count")
    return lines


# SQL (DuckDB) stating what the jobs above return.

_UNIQUE = "WITH ev AS (SELECT DISTINCT ON (event_seq) * FROM feedback_log ORDER BY event_seq)"

CONFORM_SCHEMA_SQL = f"""
SELECT event_seq, {', '.join(L.FEEDBACK_COLUMNS)} FROM feedback_log"""

CORRECTION_FLOWS_SQL = _UNIQUE + f"""
SELECT predicted_category, {P.trim('corrected_category')} AS corrected_category, count(*) AS corrections
FROM ev WHERE {P.trim('category_accepted')} = '{L.REJECTED}'
  AND {P.trim('corrected_category')} IN ({P.in_list(L.CATEGORIES)})
  AND {P.trim('corrected_category')} <> predicted_category
GROUP BY 1, 2"""

FEEDBACK_ACCEPTANCE_BY_WEEK_SQL = _UNIQUE + f""",
v AS (SELECT timestamp, predicted_category, NULLIF({P.trim('category_accepted')}, '') AS cat,
             NULLIF({P.trim('risk_accepted')}, '') AS risk FROM ev)
SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week, predicted_category, count(*) AS reviewed,
  CASE WHEN count(cat) = 0 THEN NULL ELSE (count(*) FILTER (WHERE cat = '{L.ACCEPTED}')) / count(cat) END
    AS category_accept_rate,
  CASE WHEN count(risk) = 0 THEN NULL ELSE (count(*) FILTER (WHERE risk = '{L.ACCEPTED}')) / count(risk) END
    AS risk_accept_rate
FROM v WHERE timestamp IS NOT NULL AND (cat IS NOT NULL OR risk IS NOT NULL)
GROUP BY 1, 2"""

_RUN_STAMP = feedback.DEFAULT_RUN_TS.strftime("%Y%m%d_%H%M%S")
_RAW_CATEGORY = (f"(CASE WHEN coalesce({P.trim('corrected_category')}, '') <> '' THEN corrected_category "
                 f"ELSE predicted_category END)")


def _risk_or_null(col: str) -> str:
    return f"CASE WHEN {P.trim(col)} IN ({P.in_list(L.RISKS)}) THEN {P.trim(col)} END"


COLLECT_FEEDBACK_CANDIDATES_SQL = _UNIQUE + f""",
ranked AS (SELECT *, row_number() OVER (ORDER BY event_seq) AS position FROM ev)
SELECT printf('feedback_{_RUN_STAMP}_%03d', position) AS sample_id, {P.trim('item_name')} AS item_name,
  {P.normalize_category(_RAW_CATEGORY, P.item_text('item_name', 'description'))} AS category,
  coalesce({_risk_or_null('corrected_risk')}, {_risk_or_null('predicted_risk')}, '{L.OK}') AS risk_label,
  predicted_category AS original_category, predicted_risk AS original_user_judgment,
  '{L.SOURCE_FEEDBACK}' AS source, '{L.LABEL_FEEDBACK}' AS label_source
FROM ranked
WHERE coalesce({P.trim('item_name')}, '') <> ''
  AND ({P.trim('category_accepted')} = '{L.REJECTED}' OR {P.trim('risk_accepted')} = '{L.REJECTED}')"""


def _md_cell(value: str) -> str:
    return f"regexp_replace(replace(coalesce({value}, ''), '|', '\\|'), '\\r\\n|\\n|\\r', '<br>', 'g')"


EXPORT_FEEDBACK_SQL = f"""
SELECT event_seq, '| ' || concat_ws(' | ', {', '.join(
    _md_cell("strftime(timestamp, '%Y-%m-%d %H:%M:%S')" if c == 'timestamp' else c) for c in L.FEEDBACK_COLUMNS)})
  || ' |' AS md_line
FROM feedback_log"""
