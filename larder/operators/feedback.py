"""Review-log operators: retries, acceptance trends, corrections, candidates, export.

The review log is append-only; a writer that retries repeats a whole row
with the same ``event_seq``. Every operator here first collapses those
copies with one hash aggregation on ``event_seq`` unless it is meant to
keep them (the export and the conformed layout keep every row).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.functions.categories import item_text, normalize_category, risk_or_null
from larder.functions.text import null_if_token, trim_ws
from larder.operators.cleaning import conform_feedback
from larder.operators.ranking import global_positions

DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, 0, 0, 0)


def unique_events(log: DataFrame) -> DataFrame:
    """One row per ``event_seq`` (rows sharing it are copies)."""
    return log.dropDuplicates(["event_seq"])


def _verdict(c: str) -> Column:
    """Trimmed verdict, NULL when blank."""
    return null_if_token(F.col(c), [""])


def acceptance_by_week(log: DataFrame) -> DataFrame:
    """Share of accepted category and risk predictions per week and predicted category."""
    ev = unique_events(log).select(
        "timestamp", "predicted_category",
        _verdict("category_accepted").alias("cat"), _verdict("risk_accepted").alias("risk"),
    ).filter(F.col("timestamp").isNotNull() & (F.col("cat").isNotNull() | F.col("risk").isNotNull()))
    return ev.groupBy(F.to_date(F.date_trunc("week", "timestamp")).alias("week"), "predicted_category").agg(
        F.count(F.lit(1)).alias("reviewed"),
        F.try_divide(F.count_if(F.col("cat") == L.ACCEPTED), F.count("cat")).cast("double").alias("category_accept_rate"),
        F.try_divide(F.count_if(F.col("risk") == L.ACCEPTED), F.count("risk")).cast("double").alias("risk_accept_rate"),
    )


def correction_flows(log: DataFrame) -> DataFrame:
    """(predicted, corrected) category pairs among rejected category predictions."""
    corrected = trim_ws("corrected_category")
    ev = unique_events(log).filter(
        (trim_ws("category_accepted") == L.REJECTED) & corrected.isin(L.CATEGORIES)
        & (corrected != F.col("predicted_category"))
    )
    return ev.groupBy("predicted_category", corrected.alias("corrected_category")).agg(
        F.count(F.lit(1)).alias("corrections"))


def feedback_candidates(log: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Labelled samples awaiting review from predictions a user rejected.

    Positions (for the sample id) are 1-based ranks by ``event_seq`` over
    all distinct events, before filtering; they come from a range-partitioned
    ranking, not a single-task window. Legacy rows have no verdicts and
    never qualify.
    """
    ev = conform_feedback(unique_events(log))
    ranked = global_positions(ev, [F.col("event_seq")])
    rejected = (trim_ws("category_accepted") == L.REJECTED) | (trim_ws("risk_accepted") == L.REJECTED)
    kept = ranked.filter(F.coalesce(trim_ws("item_name"), F.lit("")) != "").filter(F.coalesce(rejected, F.lit(False)))
    corrected = trim_ws("corrected_category")
    raw = F.when(F.coalesce(corrected, F.lit("")) != "", F.col("corrected_category")).otherwise(
        F.col("predicted_category"))
    stamp = run_ts.strftime("%Y%m%d_%H%M%S")
    return kept.select(
        F.concat(F.lit(f"feedback_{stamp}_"), F.format_string("%03d", F.col("position"))).alias("sample_id"),
        trim_ws("item_name").alias("item_name"),
        normalize_category(raw, item_text(F.col("item_name"), F.col("description"))).alias("category"),
        F.coalesce(risk_or_null(F.col("corrected_risk")), risk_or_null(F.col("predicted_risk")),
                   F.lit(L.OK)).alias("risk_label"),
        F.col("predicted_category").alias("original_category"),
        F.col("predicted_risk").alias("original_user_judgment"),
        F.lit(L.SOURCE_FEEDBACK).alias("source"),
        F.lit(L.LABEL_FEEDBACK).alias("label_source"),
        "event_seq",
    )


def markdown_cell(c: Column) -> Column:
    """A value as a Markdown table cell: pipes escaped, line breaks as <br>."""
    escaped = F.replace(F.coalesce(c, F.lit("")), F.lit("|"), F.lit("\\|"))
    return F.regexp_replace(escaped, "\r\n|\n|\r", "<br>")


def markdown_lines(conformed: DataFrame) -> DataFrame:
    """(event_seq, md_line): one Markdown table row per log row, repeats kept."""
    cells = []
    for name in L.FEEDBACK_COLUMNS:
        value = F.date_format(F.col(name), "yyyy-MM-dd HH:mm:ss") if name == "timestamp" else F.col(name)
        cells.append(markdown_cell(value.cast("string")))
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))
    return conformed.select("event_seq", line.alias("md_line"))


def markdown_header() -> list[str]:
    """Header and separator lines of the exported Markdown table."""
    return ["| " + " | ".join(L.FEEDBACK_COLUMNS) + " |", "|" + "---|" * len(L.FEEDBACK_COLUMNS)]


def feedback_rows(scored: DataFrame, reviews: DataFrame, now: Column | None = None) -> DataFrame:
    """Review-log rows from scored items joined to user reviews on ``item_id``.

    ``reviews`` holds ``item_id``, ``answer`` and optional corrections and
    timestamp. Corrections default to the predictions; a verdict is 认可 only
    when the answer is 准了, else 不认可; a missing timestamp becomes ``now``.
    """
    now = now if now is not None else F.localtimestamp()
    joined = scored.join(reviews, "item_id")
    verdict = F.when(trim_ws("answer") == L.ACCEPT_ANSWER, F.lit(L.ACCEPTED)).otherwise(F.lit(L.REJECTED))
    cols = {
        "timestamp": F.coalesce(F.col("review_timestamp").cast("timestamp_ntz"), now.cast("timestamp_ntz")),
        "item_name": F.col("item_name"),
        "description": F.col("description"),
        **{f: F.col(f).cast("string") for f in L.FEATURES},
        "predicted_category": F.col("predicted_category"),
        "corrected_category": F.coalesce(null_if_token(F.col("corrected_category"), [""]), F.col("predicted_category")),
        "predicted_risk": F.col("predicted_risk"),
        "corrected_risk": F.coalesce(null_if_token(F.col("corrected_risk"), [""]), F.col("predicted_risk")),
        "category_accepted": verdict,
        "risk_accepted": verdict,
    }
    return joined.select(*[cols[c].alias(c) for c in L.FEEDBACK_COLUMNS])


def append_log(rows: DataFrame, log_dir: str) -> None:
    """Append review rows to the log folder; a failed write raises, nothing is dropped."""
    rows.write.mode("append").parquet(log_dir)
