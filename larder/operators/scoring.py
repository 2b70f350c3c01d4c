"""Scoring operators: rule risk, hybrid decisions, explanations and reports.

Inputs are the typed scoring input (see ``cleaning.prepare_scoring_input``)
and, optionally, stored model outputs keyed by ``(upload_id, row_no)``.
Per-row work is one projection; reports aggregate with partial (map-side)
aggregation and never collect rows to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import decisions as D
from larder.functions import lexicon as L
from larder.functions.categories import fallback_category, item_text, keyword_category
from larder.functions.text import is_blank
from larder.operators.cleaning import UPLOAD_KEY
from larder.operators.ranking import global_positions

PRIORITY = [L.DANGER, L.RESTOCK]


def _rule(df: DataFrame) -> F.Column:
    return D.rule_risk(F.col("remaining_pct"), F.col("weekly_use_count"), F.col("days_to_expire"),
                       F.col("has_shelf_life"), F.col("is_damaged"))


def _days(df: DataFrame) -> F.Column:
    return D.days_left(F.col("used_days"), F.col("remaining_pct"), F.col("weekly_use_count"))


def with_rule_risk(scoring_input: DataFrame) -> DataFrame:
    """Adds ``rule_risk`` from thresholds alone."""
    return scoring_input.withColumn("rule_risk", _rule(scoring_input))


def with_days_left(scoring_input: DataFrame) -> DataFrame:
    """Adds ``estimated_remaining_days``."""
    return scoring_input.withColumn("estimated_remaining_days", _days(scoring_input))


def with_rule_category(scoring_input: DataFrame) -> DataFrame:
    """Adds ``rule_category``: keyword list B on name and description."""
    return scoring_input.withColumn(
        "rule_category", fallback_category(item_text(F.col("item_name"), F.col("description")))
    )


def score_rule_only(scoring_input: DataFrame) -> DataFrame:
    """Scores items without models: the product's degraded mode.

    Category from keyword list B, risk from thresholds with source
    规则降级模式, confidences 0, both review flags set, empty probability maps.
    """
    text = item_text(F.col("item_name"), F.col("description"))
    predicted = fallback_category(text)
    empty = F.create_map().cast("map<string,double>")
    out = scoring_input.select(
        "*",
        predicted.alias("predicted_category"),
    ).select(
        "*",
        F.coalesce("category_override", "predicted_category").alias("risk_category"),
        _rule(scoring_input).alias("predicted_risk"),
        F.lit(L.SOURCE_DEGRADED).alias("risk_decision_source"),
        _days(scoring_input).alias("estimated_remaining_days"),
    )
    return out.select(
        "*",
        D.advice(F.col("predicted_risk"), F.col("risk_category"), F.col("estimated_remaining_days")).alias("advice"),
        D.risk_reasons(F.col("predicted_risk"), F.col("remaining_pct"), F.col("weekly_use_count"),
                       F.col("has_shelf_life"), F.col("days_to_expire"), F.col("is_damaged"),
                       F.col("estimated_remaining_days")).alias("risk_reasons"),
        F.lit(0.0).alias("category_confidence"),
        F.lit(0.0).alias("risk_confidence"),
        F.lit(True).alias("needs_category_review"),
        F.lit(True).alias("needs_risk_review"),
        empty.alias("category_probabilities"),
        empty.alias("risk_probabilities"),
    )


def join_stored_scores(scoring_input: DataFrame, model_scores: DataFrame, how: str = "inner") -> DataFrame:
    """Scoring input joined to stored model outputs on ``(upload_id, row_no)``.

    Both sides hold at most one row per key.
    """
    scores = model_scores.select(*UPLOAD_KEY, "model_version", "model_category", "category_probs",
                                 "forest_risk", "risk_probs")
    return scoring_input.join(scores, UPLOAD_KEY, how)


def hybrid_category(joined: DataFrame) -> DataFrame:
    """Adds ``category`` and ``category_source`` (keyword, fallback or model).

    Serving mode: a keyword override wins; a weak model answer (top
    probability under 0.30, or under 0.40 when the fallback is specific)
    gives way to the keyword fallback.
    """
    staged = joined.withColumn("_text", item_text(F.col("item_name"), F.col("description")))
    text = F.col("_text")
    c = F.round(D.top_probability(F.col("category_probs")), 4)
    k = keyword_category(text)
    b = fallback_category(text)
    weak = (c < 0.30) | ((c < 0.40) & (b != L.OTHER))
    pick = (
        F.when(k.isNotNull(), F.struct(k.alias("c"), F.lit("keyword").alias("s")))
        .when(weak | F.col("model_category").isNull(), F.struct(b.alias("c"), F.lit("fallback").alias("s")))
        .otherwise(F.struct(F.col("model_category").alias("c"), F.lit("model").alias("s")))
    )
    return staged.withColumn("_pick", pick).withColumns(
        {"category": F.col("_pick.c"), "category_source": F.col("_pick.s")}
    ).drop("_pick", "_text")


def hybrid_risk(joined: DataFrame) -> DataFrame:
    """Adds ``risk`` and ``decision_source``: the stored forest answer gated by rules."""
    h = D.hybrid_risk(F.col("forest_risk"), F.col("remaining_pct"), F.col("weekly_use_count"),
                      F.col("days_to_expire"), F.col("has_shelf_life"), F.col("is_damaged"))
    return joined.withColumn("_h", h).withColumns(
        {"risk": F.col("_h.risk"), "decision_source": F.col("_h.source")}
    ).drop("_h")


def rebalance_category_probs(categorized: DataFrame) -> DataFrame:
    """Adds ``category_probs_final``: probability moved to a rule-chosen category."""
    return categorized.withColumn(
        "category_probs_final",
        D.rebalance_category(F.col("category_probs"), F.col("category"), F.col("category_source")),
    )


def calibrate_risk_probs(decided: DataFrame) -> DataFrame:
    """Adds ``risk_probs_final``: a rule-chosen risk set to its confidence."""
    return decided.withColumn(
        "risk_probs_final", D.calibrate_risk(F.col("risk_probs"), F.col("risk"), F.col("decision_source"))
    )


def flag_for_review(df: DataFrame, category_probs: str = "category_probs_final",
                    risk_probs: str = "risk_probs_final") -> DataFrame:
    """Adds confidences (top probability, 0 when empty) and review flags."""
    return df.withColumns({
        "category_confidence": D.top_probability(F.col(category_probs)),
        "risk_confidence": D.top_probability(F.col(risk_probs)),
    }).withColumns({
        "needs_category_review": F.col("category_confidence") < L.CATEGORY_REVIEW_BELOW,
        "needs_risk_review": F.col("risk_confidence") < L.RISK_REVIEW_BELOW,
    })


def score_with_stored_models(scoring_input: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Scores every item: hybrid decisions where stored model outputs exist,
    degraded rule-only scoring where they do not.
    """
    joined = join_stored_scores(scoring_input, model_scores, how="left")
    has_model = F.col("model_version").isNotNull()
    modelled = calibrate_risk_probs(hybrid_risk(rebalance_category_probs(hybrid_category(joined))))
    modelled = flag_for_review(modelled)
    text = item_text(F.col("item_name"), F.col("description"))
    predicted = F.when(has_model, F.col("category")).otherwise(fallback_category(text))
    risk_category = F.coalesce(F.col("category_override"), predicted)
    risk = F.when(has_model, F.col("risk")).otherwise(_rule(modelled))
    source = F.when(has_model, F.col("decision_source")).otherwise(F.lit(L.SOURCE_DEGRADED))
    empty = F.array().cast("array<double>")
    cat_p = F.when(has_model, F.col("category_probs_final")).otherwise(empty)
    risk_p = F.when(has_model, F.col("risk_probs_final")).otherwise(empty)
    out = modelled.select(
        *scoring_input.columns,
        F.col("model_version"),
        predicted.alias("predicted_category"),
        risk_category.alias("risk_category"),
        risk.alias("predicted_risk"),
        source.alias("risk_decision_source"),
        _days(modelled).alias("estimated_remaining_days"),
        cat_p.alias("_cat_p"),
        risk_p.alias("_risk_p"),
    )
    out = flag_for_review(out, "_cat_p", "_risk_p")
    return out.select(
        *[c for c in out.columns if not c.startswith("_")],
        D.advice(F.col("predicted_risk"), F.col("risk_category"), F.col("estimated_remaining_days")).alias("advice"),
        D.risk_reasons(F.col("predicted_risk"), F.col("remaining_pct"), F.col("weekly_use_count"),
                       F.col("has_shelf_life"), F.col("days_to_expire"), F.col("is_damaged"),
                       F.col("estimated_remaining_days")).alias("risk_reasons"),
        D.probability_map(L.CATEGORIES, F.col("_cat_p")).alias("category_probabilities"),
        D.probability_map(L.RISKS, F.col("_risk_p")).alias("risk_probabilities"),
    )


RISK_ORDER = {L.DANGER: 0, L.RESTOCK: 1, L.WATCH: 2, L.OK: 3}


def _risk_rank(c: F.Column) -> F.Column:
    expr = F.lit(len(RISK_ORDER))
    for risk, rank in RISK_ORDER.items():
        expr = F.when(c == risk, F.lit(rank)).otherwise(expr)
    return expr


def inventory_report(scored: DataFrame) -> DataFrame:
    """The 11-column downloadable report, most urgent risk first.

    Confidence reads like ``类别 90% | 风险 98%``; the expiry column shows the
    day count or 无 without a shelf life.
    """
    def pct(c: str) -> F.Column:
        return F.concat(F.bround(F.col(c) * 100, 0).cast("long").cast("string"), F.lit("%"))

    report = scored.select(
        *UPLOAD_KEY,
        F.col("item_name").alias("物品名称"),
        F.lit("已预测").alias("处理状态"),
        F.col("predicted_category").alias("预测类别"),
        F.col("predicted_risk").alias("状态风险"),
        F.col("risk_decision_source").alias("决策来源"),
        F.concat(F.lit("类别 "), pct("category_confidence"), F.lit(" | 风险 "), pct("risk_confidence")).alias("把握程度"),
        F.get(F.col("risk_reasons"), 0).alias("原因摘要"),
        F.col("advice").alias("建议摘要"),
        F.array_join(F.col("risk_reasons"), "\n").alias("完整原因"),
        F.col("advice").alias("完整建议"),
        F.when(F.col("has_shelf_life") == 1, F.col("days_to_expire").cast("string")).otherwise(F.lit("无")).alias("有效期显示"),
        _risk_rank(F.col("predicted_risk")).alias("_risk_rank"),
    )
    return report.orderBy("_risk_rank", *UPLOAD_KEY).drop("_risk_rank")


def summarize_inventory(rows: DataFrame, scored: DataFrame) -> DataFrame:
    """Per upload: scored, priority, watch, exception and skipped-blank rows.

    ``rows`` are the raw uploaded rows and ``scored`` their rule-scored
    input; one aggregation over the union keyed by upload.
    """
    blank = rows.select("upload_id", "item_name").filter(
        is_blank(F.col("item_name"))
    ).select("upload_id", F.lit(True).alias("_blank"), F.lit(None).cast("string").alias("_risk"))
    kept = scored.select("upload_id", F.lit(False).alias("_blank"), F.col("rule_risk").alias("_risk"))
    both = blank.unionByName(kept)
    return both.groupBy("upload_id").agg(
        F.count_if(~F.col("_blank")).alias("scored"),
        F.count_if(F.col("_risk").isin(PRIORITY)).alias("priority"),
        F.count_if(F.col("_risk") == L.WATCH).alias("watch"),
        F.lit(0).cast("long").alias("exceptions"),
        F.count_if(F.col("_blank")).alias("skipped"),
    )


def rank_probabilities(model_scores: DataFrame, labels: list[str] = L.CATEGORIES,
                       probs: str = "category_probs") -> DataFrame:
    """One row per (item, label) with its probability and rank, highest first.

    Ranks are 1..n without gaps; equal probabilities keep label order. The
    sort is inside each row's array, so there is no shuffle.
    """
    label_arr = F.array(*[F.lit(x) for x in labels])
    items = F.array_sort(F.transform(
        F.col(probs), lambda p, i: F.struct((-p).alias("neg"), i.alias("idx"), p.alias("probability"))
    ))
    return (
        model_scores.select(*UPLOAD_KEY, probs)
        .filter(F.size(probs) > 0)
        .select(*UPLOAD_KEY, F.posexplode(items).alias("_pos", "_item"))
        .select(
            *UPLOAD_KEY,
            F.get(label_arr, F.col("_item.idx")).alias("label"),
            F.col("_item.probability").alias("probability"),
            (F.col("_pos") + 1).cast("int").alias("rank"),
        )
    )


def restock_list(scored: DataFrame) -> DataFrame:
    """Items needing action, most urgent first, with an exact global position.

    Order: expiry or damage before restock, then fewest days left, then
    upload and row. Positions come from ``global_positions`` (range
    partitioning), so no single task sorts the whole list.
    """
    # One row per risk that needs action. A join keeps ``rule_risk`` a computed column; a filter on it
    # would be rewritten as a filter on the raw cells, which parses each of them many times.
    ranks = scored.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(risk).alias("rule_risk"), F.lit(RISK_ORDER[risk]).alias("_risk_rank")) for risk in PRIORITY])))
    urgent = scored.join(F.broadcast(ranks), "rule_risk").select(*scored.columns, "_risk_rank")
    # Range partitioning reads its input twice, to find the bounds and to deal out the rows. Kept on disk
    # until the positions are stored, the items are scored once.
    urgent = urgent.persist(StorageLevel.DISK_ONLY)
    order = [F.col("_risk_rank"), F.col("estimated_remaining_days"), F.col("upload_id"), F.col("row_no")]
    listed = global_positions(urgent, order).drop("_risk_rank")
    urgent.unpersist()
    return listed


def dorm_priority_top(scored: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` dormitories with the most items needing action.

    One aggregation per dorm, then a bounded top-k (TakeOrderedAndProject).
    """
    per_dorm = scored.groupBy("dorm_code").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("rule_risk").isin(PRIORITY)).alias("priority_items"),
    )
    best = per_dorm.orderBy(F.desc("priority_items"), F.asc_nulls_last("dorm_code")).limit(top)
    # At most ``top`` rows reach this window.
    w = Window.orderBy(F.desc("priority_items"), F.asc_nulls_last("dorm_code"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "dorm_code", "items", "priority_items")


def inventory_rollup(scored: DataFrame) -> DataFrame:
    """Item counts by (dorm, category, risk) with dorm, category and grand subtotals.

    One grouping-sets aggregation; ``level`` names the grouping.
    """
    g = scored.groupingSets(
        [["dorm_code", "rule_category", "rule_risk"], ["dorm_code"], ["rule_category"], []],
        "dorm_code", "rule_category", "rule_risk",
    ).agg(F.count(F.lit(1)).alias("items"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, F.lit("dcr"))
        .when(F.col("_gid") == 3, F.lit("d"))
        .when(F.col("_gid") == 5, F.lit("c"))
        .otherwise(F.lit("all"))
    )
    return g.select(
        level.alias("level"),
        F.col("dorm_code"),
        F.col("rule_category").alias("category"),
        F.col("rule_risk").alias("risk"),
        "items",
    )


def risk_trend_by_week(scored: DataFrame) -> DataFrame:
    """Per upload week and rule category: items, items needing action and their share.

    ``scored`` carries ``uploaded_at``, ``rule_category`` and ``rule_risk``.
    One hash aggregation; items whose upload time is unknown are left out.
    """
    action = F.col("rule_risk").isin(L.DANGER, L.RESTOCK)
    return scored.filter(F.col("uploaded_at").isNotNull()).groupBy(
        F.to_date(F.date_trunc("week", "uploaded_at")).alias("week"), F.col("rule_category").alias("category")
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(action).alias("action_items"),
    ).withColumn("action_share", F.col("action_items") / F.col("items"))


def days_left_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days left per rule risk.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches map-side, so a risk state holding most items is no hot spot.
    """
    return scored.groupBy("rule_risk").agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx("estimated_remaining_days", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "rule_risk", "items",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def model_vs_rule_agreement(joined: DataFrame) -> DataFrame:
    """Per model version: forest answers, agreement with rules, hybrid overrides."""
    decided = hybrid_risk(with_rule_risk(joined)).filter(F.col("forest_risk").isNotNull())
    return decided.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("forest_risk") == F.col("rule_risk")).alias("rule_agree"),
        F.count_if(F.col("decision_source") != L.SOURCE_MODEL).alias("hybrid_overrides"),
    )
