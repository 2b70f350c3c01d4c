"""Every job that has SQL beside its code gives the same rows as that SQL.

The SQL runs in DuckDB over the same Parquet tables, registered as views
under their table names. Both the clean small folder and the folder of odd
rows (nulls, repeated rows, repeated keys) are checked.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.operators import cleaning
from larder.plans import catalog, evaluation, feedback, reviews, stock, streams, training_data, uploads
from tests.conftest import assert_same, duck

CASES = {
    "normalize_nulls": (uploads.normalize_nulls, uploads.NORMALIZE_NULLS_SQL),
    "coerce_columns": (uploads.coerce_columns, uploads.COERCE_COLUMNS_SQL),
    "prepare_scoring_input": (uploads.prepare_scoring_input, uploads.PREPARE_SCORING_INPUT_SQL),
    "validate_inventory": (uploads.validate_inventory, uploads.VALIDATE_INVENTORY_SQL),
    "cap_rows": (uploads.cap_rows, uploads.CAP_ROWS_SQL),
    "canonicalize_columns": (uploads.canonicalize_columns, uploads.CANONICALIZE_COLUMNS_SQL),
    "ingest_inventory_uploads": (uploads.ingest_inventory_uploads, uploads.INGEST_INVENTORY_UPLOADS_SQL),
    "rule_risk": (uploads.rule_risk, uploads.RULE_RISK_SQL),
    "estimate_days_left": (uploads.estimate_days_left, uploads.ESTIMATE_DAYS_LEFT_SQL),
    "hybrid_risk": (uploads.hybrid_risk, uploads.HYBRID_RISK_SQL),
    "hybrid_category": (uploads.hybrid_category, uploads.HYBRID_CATEGORY_SQL),
    "rebalance_category_probs": (uploads.rebalance_category_probs, uploads.REBALANCE_CATEGORY_PROBS_SQL),
    "calibrate_risk_probs": (uploads.calibrate_risk_probs, uploads.CALIBRATE_RISK_PROBS_SQL),
    "flag_for_review": (uploads.flag_for_review, uploads.FLAG_FOR_REVIEW_SQL),
    "advise": (uploads.advise, uploads.ADVISE_SQL),
    "score_uploads_rule_only": (uploads.score_uploads_rule_only, uploads.SCORE_UPLOADS_RULE_ONLY_SQL),
    "model_vs_rule_risk_agreement": (uploads.model_vs_rule_risk_agreement,
                                     uploads.MODEL_VS_RULE_RISK_AGREEMENT_SQL),
    "rank_probabilities": (uploads.rank_probabilities, uploads.RANK_PROBABILITIES_SQL),
    "summarize_inventory": (uploads.summarize_inventory, uploads.SUMMARIZE_INVENTORY_SQL),
    "restock_list": (uploads.restock_list, uploads.RESTOCK_LIST_SQL),
    "dorm_priority_top": (uploads.dorm_priority_top, uploads.DORM_PRIORITY_TOP_SQL),
    "inventory_rollup": (uploads.inventory_rollup, uploads.INVENTORY_ROLLUP_SQL),
    "risk_trend_by_week": (uploads.risk_trend_by_week, uploads.RISK_TREND_BY_WEEK_SQL),
    "extract_used_days": (training_data.extract_used_days, training_data.EXTRACT_USED_DAYS_SQL),
    "extract_remaining_pct": (training_data.extract_remaining_pct, training_data.EXTRACT_REMAINING_PCT_SQL),
    "extract_weekly_use": (training_data.extract_weekly_use, training_data.EXTRACT_WEEKLY_USE_SQL),
    "extract_user_count": (training_data.extract_user_count, training_data.EXTRACT_USER_COUNT_SQL),
    "extract_is_shared": (training_data.extract_is_shared, training_data.EXTRACT_IS_SHARED_SQL),
    "extract_shelf_life": (training_data.extract_shelf_life, training_data.EXTRACT_SHELF_LIFE_SQL),
    "flag_damage": (training_data.flag_damage, training_data.FLAG_DAMAGE_SQL),
    "normalize_categories": (training_data.normalize_categories, training_data.NORMALIZE_CATEGORIES_SQL),
    "tag_keyword_category": (training_data.tag_keyword_category, training_data.TAG_KEYWORD_CATEGORY_SQL),
    "normalize_risk_labels": (training_data.normalize_risk_labels, training_data.NORMALIZE_RISK_LABELS_SQL),
    "mask_profile_fields": (training_data.mask_profile_fields, training_data.MASK_PROFILE_FIELDS_SQL),
    "expand_terms": (training_data.expand_terms, training_data.EXPAND_TERMS_SQL),
    "filter_leakage": (training_data.filter_leakage, training_data.FILTER_LEAKAGE_SQL),
    "split_holdout": (training_data.split_holdout, training_data.SPLIT_HOLDOUT_SQL),
    "build_interview_samples": (training_data.build_interview_samples, training_data.BUILD_INTERVIEW_SAMPLES_SQL),
    "audit_training_set": (lambda spark, folder: cleaning.audit_training_set(training_data.blueprints(spark, folder)),
                           training_data.AUDIT_TRAINING_SET_SQL),
    "complete_manual_samples": (training_data.complete_manual_samples, training_data.COMPLETE_MANUAL_SAMPLES_SQL),
    "assemble_datasets": (training_data.assemble_datasets, training_data.ASSEMBLE_DATASETS_SQL),
    "stratified_folds": (training_data.stratified_folds, training_data.STRATIFIED_FOLDS_SQL),
    "split_disjointness_audit": (training_data.split_disjointness_audit, training_data.SPLIT_DISJOINTNESS_AUDIT_SQL),
    "conform_schema": (feedback.conform_schema, feedback.CONFORM_SCHEMA_SQL),
    "correction_flows": (feedback.correction_flows, feedback.CORRECTION_FLOWS_SQL),
    "collect_feedback_candidates": (feedback.collect_feedback_candidates, feedback.COLLECT_FEEDBACK_CANDIDATES_SQL),
    "export_feedback": (feedback.export_feedback, feedback.EXPORT_FEEDBACK_SQL),
    "feedback_acceptance_by_week": (feedback.feedback_acceptance_by_week, feedback.FEEDBACK_ACCEPTANCE_BY_WEEK_SQL),
    "ingest_catalog_lines": (catalog.ingest_catalog_lines, catalog.INGEST_CATALOG_LINES_SQL),
    "map_taxonomy": (catalog.map_taxonomy, catalog.MAP_TAXONOMY_SQL),
    "dedup_titles": (catalog.dedup_titles, catalog.DEDUP_TITLES_SQL),
    "catalog_leakage_check": (catalog.catalog_leakage_check, catalog.CATALOG_LEAKAGE_CHECK_SQL),
    "profile_splits": (catalog.profile_splits, catalog.PROFILE_SPLITS_SQL),
    "accuracy_macro_f1": (evaluation.accuracy_macro_f1, evaluation.ACCURACY_MACRO_F1_SQL),
    "class_report": (evaluation.class_report, evaluation.CLASS_REPORT_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "compare_strategies": (evaluation.compare_strategies, evaluation.COMPARE_STRATEGIES_SQL),
    "prediction_audit": (evaluation.prediction_audit, evaluation.PREDICTION_AUDIT_SQL),
    "ingest_feedback_stream": (streams.ingest_feedback_stream, streams.INGEST_FEEDBACK_STREAM_SQL),
    "feedback_rejections_by_day_stream": (streams.feedback_rejections_by_day_stream,
                                          streams.FEEDBACK_REJECTIONS_BY_DAY_STREAM_SQL),
    "score_dated_uploads": (stock.score_dated_uploads, stock.SCORE_DATED_UPLOADS_SQL),
    "restock_demand_by_week": (stock.restock_demand_by_week, stock.RESTOCK_DEMAND_BY_WEEK_SQL),
    "write_dataset": (training_data.write_dataset, training_data.WRITE_DATASET_SQL),
    "stock_changes": (stock.stock_changes, stock.STOCK_CHANGES_SQL),
    "match_items_to_catalog": (catalog.match_items_to_catalog, catalog.MATCH_ITEMS_TO_CATALOG_SQL),
    "stock_survival": (stock.stock_survival, stock.STOCK_SURVIVAL_SQL),
    "borrow_before_buying": (stock.borrow_before_buying, stock.BORROW_BEFORE_BUYING_SQL),
    "reviews_with_scores": (reviews.reviews_with_scores, reviews.REVIEWS_WITH_SCORES_SQL),
    "learned_confidence": (reviews.learned_confidence, reviews.LEARNED_CONFIDENCE_SQL),
    "acceptance_shifts": (reviews.acceptance_shifts, reviews.ACCEPTANCE_SHIFTS_SQL),
    "review_sessions": (streams.review_sessions, streams.REVIEW_SESSIONS_SQL),
    "score_uploads_stream": (streams.score_uploads_stream, streams.SCORE_UPLOADS_STREAM_SQL),
}


@pytest.fixture(scope="module")
def small_con(small):
    return duck(small)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small, small_con, name):
    job, sql = CASES[name]
    df = job(spark, small)
    assert df.columns == [d[0] for d in small_con.execute(sql).description]
    assert_same(df, small_con, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, odd_con, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd_con, sql)


def test_failed_audit_fails_the_job_after_writing_its_row(spark, tmp_path):
    good = spark.createDataFrame([(1, "学习用品", "正常", "manual")], "position long, category string, risk_label string, label_source string")
    good.write.parquet(f"{tmp_path}/good/blueprints.parquet")
    good.withColumn("category", F.lit("x")).write.parquet(f"{tmp_path}/bad/blueprints.parquet")
    assert training_data.audit_training_set(spark, f"{tmp_path}/good").first()["passed"]
    with pytest.raises(training_data.TrainingDataRejected, match="1 unknown categories"):
        training_data.audit_training_set(spark, f"{tmp_path}/bad")
