"""Jobs that build text features, train and evaluate the models, and score with them.

The feature jobs read the hand-written samples, the term list and the
curated catalog sample. Training jobs keep fitted models in a model store
under the shared folder (one store per input folder), so the scoring and
reporting jobs load the models instead of refitting them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.functions.categories import fallback_category, item_text, keyword_category
from larder.functions.decisions import hybrid_risk, rule_risk, top_probability
from larder.operators import catalog, datasets, evaluation, models, scoring
from larder.operators import text_features as T
from larder.plans import catalog as catalog_plan
from larder.plans import training_data
from larder.sources.tables import load, shared_dir

MAX_PER_CLASS = 7000
EVAL_SHARE = 7


def local_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-written samples kept by the leakage filter."""
    terms = training_data.expand_terms(spark, tables_dir)
    bp = training_data.blueprints(spark, tables_dir)
    manual = datasets.complete_manual_samples(bp)
    kept = datasets.filter_leakage(bp.select("position", "item_name"), terms).select("position")
    return manual.join(kept, "position", "left_semi")


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.oversample_domain(local_samples(spark, tables_dir), catalog_plan.catalog_train_rows(spark, tables_dir))


def oversample_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier training rows: local samples 50 times plus catalog training rows."""
    return T.expand_copies(_docs(spark, tables_dir)).select("sample_id", "copy_no", "text", "category")


def balance_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weight of every training row."""
    return T.expand_copies(T.class_weights(_docs(spark, tables_dir))).select("sample_id", "copy_no", "weight")


def _per_copy(weights: DataFrame, docs: DataFrame) -> DataFrame:
    rows = weights.join(docs.select("doc_id", "sample_id"), "doc_id")
    return T.expand_copies(rows).select("sample_id", "copy_no", "term", "weight")


def tfidf_char(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sublinear TF-IDF of character 2-5-grams per training row."""
    docs = _docs(spark, tables_dir).persist()
    weights, _ = T.tfidf(docs, T.char_ngrams(F.col("text")), T.CHAR_CAP)
    return _per_copy(weights, docs)


def tfidf_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sublinear TF-IDF of word 1-2-grams per training row."""
    docs = _docs(spark, tables_dir)
    weights, _ = T.tfidf(docs, T.word_ngrams(T.word_tokens(F.col("text"))), T.WORD_CAP)
    return _per_copy(weights, docs)


def select_features_chi2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square score of every char and word feature, with the kept top 80%."""
    docs = _docs(spark, tables_dir).persist()
    char_w, _ = T.tfidf(docs, T.char_ngrams(F.col("text")), T.CHAR_CAP)
    word_w, _ = T.tfidf(docs, T.word_ngrams(T.word_tokens(F.col("text"))), T.WORD_CAP)
    weights = char_w.withColumn("block", F.lit("char")).unionByName(word_w.withColumn("block", F.lit("word")))
    return T.select_top_percent(T.chi2_scores(weights, docs)).select("block", "term", "score", "kept")


# ------------------------------------------------------------ training


def catalog_split_for_training(spark: SparkSession, tables_dir: str, per_class: int | None = None) -> DataFrame:
    """The catalog sample used for training: ``per_class`` rows per category.

    Without ``per_class`` it takes the largest balanced sample every
    category supports, at most 7000, and keeps one seventh for evaluation.
    """
    deduped = catalog_plan.dedup_titles(spark, tables_dir).persist()
    if per_class is None:
        smallest = deduped.groupBy("category").count().agg(F.min("count")).first()[0] or 0
        per_class = min(MAX_PER_CLASS, int(smallest))
    per_eval = max(1, per_class // EVAL_SHARE)
    sample = catalog.sample_balanced(deduped, per_class, catalog_plan.DEFAULT_SEED)
    return catalog.split_stratified(sample, per_eval, per_class)


def _text_docs(df: DataFrame, key: str, desc: str | None = "description") -> DataFrame:
    text = item_text(F.col("item_name"), F.col(desc) if desc else F.lit(""))
    return df.select(F.col(key).cast("string").alias("doc_id"), F.col(key).cast("string").alias("sample_id"),
                     text.alias("text"), "category", F.lit(1).alias("copies"))


def _store_path(spark: SparkSession, tables_dir: str) -> str:
    digest = hashlib.sha256(tables_dir.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/larder-models/{digest}"


TRAINING_TABLES = ("survey_rows", "blueprints", "holdout_terms", "catalog_lines", "taxonomy_map")


def training_inputs(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """A fingerprint of each table that training reads, from the names, sizes and times of its files.

    No column is read, so a large catalog costs next to nothing.
    """
    found = {}
    for name in TRAINING_TABLES:
        files = load(spark, tables_dir, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        count, total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
        found[name] = f"{count}:{total}"
    return found


ALL_MODELS = ("enhanced", "baseline", "forest")


def train_all(spark: SparkSession, tables_dir: str, per_class: int | None = None,
              wanted: tuple[str, ...] = ALL_MODELS) -> dict:
    """Fit the ``wanted`` models, evaluate them, and store them if the two that scoring needs are among them.

    Rows with an unknown risk label cannot teach the forest. They are written to
    ``rejected`` in the store's folder and counted in the manifest.
    """
    path = _store_path(spark, tables_dir)
    prepared = training_data._assembled(spark, tables_dir).persist()
    train_local = prepared.filter(F.col("dataset") == "train")
    test_local = prepared.filter(F.col("dataset") == "test")
    split = catalog_split_for_training(spark, tables_dir, per_class).persist() if {"enhanced", "baseline"} & {*wanted} else None
    known_risk = F.coalesce(F.col("risk_label").isin(L.RISKS), F.lit(False))
    manifest = {"trained_at": dt.datetime.now().isoformat(timespec="seconds"), "source": tables_dir,
                "inputs": training_inputs(spark, tables_dir),
                "local_training_rows": train_local.count()}
    jobs = {}
    # The fits are independent; submitting them from separate threads lets
    # their Spark jobs share the executors instead of running one after another.
    with ThreadPoolExecutor(max_workers=3) as pool:
        if "enhanced" in wanted:
            docs = T.oversample_domain(local_samples(spark, tables_dir), split.filter(F.col("dataset_split") == "external_train"))
            jobs["enhanced"] = pool.submit(models.train_category, docs)
        if "baseline" in wanted:
            jobs["baseline"] = pool.submit(
                models.train_category_baseline, _text_docs(train_local, "sample_id").dropDuplicates(["doc_id"]))
        if "forest" in wanted:
            rejected = train_local.filter(~known_risk)
            rejected.write.mode("overwrite").parquet(f"{path}/rejected")
            manifest["rejected_risk_rows"] = rejected.count()
            jobs["forest"] = pool.submit(models.train_risk, train_local.filter(known_risk).dropDuplicates(["sample_id"]))
        fitted = {name: job.result() for name, job in jobs.items()}
    enhanced, baseline = fitted.get("enhanced"), fitted.get("baseline")
    forest, manifest["risk_grid"] = fitted.get("forest", (None, []))
    manifest["baseline_grid"] = baseline.info["grid"] if baseline else []
    if enhanced:
        manifest["category_training_rows"] = enhanced.info["documents"]
        manifest["catalog_rows_per_class"] = split.groupBy("category").count().agg(F.min("count")).first()[0]
    folder = f"{path}/evaluation-{'-'.join(wanted)}"
    evaluate_all(spark, tables_dir, enhanced, baseline, forest, test_local, split).write.mode("overwrite").parquet(folder)
    predictions = spark.read.parquet(folder)
    manifest["metrics"] = {r["arm"]: {"accuracy": r["accuracy"], "macro_f1": r["macro_f1"], "rows": r["rows"]}
                           for r in evaluation.accuracy_macro_f1(predictions).collect()}
    manifest["evaluation"] = folder
    if enhanced and forest:
        models.save_models(path, enhanced, forest, manifest)
    for frame in filter(None, (prepared, split)):
        frame.unpersist()
    return {**fitted, "forest": forest, "manifest": manifest, "predictions": predictions, "path": path}


def evaluate_all(spark: SparkSession, tables_dir: str, enhanced, baseline, forest, test_local: DataFrame,
                 split: DataFrame) -> DataFrame:
    """Predictions of the strategies that the given models allow, as (run_id, arm, row_uid, actual_label, predicted_label)."""
    run_id = "train_" + dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    test = test_local.dropDuplicates(["sample_id"])
    holdout_docs = _text_docs(test, "sample_id")

    def with_rules(probs: DataFrame, docs: DataFrame) -> DataFrame:
        text = F.col("text")
        c = top_probability(F.col("probs"))
        b = fallback_category(text)
        k = keyword_category(text)
        chosen = F.when(k.isNotNull(), k).when((c < 0.40) & (b != L.OTHER), b).otherwise(F.col("predicted"))
        return docs.join(probs, "doc_id").select("doc_id", chosen.alias("pred"))

    def arm(df: DataFrame, name: str, actual: str, pred: str) -> DataFrame:
        return df.select(F.lit(run_id).alias("run_id"), F.lit(name).alias("arm"),
                         F.col("doc_id").alias("row_uid"), F.col(actual).alias("actual_label"),
                         F.col(pred).alias("predicted_label"))

    arms = []
    on_holdout = {}
    for name, model in (("baseline", baseline), ("enhanced", enhanced)):
        if model is None:
            continue
        catalog_eval = split.filter(F.col("dataset_split") == "external_eval").withColumnRenamed("user_description", "description")
        catalog_docs = _text_docs(catalog_eval, "source_id")
        truth = holdout_docs.select("doc_id", F.col("category").alias("actual"))
        on_holdout[name] = with_rules(model.probabilities(holdout_docs), holdout_docs).join(truth, "doc_id")
        on_catalog = model.probabilities(catalog_docs).join(
            catalog_docs.select("doc_id", F.col("category").alias("actual")), "doc_id")
        arms += [arm(on_holdout[name], f"{name}_category_holdout", "actual", "pred"),
                 arm(on_catalog, f"{name}_category_catalog", "actual", "predicted")]
    r, w, d = F.col("remaining_pct"), F.col("weekly_use_count"), F.col("days_to_expire")
    s, x = F.col("has_shelf_life"), F.col("is_damaged")
    risk_in = test.withColumn("doc_id", F.col("sample_id"))
    arms.append(arm(risk_in.withColumn("rule", rule_risk(r, w, d, s, x)), "rule_risk", "risk_label", "rule"))
    if forest is not None:
        arms.append(arm(models.risk_probabilities(forest, risk_in, "category"), "forest_true_category", "risk_label", "forest_risk"))
    if forest is not None and enhanced is not None:
        predicted_cat = on_holdout["enhanced"].select("doc_id", F.col("pred").alias("predicted_category"))
        on_pred = models.risk_probabilities(forest, risk_in.join(predicted_cat, "doc_id"), "predicted_category")
        hybrid = on_pred.withColumn("_h", hybrid_risk(F.col("forest_risk"), r, w, d, s, x)).withColumn("hybrid", F.col("_h.risk"))
        arms += [arm(on_pred, "forest_predicted_category", "risk_label", "forest_risk"),
                 arm(hybrid, "hybrid_risk", "risk_label", "hybrid")]
    out = arms[0]
    for a in arms[1:]:
        out = out.unionByName(a)
    return out


def trained(spark: SparkSession, tables_dir: str, wanted: tuple[str, ...] = ("enhanced", "forest")) -> dict:
    """The ``wanted`` models from the store for this folder, or trained now if the store lacks one or its tables have changed."""
    loaded = models.load_models(spark, _store_path(spark, tables_dir))
    if loaded is None or loaded[2].get("inputs") != training_inputs(spark, tables_dir) or "baseline" in wanted and not loaded[2]["baseline_grid"]:
        return train_all(spark, tables_dir, wanted=wanted)
    enhanced, forest, manifest = loaded
    return {"enhanced": enhanced, "forest": forest, "manifest": manifest, "path": _store_path(spark, tables_dir),
            "predictions": spark.read.parquet(manifest["evaluation"])}


def train_and_evaluate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit all three models, evaluate the eight strategies, store models and manifest.

    Returns the strategy comparison of this training run.
    """
    result = train_all(spark, tables_dir)
    return evaluation.compare_strategies(evaluation.accuracy_macro_f1(result["predictions"]))


def train_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enhanced classifier's answers on the catalog evaluation rows and the holdout."""
    preds = trained(spark, tables_dir, ("enhanced",))["predictions"]
    return preds.filter(F.col("arm").startswith("enhanced_"))


def train_category_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline classifier's answers on the catalog evaluation rows and the holdout."""
    preds = trained(spark, tables_dir, ("baseline",))["predictions"]
    return preds.filter(F.col("arm").startswith("baseline_"))


def train_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk forest's answers on the holdout, with true and predicted category."""
    preds = trained(spark, tables_dir)["predictions"]
    return preds.filter(F.col("arm").startswith("forest_"))


def tune_by_macro_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated macro F1 of every grid point of the tuned models.

    Training tunes the risk forest over trees x depth and the baseline
    classifier over its penalty C by 3-fold stratified cross-validation on
    macro F1 and refits the best; this reports that search from the model
    store (training first when the store is empty). One row per
    (model, setting); ``best`` marks the refitted one.
    """
    manifest = trained(spark, tables_dir, ("baseline", "forest"))["manifest"]
    rows = [(model, json.dumps(point["settings"], sort_keys=True), point["macro_f1"], point["best"])
            for model, key in (("risk_forest", "risk_grid"), ("baseline_category", "baseline_grid"))
            for point in manifest.get(key, [])]
    return spark.createDataFrame(rows, "model string, settings string, macro_f1 double, best boolean")


def model_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored models' manifest (training counts, labels, metrics, versions)."""
    result = trained(spark, tables_dir)
    manifest = result["manifest"]
    return spark.createDataFrame(
        [(k, str(v)) for k, v in sorted(manifest.items())], "key string, value string")


def model_outputs(spark: SparkSession, tables_dir: str, scoring_input: DataFrame, bundle: dict) -> DataFrame:
    """Model outputs for scored uploads, shaped like the stored model-score table."""
    docs = scoring_input.select(
        F.concat_ws("-", "upload_id", "row_no").alias("doc_id"), F.lit("").alias("sample_id"),
        item_text(F.col("item_name"), F.col("description")).alias("text"), F.lit(None).cast("string").alias("category"),
        F.lit(1).alias("copies"), "upload_id", "row_no")
    cat = bundle["enhanced"].probabilities(docs.drop("upload_id", "row_no")).join(
        docs.select("doc_id", "upload_id", "row_no"), "doc_id")
    joined = scoring_input.join(cat.select("upload_id", "row_no", F.col("predicted").alias("model_category"),
                                           F.col("probs").alias("category_probs")), ["upload_id", "row_no"])
    categorized = scoring.hybrid_category(joined)
    with_risk_cat = categorized.withColumn("risk_category", F.coalesce("category_override", "category"))
    risk = models.risk_probabilities(bundle["forest"], with_risk_cat, "risk_category")
    version = bundle["manifest"].get("trained_at", "unknown")
    return risk.select("upload_id", "row_no", F.lit(version).alias("model_version"), "model_category",
                       "category_probs", "forest_risk", "risk_probs")


def score_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and risk model probabilities for every scored upload row."""
    from larder.plans import uploads

    bundle = trained(spark, tables_dir)
    return model_outputs(spark, tables_dir, uploads.scoring_input(spark, tables_dir), bundle)


def score_uploads_with_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every uploaded row with the models in the store, or by rules alone while there is no store."""
    from larder.plans import uploads

    loaded = models.load_models(spark, _store_path(spark, tables_dir))
    if loaded is None:
        return uploads.score_uploads_rule_only(spark, tables_dir)
    enhanced, forest, manifest = loaded
    inputs = uploads.scoring_input(spark, tables_dir)
    scores = model_outputs(spark, tables_dir, inputs, {"enhanced": enhanced, "forest": forest, "manifest": manifest})
    return scoring.score_with_stored_models(inputs, scores).select(uploads.SCORE_COLUMNS)


def train_and_score_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the category and risk models unless they are stored, and score every uploaded row with them."""
    trained(spark, tables_dir)
    return score_uploads_with_models(spark, tables_dir)
