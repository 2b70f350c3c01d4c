"""Training-set construction: manual samples, holdout split, leakage filter.

The term list that drives the split is a small fixed lookup (tens of rows).
Substring tests against it are theta joins: Spark plans them as a broadcast
nested-loop semi or anti join once the term side has passed a row-count
check (``bounded_broadcast``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.functions.categories import item_text, normalize_category
from larder.functions.text import trim_ws
from larder.operators.cleaning import feature_columns, staged_numbers
from larder.operators.ranking import positions
from larder.sources.tables import bounded_broadcast


def _blank_to(c: str, default: Column) -> Column:
    t = trim_ws(c)
    return F.when(F.coalesce(t, F.lit("")) == "", default).otherwise(t)


def complete_manual_samples(blueprints: DataFrame) -> DataFrame:
    """Hand-written samples completed with ids, typed features, category and provenance."""
    staged = staged_numbers()
    return blueprints.withColumns(staged).select(
        _blank_to("sample_id", F.format_string("expanded_%03d", F.col("position"))).alias("sample_id"),
        "position",
        trim_ws("item_name").alias("item_name"),
        F.col("user_description"),
        normalize_category(F.col("category"), item_text(F.col("item_name"), F.col("user_description"))).alias("category"),
        trim_ws("risk_label").alias("risk_label"),
        *[e.alias(n) for n, e in feature_columns(staged=True).items()],
        _blank_to("source", F.lit(L.SOURCE_MANUAL)).alias("source"),
        _blank_to("label_source", F.lit(L.LABEL_MANUAL)).alias("label_source"),
    )


def expand_terms(terms: DataFrame, spark=None) -> DataFrame:
    """One row per distinct usable (type, term) of types holdout and similar.

    Terms split at '/', pieces trimmed, empty pieces dropped. A type left
    with no terms takes the built-in list.
    """
    pieces = (
        terms.select(trim_ws("type").alias("type"), F.explode(F.split(F.col("term"), "/", -1)).alias("term"))
        .filter(F.col("type").isin("holdout", "similar"))
        .select("type", trim_ws("term").alias("term"))
        .filter(F.col("term") != "")
    )
    session = spark or terms.sparkSession
    defaults = session.createDataFrame(
        [("holdout", t) for t in L.DEFAULT_HOLDOUT_TERMS] + [("similar", t) for t in L.DEFAULT_SIMILAR_TERMS],
        "type string, term string",
    )
    present = pieces.select("type").distinct()
    return pieces.unionByName(defaults.join(present, "type", "left_anti")).distinct()


def _terms_of(expanded: DataFrame, kind: str) -> DataFrame:
    return bounded_broadcast(expanded.filter(F.col("type") == kind).select("term"))


# Term lists up to this many terms are handed to every task as one array.
MAX_ARRAY_TERMS = 10_000


def split_holdout(samples: DataFrame, expanded: DataFrame) -> DataFrame:
    """Adds ``split``: test when the name contains a holdout term, else train.

    The holdout terms (a small fixed list, size checked first) travel to
    every task as one broadcast array, so each sample is flagged in the
    same pass that produces it; a list beyond the bound is matched by a
    theta semi-join instead.
    """
    holdout = expanded.filter(F.col("type") == "holdout").select("term").distinct()
    if holdout.count() <= MAX_ARRAY_TERMS:
        # One row holding every holdout term.
        terms = F.broadcast(holdout.agg(F.collect_list("term").alias("_terms")))
        hit = F.exists(F.col("_terms"), lambda t: F.col("item_name").contains(t))
        return samples.crossJoin(terms).withColumn(
            "split", F.when(F.coalesce(hit, F.lit(False)), F.lit("test")).otherwise(F.lit("train"))
        ).drop("_terms")
    terms = _terms_of(expanded, "holdout")
    hits = samples.select("sample_id", "item_name").join(
        terms, F.col("item_name").contains(F.col("term")), "left_semi"
    ).select("sample_id", F.lit("test").alias("_split"))
    return samples.join(hits, "sample_id", "left").withColumn(
        "split", F.coalesce(F.col("_split"), F.lit("train"))
    ).drop("_split")


def compact_name(c: str = "item_name") -> Column:
    """The name with ASCII spaces removed, as the leakage filter compares it."""
    return F.replace(F.col(c), F.lit(" "), F.lit(""))


def filter_leakage(manual: DataFrame, expanded: DataFrame) -> DataFrame:
    """Manual samples whose compacted name contains no similar term.

    A left anti theta join; rows with a NULL name never match and are kept.
    """
    terms = _terms_of(expanded, "similar")
    return manual.withColumn("_compact", compact_name()).join(
        terms, F.col("_compact").contains(F.col("term")), "left_anti"
    ).drop("_compact")


def assemble_datasets(interview: DataFrame, kept_manual: DataFrame) -> DataFrame:
    """Rows of the all, train and test sets, tagged by ``dataset`` and ``origin``.

    all = every interview sample + every kept manual sample; train = the
    interview samples split train + every kept manual sample; test = the
    interview samples split test. Content duplicates are kept.
    """
    cols = ["sample_id", "item_name", "description", "category", "risk_label", *L.FEATURES, "source", "label_source"]
    inter = interview.select(*cols, "split", F.lit("interview").alias("origin"))
    man = kept_manual.withColumnRenamed("user_description", "description").select(*cols, F.lit("train").alias("split"), F.lit("manual").alias("origin"))
    both = inter.unionByName(man)
    return both.select(F.explode(F.when(F.col("split") == "test", F.array(F.lit("all"), F.lit("test")))
                                 .otherwise(F.array(F.lit("all"), F.lit("train")))).alias("dataset"), *both.columns)


def stratified_folds(train: DataFrame, k: int = 3, label: str = "risk_label") -> DataFrame:
    """Fold = position within the label (ordered by sample_id) mod ``k``.

    Positions come from ``positions`` so a dominant label is spread over
    many tasks instead of one.
    """
    ranked = positions(train.select("sample_id", label), [F.col("sample_id")], [label], name="_pos")
    return ranked.select("sample_id", label, ((F.col("_pos") - 1) % k).cast("int").alias("fold"))


def split_audit(assembled: DataFrame, expanded: DataFrame) -> DataFrame:
    """One row: set sizes, shared samples and train names holding a holdout term."""
    train = assembled.filter(F.col("dataset") == "train")
    test = assembled.filter(F.col("dataset") == "test")
    shared = train.select("sample_id").distinct().join(test.select("sample_id").distinct(), "sample_id")
    holdout = _terms_of(expanded, "holdout")
    similar = _terms_of(expanded, "similar")
    inter_hits = train.filter(F.col("origin") == "interview").join(
        holdout, trim_ws("item_name").contains(F.col("term")), "left_semi")
    man_hits = train.filter(F.col("origin") == "manual").withColumn("_compact", compact_name()).join(
        similar, F.col("_compact").contains(F.col("term")), "left_semi")
    counts = [
        train.agg(F.count(F.lit(1)).alias("train_rows")),
        test.agg(F.count(F.lit(1)).alias("test_rows")),
        shared.agg(F.count(F.lit(1)).alias("shared_samples")),
        inter_hits.select("sample_id").unionByName(man_hits.select("sample_id"))
        .agg(F.count(F.lit(1)).alias("train_names_with_holdout_terms")),
    ]
    # Each side is a single aggregate row.
    one = counts[0]
    for c in counts[1:]:
        one = one.crossJoin(c)
    return one.withColumn(
        "passed", (F.col("shared_samples") == 0) & (F.col("train_names_with_holdout_terms") == 0)
    )

