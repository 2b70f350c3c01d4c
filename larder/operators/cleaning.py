"""Data-quality operators: trimming, typing, schema conforming, masking.

Each operator is ``f(df, ...) -> DataFrame`` and is one projection or filter
(no shuffle) unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.functions.categories import category_or_null
from larder.functions.text import (
    WS_CLASS,
    flag_from,
    is_blank,
    null_if_token,
    parse_number,
    regex_escape,
    trim_ws,
    truncate_to_int,
)

UPLOAD_KEY = ["upload_id", "row_no"]


def normalize_nulls(df: DataFrame, columns: list[str], tokens: list[str] = L.UPLOAD_NULL_TOKENS) -> DataFrame:
    """Trim ``columns`` and turn empty or null-like tokens into NULL.

    Idempotent: a trimmed value is trimmed again to itself.
    """
    return df.withColumns({c: null_if_token(F.col(c), tokens) for c in columns})


def staged_numbers(columns: list[str] = L.FEATURES) -> dict[str, Column]:
    """``_num_<c>``: each dirty cell read once as a finite number (or NULL)."""
    return {f"_num_{c}": parse_number(F.col(c)) for c in columns}


def feature_columns(defaults: dict | None = None, staged: bool = False) -> dict[str, Column]:
    """Typed expressions for the eight feature columns of a dirty table.

    With ``staged=True`` the expressions read the ``_num_<c>`` columns of
    ``staged_numbers`` instead of parsing each cell again.
    """
    d = dict(L.FEATURE_DEFAULTS, **(defaults or {}))
    out: dict[str, Column] = {}
    for name in L.FEATURES:
        num = F.col(f"_num_{name}") if staged else parse_number(F.col(name))
        if name in L.FLAG_FEATURES:
            out[name] = flag_from(F.col(name), num, d[name])
        elif name in L.DOUBLE_FEATURES:
            out[name] = F.coalesce(num, F.lit(float(d[name])))
        else:
            out[name] = F.coalesce(truncate_to_int(num), F.lit(d[name]))
    return out


def coerce_columns(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Cast the eight dirty feature columns to int, double and 0/1 flags.

    Two projections: numbers are parsed once per cell, then typed.
    """
    staged = staged_numbers()
    return df.withColumns(staged).withColumns(feature_columns(defaults, staged=True)).drop(*staged)


def dedup_keyed_copies(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep one row per key where rows sharing a key are exact copies.

    One hash aggregation on ``key`` with map-side partial aggregation, so a
    key repeated many times costs one row per map task, not a hot reducer.
    """
    return df.dropDuplicates(key)


def prepare_scoring_input(rows: DataFrame) -> DataFrame:
    """Typed scoring input from uploaded rows.

    Skips blank or null-like names, applies feature defaults, keeps
    days_to_expire at 999 without a shelf life, blanks null-like
    descriptions and nulls a category override that is not a category.
    """
    staged = staged_numbers()
    typed = rows.filter(~is_blank(F.col("item_name"))).withColumns(staged).select(
        *UPLOAD_KEY,
        trim_ws("item_name").alias("item_name"),
        F.coalesce(null_if_token(F.col("description")), F.lit("")).alias("description"),
        *[e.alias(n) for n, e in feature_columns(staged=True).items()],
        category_or_null(F.col("category_override")).alias("category_override"),
    )
    return typed.withColumn(
        "days_to_expire",
        F.when(F.col("has_shelf_life") == 0, F.lit(999)).otherwise(F.col("days_to_expire")),
    )


def violations(form_limits: bool = False) -> Column:
    """Names of failed constraints of a scoring-input row, in a fixed order."""
    checks = [
        ("used_days", F.col("used_days") >= 0),
        ("remaining_pct", F.col("remaining_pct").between(0, 100)),
        ("weekly_use_count", F.col("weekly_use_count") >= 0),
        ("user_count", F.col("user_count") >= 1),
        ("is_shared", F.col("is_shared").isin(0, 1)),
        ("has_shelf_life", F.col("has_shelf_life").isin(0, 1)),
        ("is_damaged", F.col("is_damaged").isin(0, 1)),
    ]
    if form_limits:
        checks += [
            ("used_days_limit", F.col("used_days") <= 1000),
            ("weekly_use_count_limit", F.col("weekly_use_count") <= 50),
            ("user_count_limit", F.col("user_count") <= 10),
            ("days_to_expire_limit", F.col("days_to_expire").between(-365, 3650)),
        ]
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))


def validate_inventory(scoring_input: DataFrame, form_limits: bool = False) -> DataFrame:
    """Adds ``violations`` (array of rule names) and ``valid``."""
    return scoring_input.withColumn("violations", violations(form_limits)).withColumn(
        "valid", F.size("violations") == 0
    )


def canonicalize_columns(files: DataFrame, header_col: str = "header_line") -> DataFrame:
    """Canonical column list, missing required and extra headers of each upload.

    Splits the raw header, trims each cell, renames a legacy header only when
    its target is absent from the same header, and keeps known headers in
    header order, each once.
    """
    known = [h for h, _ in L.UPLOAD_HEADERS]
    raw = F.transform(F.split(F.col(header_col), ",", -1), lambda h: trim_ws(h))
    renamed = raw
    for legacy, target in L.LEGACY_HEADERS:
        renamed = F.transform(renamed, _rename_if_absent(raw, legacy, target))
    known_arr = F.array(*[F.lit(h) for h in known])
    columns = F.array_distinct(F.filter(renamed, lambda h: F.array_contains(known_arr, h)))
    missing = F.filter(F.array(*[F.lit(h) for h in L.REQUIRED_HEADERS]),
                       lambda h: ~F.array_contains(columns, h))
    extra = F.filter(renamed, lambda h: ~F.array_contains(known_arr, h))
    return files.select("upload_id", columns.alias("columns"), missing.alias("missing"), extra.alias("extra"))


def _rename_if_absent(raw: Column, legacy: str, target: str):
    has_target = F.array_contains(raw, target)

    def rename(h: Column) -> Column:
        return F.when((h == legacy) & ~has_target, F.lit(target)).otherwise(h)

    return rename


def cap_rows(rows: DataFrame, n: int = 500, key: str = "upload_id", order: str = "row_no") -> DataFrame:
    """Keep each list's ``n`` first rows by ``order``.

    Windowed per list; Spark pushes the limit into a per-partition
    ``WindowGroupLimit`` before the shuffle when n is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    w = Window.partitionBy(key).orderBy(order)
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def conform_feedback(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The current 17-column review-log layout, legacy rows included.

    Columns a row's layout lacks are NULL; extra columns are dropped.
    Conforming a conformed table changes nothing.
    """
    keep = keep if keep is not None else ["event_seq"]
    present = set(log.columns)
    cols = []
    for name in keep + L.FEEDBACK_COLUMNS:
        if name in present:
            cols.append(F.col(name))
        else:
            kind = "timestamp" if name == "timestamp" else "string"
            cols.append(F.lit(None).cast(kind).alias(name))
    return log.select(*cols)


def mask_profile_fields(fields: DataFrame) -> DataFrame:
    """Replace the values of the name and contact fields by fixed masks."""
    value = F.col("value")
    for field, mask in L.PROFILE_MASKS.items():
        value = F.when(F.col("field") == field, F.lit(mask)).otherwise(value)
    return fields.withColumn("value", value)


def redact_contacts(text: Column) -> Column:
    """Mask names, signatures, chat handles and mobile numbers in a text.

    Six ordered regex passes; a label and its colon stay and the rest of
    the line is masked. White space after a label may hold line breaks, so a
    label that ends its line masks the next line with text.
    """
    out = text
    for label, mask in L.REDACT_AFTER_COLON:
        out = F.regexp_replace(out, f"({regex_escape(label)}[：:]{WS_CLASS}*)([^\\n]+)", "$1" + mask)
    handles = "|".join(regex_escape(h) for h in L.REDACT_HANDLES)
    gap = "[：:" + WS_CLASS[1:-1] + "]*"
    out = F.regexp_replace(out, f"({handles})({gap})([^\\n\\r]*)", "$1$2" + L.REDACTION_MASK)
    return F.regexp_replace(out, L.MOBILE_PATTERN, L.REDACTION_MASK)


def audit_training_set(blueprints: DataFrame, max_ids: int = 10) -> DataFrame:
    """One row of counts of forbidden label sources and unknown labels.

    A single aggregation; the offending positions are the ``max_ids``
    smallest, kept as a bounded sorted array rather than collected.
    """
    rule_initial = F.coalesce(trim_ws("label_source") == L.FORBIDDEN_LABEL_SOURCE, F.lit(False))
    bad_cat = F.coalesce(~trim_ws("category").isin(L.CATEGORIES), F.lit(True))
    bad_risk = F.coalesce(~trim_ws("risk_label").isin(L.RISKS), F.lit(True))
    counts = blueprints.agg(
        F.count_if(rule_initial).alias("rule_initial_rows"),
        F.count_if(bad_cat).alias("bad_category_rows"),
        F.count_if(bad_risk).alias("bad_risk_rows"),
    )
    # The k smallest offending positions: a top-k (bounded per task), then
    # one row holding at most k values.
    first_ids = (
        blueprints.filter(rule_initial).select("position").orderBy("position").limit(max_ids)
        .agg(F.sort_array(F.collect_list("position")).alias("offending_positions"))
    )
    # Both sides hold exactly one row.
    return counts.crossJoin(first_ids).select(
        "rule_initial_rows",
        "bad_category_rows",
        "bad_risk_rows",
        F.coalesce("offending_positions", F.array().cast("array<bigint>")).alias("offending_positions"),
        ((F.col("rule_initial_rows") == 0) & (F.col("bad_category_rows") == 0)
         & (F.col("bad_risk_rows") == 0)).alias("passed"),
    )
