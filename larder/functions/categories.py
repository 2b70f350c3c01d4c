"""Column expressions that assign item categories and risk labels from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.functions.text import contains_any, first_match, text_or_empty, trim_ws


def item_text(name: Column, description: Column) -> Column:
    """The text keyword rules read: name, one space, description; NULL as empty."""
    return F.concat(F.coalesce(name, F.lit("")), F.lit(" "), F.coalesce(description, F.lit("")))


def normalize_category(raw: Column, text: Column) -> Column:
    """Canonical category from a raw label, refined or replaced by keywords.

    Aliases map to their category; a canonical label other than 其他用品 stays;
    其他用品 is refined by list A; an empty or unknown label takes list B.
    """
    r = text_or_empty(raw)
    alias = F.lit(None).cast("string")
    for k, v in L.CATEGORY_ALIASES.items():
        alias = F.when(r == k, F.lit(v)).otherwise(alias)
    kept = [c for c in L.CATEGORIES if c != L.OTHER]
    return (
        F.when(alias.isNotNull(), alias)
        .when(r.isin(kept), r)
        .when(r == L.OTHER, first_match(text, L.REFINE_OTHER_RULES, F.lit(L.OTHER)))
        .otherwise(first_match(text, L.FALLBACK_RULES, F.lit(L.OTHER)))
    )


def fallback_category(text: Column) -> Column:
    """The category list B gives a text with no raw label."""
    return first_match(text, L.FALLBACK_RULES, F.lit(L.OTHER))


def keyword_category(text: Column) -> Column:
    """High-precision keyword category, or NULL when no keyword applies."""
    return (
        F.when(contains_any(text, L.UNKNOWN_ITEM_MARKERS), F.lit(L.OTHER))
        .otherwise(first_match(text, L.OVERRIDE_RULES, F.lit(None).cast("string")))
    )


def normalize_risk_label(judgment: Column) -> Column:
    """One of the four risk states from an interviewee's own judgment."""
    j = trim_ws(judgment)
    expr = F.when(j.isin(L.RISKS), j)
    for phrase, risk in L.JUDGMENT_TO_RISK.items():
        expr = expr.when(j == phrase, F.lit(risk))
    return expr.otherwise(F.lit(L.WATCH))


def category_or_null(c: Column) -> Column:
    """Trimmed value when it is one of the 7 categories, else NULL."""
    t = trim_ws(c)
    return F.when(t.isin(L.CATEGORIES), t)


def risk_or_null(c: Column) -> Column:
    """Trimmed value when it is one of the 4 risk states, else NULL."""
    t = trim_ws(c)
    return F.when(t.isin(L.RISKS), t)
