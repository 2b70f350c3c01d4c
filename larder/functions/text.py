"""Column expressions for cleaning free text and coercing typed-in values.

All functions take and return ``pyspark.sql.Column`` objects built from
built-in functions only, so they stay inside whole-stage code generation and
never leave the JVM. They are safe under ANSI mode: parsing goes through
pattern guards and ``try_cast`` rather than casts that throw.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import lexicon as L

# A regex character class matching one white-space character of ``L.WHITESPACE``. Its neighbours are written
# as ranges: a long list of single characters is slow to test on Chinese text.
WS_CLASS = r"[\u0009-\u000d\u001c-\u0020\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# A plain decimal with optional sign and exponent: what a spreadsheet cell or
# a CSV field holds when a user typed a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space, including U+3000 and tabs."""
    return F.btrim(col(c), F.lit(L.WHITESPACE))


def strip_all_ws(c: Column | str) -> Column:
    """Delete every white-space character."""
    return F.regexp_replace(col(c), WS_CLASS, "")


def collapse_ws(c: Column | str) -> Column:
    """Turn every run of white space into one ASCII space."""
    return F.regexp_replace(col(c), WS_CLASS + "+", " ")


def null_if_token(c: Column | str, tokens: list[str] = L.UPLOAD_NULL_TOKENS) -> Column:
    """Trim, then return NULL when the value is empty or a null-like token."""
    t = trim_ws(c)
    toks = sorted(set(tokens) | {""})
    return F.when(~F.lower(t).isin(toks), t)


def text_or_empty(c: Column | str, tokens: list[str] = L.CORE_NULL_TOKENS) -> Column:
    """Trim and turn NULL or a null-like token into the empty string."""
    return F.coalesce(null_if_token(c, tokens), F.lit(""))


def is_blank(c: Column | str, tokens: list[str] = L.UPLOAD_NULL_TOKENS) -> Column:
    """True when a value is NULL, empty after trimming, or a null-like token."""
    return null_if_token(c, tokens).isNull()


def parse_number(c: Column | str) -> Column:
    """Read a trimmed cell as a finite double, or NULL.

    Accepts an optionally signed decimal with optional exponent; full-width
    digits count as ASCII ones. Anything else, and infinite or NaN values,
    give NULL.
    """
    t = F.translate(trim_ws(c), FULLWIDTH_DIGITS, ASCII_DIGITS)
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def truncate_to_int(v: Column) -> Column:
    """Truncate a double toward zero into an int, NULL when out of range."""
    return F.when(v.between(INT_MIN, INT_MAX), v.cast("long").cast("int"))


def to_int(c: Column | str, default: int) -> Column:
    """Coerce a dirty cell to an int, truncating toward zero."""
    return F.coalesce(truncate_to_int(parse_number(c)), F.lit(default))


def to_double(c: Column | str, default: float) -> Column:
    """Coerce a dirty cell to a double."""
    return F.coalesce(parse_number(c), F.lit(float(default)))


def flag_from(c: Column | str, number: Column, default: int = 0) -> Column:
    """0 or 1 from words like yes/no/是/否, or from ``number`` (the cell parsed)."""
    t = F.lower(trim_ws(c))
    return (
        F.when(t.isin(L.TRUE_WORDS), F.lit(1))
        .when(t.isin(L.FALSE_WORDS), F.lit(0))
        .when(number.isNotNull(), F.when(number != 0, F.lit(1)).otherwise(F.lit(0)))
        .otherwise(F.lit(default))
    )


def to_flag(c: Column | str, default: int = 0) -> Column:
    """Coerce a dirty cell to 0 or 1 from words like yes/no/是/否 or numbers."""
    return flag_from(c, parse_number(c), default)


def contains_any(text: Column, words: list[str]) -> Column:
    """True when ``text`` contains any of ``words`` as a substring."""
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def first_match(text: Column, rules: list[tuple[str, list[str]]], default: Column | None = None) -> Column:
    """Label of the first (label, words) rule whose words occur in ``text``."""
    expr = None
    for label, words in rules:
        cond = contains_any(text, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(default) if default is not None else expr


def regex_escape(s: str) -> str:
    """Quote a literal for a Java regular expression."""
    return re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", s)
