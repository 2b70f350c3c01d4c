"""Column expressions for risk rules, hybrid decisions, probabilities and text.

Every decision is a ``CASE WHEN`` chain or a higher-order array function
(``transform``, ``aggregate``), so scoring a table is one projection with no
Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.functions.text import truncate_to_int


def rule_risk(r: Column, w: Column, d: Column, shelf: Column, damaged: Column) -> Column:
    """Risk state from thresholds alone (remaining %, weekly uses, days to expiry)."""
    s = shelf == 1
    return (
        F.when((damaged == 1) | (s & (d <= 30)), F.lit(L.DANGER))
        .when((r <= 15) | ((w >= 7) & (r <= 25)), F.lit(L.RESTOCK))
        .when((r <= 40) | (s & (d <= 90)), F.lit(L.WATCH))
        .otherwise(F.lit(L.OK))
    )


def hybrid_risk(model: Column, r: Column, w: Column, d: Column, shelf: Column, damaged: Column) -> Column:
    """struct(risk, source): the forest's answer gated by expiry and stock rules."""
    s = shelf == 1
    x = damaged == 1
    rule = rule_risk(r, w, d, shelf, damaged)
    danger = model == F.lit(L.DANGER)

    def pick(risk: Column | str, source: str) -> Column:
        risk_col = F.lit(risk) if isinstance(risk, str) else risk
        return F.struct(risk_col.alias("risk"), F.lit(source).alias("source"))

    return (
        F.when(s & (d <= 30), pick(L.DANGER, L.SOURCE_HARD))
        .when(rule == L.RESTOCK, pick(L.RESTOCK, L.SOURCE_STOCK))
        .when(danger & s & (d <= 90), pick(L.DANGER, L.SOURCE_MODEL))
        .when(danger & x, pick(L.WATCH, L.SOURCE_DAMAGE_CAL))
        .when(danger, pick(L.WATCH, L.SOURCE_SAFETY_CAL))
        .otherwise(pick(F.coalesce(model, F.lit(L.OK)), L.SOURCE_MODEL))
    )


def days_left(u: Column, r: Column, w: Column) -> Column:
    """Estimated days until an item runs out, rounding half to even."""
    rc = F.least(F.greatest(r.cast("double"), F.lit(0.0)), F.lit(100.0))
    uu = u.cast("double")
    by_history = F.greatest(F.lit(0.0), F.bround(uu * 100.0 / F.greatest(F.lit(1.0), 100.0 - rc) - uu, 0))
    by_rate = F.greatest(F.lit(1.0), F.bround(rc / F.greatest(w, F.lit(0.5)), 0))
    value = (
        F.when(rc <= 0, F.lit(0.0))
        .when((uu > 0) & (rc < 100), by_history)
        .when(w > 0, by_rate)
        .otherwise(F.lit(30.0))
    )
    return truncate_to_int(value)


def _fill(template: str, **values: Column) -> Column:
    """Fill ``{name}`` slots of a sentence template with column values."""
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        if head:
            parts.append(F.lit(head))
        parts.append(values[name].cast("string"))
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


def advice(risk: Column, category: Column, n: Column) -> Column:
    """One advice sentence from risk state, category and days left."""
    return (
        F.when(risk == L.RESTOCK, _fill(L.ADVICE_RESTOCK, n=n))
        .when(risk == L.WATCH, _fill(L.ADVICE_WATCH, n=n))
        .when((risk == L.DANGER) & (category == L.ELEC), F.lit(L.ADVICE_DANGER_ELEC))
        .when(risk == L.DANGER, F.lit(L.ADVICE_DANGER))
        .otherwise(_fill(L.ADVICE_OK, n=n))
    )


def format_percent(r: Column) -> Column:
    """A percent with no decimals, rounding half to even."""
    return F.bround(r, 0).cast("long").cast("string")


def format_shortest(v: Column) -> Column:
    """A number in its shortest general form: 14.0 -> 14, 3.5 -> 3.5."""
    g = F.format_string("%.6g", v)
    plain = F.regexp_replace(g, r"\.?0+$", "")
    sci = F.regexp_replace(g, r"\.?0+e", "e")
    return F.when(g.contains("e"), sci).when(g.contains("."), plain).otherwise(g)


def risk_reasons(risk: Column, r: Column, w: Column, shelf: Column, d: Column, damaged: Column,
                 left: Column) -> Column:
    """One to three reason sentences for a risk state, in a fixed order."""
    s = shelf == 1
    x = damaged == 1
    pct = format_percent(r)
    weekly = format_shortest(w)

    def reasons(pairs: list[tuple[Column, Column]], default: str) -> Column:
        arr = F.array_compact(F.array(*[F.when(c, v) for c, v in pairs]))
        top = F.slice(arr, 1, 3)
        return F.when(F.size(top) > 0, top).otherwise(F.array(F.lit(default)))

    ok = reasons([
        (r >= 50, _fill(L.REASON_OK_STOCK, pct=pct)),
        (w <= 2, _fill(L.REASON_OK_FREQ, weekly=weekly)),
        (s & (d > 90), _fill(L.REASON_OK_EXPIRY, days=d)),
        (~x, F.lit(L.REASON_OK_INTACT)),
    ], L.REASON_OK_DEFAULT)
    watch = reasons([
        (r <= 40, _fill(L.REASON_WATCH_STOCK, pct=pct)),
        (w >= 4, _fill(L.REASON_WATCH_FREQ, weekly=weekly)),
        (s & (d > 30) & (d <= 90), _fill(L.REASON_WATCH_EXPIRY, days=d)),
        (left <= 14, _fill(L.REASON_WATCH_LEFT, left=left)),
    ], L.REASON_WATCH_DEFAULT)
    restock = reasons([
        (r <= 20, _fill(L.REASON_RESTOCK_STOCK, pct=pct)),
        (w >= 5, _fill(L.REASON_RESTOCK_FREQ, weekly=weekly)),
        (left <= 7, _fill(L.REASON_RESTOCK_LEFT, left=left)),
    ], L.REASON_RESTOCK_DEFAULT)
    danger = reasons([
        (x, F.lit(L.REASON_DANGER_DAMAGED)),
        (s & (d < 0), F.lit(L.REASON_DANGER_EXPIRED)),
        (s & (d >= 0) & (d <= 30), _fill(L.REASON_DANGER_NEAR, days=d)),
        (r <= 20, _fill(L.REASON_DANGER_STOCK, pct=pct)),
    ], L.REASON_DANGER_DEFAULT)
    return (
        F.when(risk == L.OK, ok)
        .when(risk == L.WATCH, watch)
        .when(risk == L.RESTOCK, restock)
        .otherwise(danger)
    )


def _label_index(labels: list[str], chosen: Column) -> Column:
    """0-based position of ``chosen`` in ``labels``; -1 when absent."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), chosen).cast("int") - 1


def _sum_except(p: Column, idx: Column) -> Column:
    """Sum of an array's values, left to right, skipping position ``idx``."""
    return F.aggregate(p, F.lit(0.0), lambda acc, x: acc + x) if idx is None else F.aggregate(
        F.transform(p, lambda x, i: F.when(i == idx, F.lit(0.0)).otherwise(x)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def rebalance_category(p: Column, chosen: Column, source: Column) -> Column:
    """Move probability to a rule-chosen category and rescale the others.

    Keyword choices get at least 0.90, fallback choices at least the top
    probability plus 0.01; model choices and empty vectors are unchanged.
    """
    idx = _label_index(L.CATEGORIES, chosen)
    chosen_p = F.coalesce(F.get(p, idx), F.lit(0.0))
    top = F.array_max(p)
    target = (
        F.when(source == "keyword", F.greatest(chosen_p, F.lit(0.90)))
        .otherwise(F.greatest(chosen_p, top + 0.01))
    )
    others = _sum_except(p, idx)
    scale = F.when(others > 0, (1.0 - target) / others).otherwise(F.lit(0.0))
    moved = F.transform(p, lambda x, i: F.when(i == idx, target).otherwise(x * scale))
    return F.when(source.isin("keyword", "fallback") & (F.size(p) > 0), moved).otherwise(p)


def calibrate_risk(p: Column, chosen: Column, source: Column) -> Column:
    """Set a rule-chosen risk to its source's confidence and rescale the rest."""
    conf = F.lit(L.DEFAULT_RULE_CONFIDENCE)
    for src, value in L.RULE_CONFIDENCE.items():
        conf = F.when(source == src, F.lit(value)).otherwise(conf)
    idx = _label_index(L.RISKS, chosen)
    others = _sum_except(p, idx)
    scale = (1.0 - conf) / others
    scaled = F.transform(
        p, lambda x, i: F.bround(F.when(i == idx, conf).otherwise(x * scale), 4)
    )
    even = F.transform(
        F.array(*[F.lit(x) for x in L.RISKS]),
        lambda lab: F.when(lab == chosen, conf).otherwise((1.0 - conf) / (len(L.RISKS) - 1)),
    )
    unchanged = (source == L.SOURCE_MODEL) | (F.size(p) == 0) | source.isNull()
    return F.when(unchanged, p).when(others > 0, scaled).otherwise(even)


def top_probability(p: Column) -> Column:
    """Largest probability, 0 for an empty vector."""
    return F.coalesce(F.array_max(p), F.lit(0.0))


def probability_map(labels: list[str], p: Column) -> Column:
    """label -> probability map for a vector in label order; empty when empty."""
    return F.when(F.size(p) == 0, F.create_map().cast("map<string,double>")).otherwise(
        F.map_from_arrays(F.slice(F.array(*[F.lit(x) for x in labels]), 1, F.size(p)), p)
    )
