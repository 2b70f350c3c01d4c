"""SQL fragments for the DuckDB SQL that states what some jobs return.

That SQL runs on DuckDB over the same tables, registered as views
under their names, and is compared with the Spark jobs in the tests. These
helpers spell the shared typing rules (trimming, null tokens, numbers,
flags) once, so each job's SQL reads as its rule.
"""

from __future__ import annotations

from larder.functions import lexicon as L


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


WS = quote(L.WHITESPACE)
NUMBER_RE = quote(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def trim(col: str) -> str:
    return f"trim({col}, {WS})"


def null_token(col: str, tokens: list[str] = L.UPLOAD_NULL_TOKENS) -> str:
    """Trimmed value, NULL when empty or a null-like token."""
    toks = ", ".join(quote(t) for t in sorted(set(tokens) | {""}))
    return f"CASE WHEN lower({trim(col)}) IN ({toks}) THEN NULL ELSE {trim(col)} END"


def number(col: str) -> str:
    """A cell as a finite double, or NULL."""
    t = f"translate({trim(col)}, '０１２３４５６７８９', '0123456789')"
    return (f"CASE WHEN regexp_full_match({t}, {NUMBER_RE}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def to_int(col: str, default: int) -> str:
    return f"coalesce(TRY_CAST(trunc({number(col)}) AS INTEGER), {default})"


def to_double(col: str, default: float) -> str:
    return f"coalesce({number(col)}, {float(default)})"


def to_flag(col: str) -> str:
    low = f"lower({trim(col)})"
    yes = ", ".join(quote(w) for w in L.TRUE_WORDS)
    no = ", ".join(quote(w) for w in L.FALSE_WORDS)
    return (f"CASE WHEN {low} IN ({yes}) THEN 1 WHEN {low} IN ({no}) THEN 0 "
            f"WHEN {number(col)} IS NOT NULL THEN CASE WHEN {number(col)} <> 0 THEN 1 ELSE 0 END ELSE 0 END")


def typed_features(prefix: str = "") -> str:
    """The eight typed feature columns of a dirty row, as a select list."""
    d = L.FEATURE_DEFAULTS
    parts = []
    for name in L.FEATURES:
        col = prefix + name
        if name in L.FLAG_FEATURES:
            parts.append(f"{to_flag(col)} AS {name}")
        elif name in L.DOUBLE_FEATURES:
            parts.append(f"{to_double(col, d[name])} AS {name}")
        else:
            parts.append(f"{to_int(col, d[name])} AS {name}")
    return ",\n  ".join(parts)


def in_list(values: list[str]) -> str:
    return ", ".join(quote(v) for v in values)


def contains_any(col: str, words: list[str]) -> str:
    return "(" + " OR ".join(f"contains({col}, {quote(w)})" for w in words) + ")"


def first_match(col: str, rules: list[tuple[str, list[str]]], default: str) -> str:
    whens = " ".join(f"WHEN {contains_any(col, words)} THEN {quote(label)}" for label, words in rules)
    return f"CASE {whens} ELSE {default} END"


def item_text(name: str, desc: str) -> str:
    return f"(coalesce({name}, '') || ' ' || coalesce({desc}, ''))"


def fallback_category(text: str) -> str:
    return first_match(text, L.FALLBACK_RULES, quote(L.OTHER))


def keyword_category(text: str) -> str:
    return (f"CASE WHEN {contains_any(text, L.UNKNOWN_ITEM_MARKERS)} THEN {quote(L.OTHER)} ELSE "
            f"{first_match(text, L.OVERRIDE_RULES, 'NULL')} END")


def normalize_category(raw: str, text: str) -> str:
    r = f"coalesce({null_token(raw, L.CORE_NULL_TOKENS)}, '')"
    aliases = " ".join(f"WHEN {r} = {quote(k)} THEN {quote(v)}" for k, v in L.CATEGORY_ALIASES.items())
    kept = in_list([c for c in L.CATEGORIES if c != L.OTHER])
    return (f"CASE {aliases} WHEN {r} IN ({kept}) THEN {r} "
            f"WHEN {r} = {quote(L.OTHER)} THEN {first_match(text, L.REFINE_OTHER_RULES, quote(L.OTHER))} "
            f"ELSE {fallback_category(text)} END")


def rule_risk(r: str = "remaining_pct", w: str = "weekly_use_count", d: str = "days_to_expire",
              s: str = "has_shelf_life", x: str = "is_damaged") -> str:
    return (f"CASE WHEN {x} = 1 OR ({s} = 1 AND {d} <= 30) THEN {quote(L.DANGER)} "
            f"WHEN {r} <= 15 OR ({w} >= 7 AND {r} <= 25) THEN {quote(L.RESTOCK)} "
            f"WHEN {r} <= 40 OR ({s} = 1 AND {d} <= 90) THEN {quote(L.WATCH)} ELSE {quote(L.OK)} END")


def days_left(u: str = "used_days", r: str = "remaining_pct", w: str = "weekly_use_count") -> str:
    rc = f"least(greatest({r}, 0.0), 100.0)"
    hist = f"greatest(0, round_even({u} * 100.0 / greatest(1.0, 100.0 - {rc}) - {u}, 0))"
    rate = f"greatest(1, round_even({rc} / greatest({w}, 0.5), 0))"
    return (f"CAST(CASE WHEN {rc} <= 0 THEN 0 WHEN {u} > 0 AND {rc} < 100 THEN {hist} "
            f"WHEN {w} > 0 THEN {rate} ELSE 30 END AS INTEGER)")


SCORING_INPUT = f"""
upload_rows_unique AS (SELECT DISTINCT * FROM upload_rows),
scoring_input AS (
  SELECT upload_id, row_no,
  {trim('item_name')} AS item_name,
  coalesce({null_token('description')}, '') AS description,
  {typed_features().replace(' AS days_to_expire', ' AS days_to_expire_raw')},
  CASE WHEN {trim('category_override')} IN ({in_list(L.CATEGORIES)}) THEN {trim('category_override')} END
    AS category_override
  FROM upload_rows_unique
  WHERE {null_token('item_name')} IS NOT NULL
),
typed AS (
  SELECT * EXCLUDE (days_to_expire_raw),
  CASE WHEN has_shelf_life = 0 THEN 999 ELSE days_to_expire_raw END AS days_to_expire
  FROM scoring_input
)"""


# RE2 pieces for the phrase parsers.
S = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in L.WHITESPACE) + "]*"
NUM = r"([0-9]+(?:\.[0-9]+)?)"


def text_or_empty(col: str) -> str:
    return f"coalesce({null_token(col, L.CORE_NULL_TOKENS)}, '')"


def _x(t: str, pattern: str, group: int = 1) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({t}, {quote(pattern)}, {group}), '') AS DOUBLE)"


def _m(t: str, pattern: str) -> str:
    return f"regexp_matches({t}, {quote(pattern)})"


def _int(expr: str, default: int) -> str:
    return f"coalesce(TRY_CAST(trunc({expr}) AS INTEGER), {default})"


def used_days(t: str) -> str:
    n = number(t)
    d = "([0-9]+)" + S
    return (f"CASE WHEN {t} = '' THEN 0 WHEN {n} IS NOT NULL THEN {_int(n, 0)} "
            f"WHEN {_m(t, d + '天')} THEN {_int(_x(t, d + '天'), 0)} "
            f"WHEN {_m(t, d + '周')} THEN {_int(_x(t, d + '周') + ' * 7', 0)} "
            f"WHEN {_m(t, d + '个?月')} THEN {_int(_x(t, d + '个?月') + ' * 30', 0)} "
            f"WHEN {contains_any(t, ['较久', '很久'])} THEN 120 WHEN contains({t}, '半年') THEN 180 "
            f"WHEN contains({t}, '一年') THEN 365 ELSE 0 END")


def remaining_pct(t: str) -> str:
    n = number(t)
    frac = "([0-9]+)" + S + "/" + S + "([0-9]+)"
    v = (f"CASE WHEN {t} = '' THEN 50.0 WHEN {n} IS NOT NULL THEN CASE WHEN {n} > 0 AND {n} <= 1 THEN {n} * 100 "
         f"ELSE {n} END "
         f"WHEN {_m(t, NUM + S + '%')} THEN {_x(t, NUM + S + '%')} "
         f"WHEN {_m(t, frac)} THEN {_x(t, frac, 1)} / greatest({_x(t, frac, 2)}, 1.0) * 100.0 "
         f"WHEN contains({t}, '半') THEN 50.0 WHEN contains({t}, '三分之一') THEN 33.0 "
         f"WHEN contains({t}, '三分之二') THEN 67.0 WHEN contains({t}, '四分之三') THEN 75.0 "
         f"WHEN contains({t}, '四分之一') THEN 25.0 "
         f"WHEN {contains_any(t, ['可继续', '仍可', '较多', '尚可', '充足'])} THEN 70.0 "
         f"WHEN {contains_any(t, ['较少', '不多', '快用完'])} OR {_m(t, '剩约?1')} THEN 20.0 "
         f"WHEN {_m(t, '剩约?[23]')} THEN 25.0 WHEN {_m(t, '剩约?[568]')} THEN 35.0 ELSE 50.0 END")
    return f"least(greatest({v}, 0.0), 100.0)"


def _period(t: str, period: str) -> tuple[str, str]:
    pattern = period + S + NUM + "(?:" + S + "[-~到]" + S + NUM + ")?" + S + "次"
    first = _x(t, pattern, 1)
    second = f"coalesce({_x(t, pattern, 2)}, {first})"
    return _m(t, pattern), f"(({first} + {second}) / 2.0)"


def weekly_use(t: str) -> str:
    n = number(t)
    whole = "^" + NUM + S + "次$"
    wk_hit, wk = _period(t, "每周")
    day_hit, day = _period(t, "每天")
    mo_hit, mo = _period(t, "每月")
    numerals = [("一", 1), ("二", 2), ("三", 3), ("四", 4), ("五", 5), ("六", 6), ("七", 7), ("八", 8), ("九", 9), ("十", 10)]
    nums = " ".join(f"WHEN contains({t}, '每周{c}次') THEN {v}.0 WHEN contains({t}, '每天{c}次') THEN {v * 7}.0"
                    for c, v in numerals)
    return (f"CASE WHEN {t} = '' THEN 1.0 WHEN {n} IS NOT NULL THEN {n} "
            f"WHEN {_m(t, whole)} THEN {_x(t, whole)} WHEN {wk_hit} THEN {wk} WHEN {day_hit} THEN {day} * 7 "
            f"{nums} WHEN contains({t}, '每天多次') THEN 14.0 WHEN contains({t}, '每天或隔天') THEN 5.0 "
            f"WHEN contains({t}, '每天') THEN 7.0 WHEN contains({t}, '隔天') THEN 3.5 "
            f"WHEN {contains_any(t, ['每周多次', '每周数次'])} THEN 3.0 WHEN {mo_hit} THEN {mo} / 4.0 "
            f"WHEN contains({t}, '每月') THEN 0.5 WHEN {contains_any(t, ['偶尔', '低频'])} THEN 0.5 ELSE 1.0 END")


def user_count(t: str) -> str:
    n = number(t)
    people = "([0-9]+)" + S + "人"
    return (f"CASE WHEN {n} IS NOT NULL THEN greatest(1, {_int(n, 1)}) "
            f"WHEN {_m(t, people)} THEN greatest(1, {_int(_x(t, people), 1)}) "
            f"WHEN {contains_any(t, ['全寝', '寝室', '宿舍'])} THEN 4 ELSE 1 END")


def is_shared(t: str) -> str:
    n = number(t)
    return (f"CASE WHEN {n} IS NOT NULL THEN CASE WHEN {n} > 0 THEN 1 ELSE 0 END "
            f"WHEN lower({t}) IN ({in_list(L.SHARED_TRUE_WORDS)}) THEN 1 "
            f"WHEN lower({t}) IN ({in_list(L.SHARED_FALSE_WORDS)}) THEN 0 "
            f"WHEN {contains_any(t, ['共用', '全寝', '寝室', '宿舍'])} THEN 1 ELSE 0 END")


SHELF_HINTS = ["需核对", "以包装", "注意", "有效期", "包装日期", "开封后", "建议", "个月内"]
DATE_RE = "([0-9]{4})[-/年]([0-9]{1,2})[-/月]([0-9]{1,2})"


def shelf_life(t: str, as_of: str) -> tuple[str, str]:
    n = number(t)
    none = f"({t} = '' OR {t} IN ('无', '无明显保质期压力', '0', '0.0'))"
    expiry = (f"TRY_CAST(regexp_extract({t}, {quote(DATE_RE)}, 1) || '-' || lpad(regexp_extract({t}, {quote(DATE_RE)}, 2), 2, '0')"
              f" || '-' || lpad(regexp_extract({t}, {quote(DATE_RE)}, 3), 2, '0') AS DATE)")
    months = "还有" + S + "([0-9]+)" + S + "个?月"
    days = (f"CASE WHEN {none} THEN 999 WHEN {_m(t, DATE_RE)} THEN coalesce(CAST(({expiry} - DATE {quote(as_of)}) AS INTEGER), 90) "
            f"WHEN {n} IS NOT NULL THEN {_int(n, 90)} "
            f"WHEN {contains_any(t, SHELF_HINTS)} THEN CASE WHEN {contains_any(t, ['12个月', '12 个月'])} THEN 365 ELSE 90 END "
            f"WHEN {_m(t, months)} THEN {_int(_x(t, months) + ' * 30', 90)} ELSE 90 END")
    return f"CASE WHEN {none} THEN 0 ELSE 1 END", days


def damage(*cols: str) -> str:
    parts = ", ".join(text_or_empty(c) for c in cols)
    ws = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in L.WHITESPACE) + "]"
    joined = f"regexp_replace(concat_ws(' ', {parts}), {quote(ws)}, '', 'g')"
    cond = " OR ".join(f"(contains({joined}, {quote(k)}) AND NOT {contains_any(joined, negs)})"
                       for k, negs in L.DAMAGE_NEGATIONS)
    return f"CASE WHEN {cond} THEN 1 ELSE 0 END"


def risk_label(col: str) -> str:
    j = trim(col)
    maps = " ".join(f"WHEN {j} = {quote(k)} THEN {quote(v)}" for k, v in L.JUDGMENT_TO_RISK.items())
    return f"CASE WHEN {j} IN ({in_list(L.RISKS)}) THEN {j} {maps} ELSE {quote(L.WATCH)} END"
