"""Interview-sheet operators: phrase parsing and labelled samples.

Interview rows carry free-text cells (sequence, name, description, category,
time in use, remaining amount, frequency, users, shelf life, judgment,
notes). These operators add typed columns with the expressions in
``larder.functions.phrases`` and ``larder.functions.categories``; all are
narrow projections or filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.functions import phrases as P
from larder.functions.categories import (
    item_text,
    keyword_category,
    normalize_category,
    normalize_risk_label,
)
from larder.functions.text import is_blank, parse_number, trim_ws
from larder.operators.cleaning import redact_contacts

DEFAULT_AS_OF = dt.date(2026, 6, 9)


def _as_of(as_of: dt.date | Column | str) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def survey_text(df: DataFrame | None = None) -> Column:
    """Name + space + description of an interview row."""
    return item_text(F.col("item_name"), F.col("description"))


CELLS = {
    "used": "used_time_cell",
    "remaining": "remaining_cell",
    "frequency": "frequency_cell",
    "users": "users_cell",
    "shelf": "shelf_life_cell",
}


def with_parsed_features(survey: DataFrame, as_of: dt.date | Column | str = DEFAULT_AS_OF) -> DataFrame:
    """Adds the eight typed features, canonical category, keyword category and risk label.

    Two projections: the first stages each cell's cleaned text and number
    and the joined texts once per row; the second applies the rule chains to
    those columns.
    """
    staged: dict[str, Column] = {}
    for short, cell in CELLS.items():
        t, _ = P.stage(F.col(cell))
        staged[f"_{short}_t"] = t
    staged["_text"] = survey_text()
    staged["_damage"] = P.damage_text(F.col("item_name"), F.col("description"), F.col("remaining_cell"),
                                      F.col("shelf_life_cell"), F.col("notes_cell"))
    df = survey.withColumns(staged)
    df = df.withColumns({f"_{short}_n": parse_number(F.col(f"_{short}_t")) for short in CELLS})

    def tn(short: str) -> tuple[Column, Column]:
        return F.col(f"_{short}_t"), F.col(f"_{short}_n")

    has_shelf, days = P.shelf_life(*tn("shelf"), _as_of(as_of))
    text = F.col("_text")
    out = df.withColumns({
        "used_days": P.used_days(*tn("used")),
        "remaining_pct": P.remaining_pct(*tn("remaining")),
        "weekly_use_count": P.weekly_use(*tn("frequency")),
        "user_count": P.user_count(*tn("users")),
        "is_shared": P.is_shared(*tn("users")),
        "has_shelf_life": has_shelf,
        "days_to_expire": days,
        "is_damaged": P.damage_flag(F.col("_damage")),
        "category": normalize_category(F.col("category_cell"), text),
        "keyword_category": keyword_category(text),
        "risk_label": normalize_risk_label(F.col("judgment_cell")),
    })
    return out.drop(*staged.keys(), *[f"_{short}_n" for short in CELLS])


def redact_notes(survey: DataFrame) -> DataFrame:
    """Notes with names, signatures, handles and mobile numbers masked."""
    return survey.withColumn("notes", redact_contacts(F.col("notes_cell")))


def is_example_row() -> Column:
    """True for the sheet's example rows (sequence 示例 or name starting 示例)."""
    return F.coalesce(F.col("seq_cell").contains("示例"), F.lit(False)) | F.coalesce(
        trim_ws("item_name").startswith("示例"), F.lit(False)
    )


def interview_samples(survey: DataFrame, as_of: dt.date | Column | str = DEFAULT_AS_OF) -> DataFrame:
    """Labelled samples from interview rows.

    Drops blank-name and example rows; parses features; tags provenance.
    """
    kept = survey.filter(~is_blank(F.col("item_name"), L.CORE_NULL_TOKENS) & ~is_example_row())
    parsed = with_parsed_features(kept, as_of)
    return parsed.select(
        F.concat(F.lit("real_"), F.col("row_uid").cast("string")).alias("sample_id"),
        "row_uid",
        trim_ws("item_name").alias("item_name"),
        "description",
        "category",
        "risk_label",
        *L.FEATURES,
        F.lit(L.SOURCE_INTERVIEW).alias("source"),
        F.lit(L.LABEL_INTERVIEW).alias("label_source"),
        F.col("category_cell").alias("original_category"),
        F.col("judgment_cell").alias("original_user_judgment"),
    )
