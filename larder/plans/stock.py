"""Jobs that follow a dormitory's stock over time and judge how well lists and rules can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.functions.text import flag_from, null_if_token, trim_ws, truncate_to_int
from larder.operators import cleaning, scoring
from larder.operators.cleaning import UPLOAD_KEY
from larder.plans import sql_parts as P
from larder.plans import uploads
from larder.sources.tables import load

NO_DATE_DAYS = 90
NO_SHELF_LIFE_DAYS = 999
SPARE_DAYS = 14


def real_date(text: Column) -> Column:
    """The day that a ``yyyy-MM-dd`` text names, or null if there is no such day."""
    trimmed = trim_ws(text)
    return F.when(trimmed.rlike(r"^\d{4}-\d{2}-\d{2}$"), trimmed.try_cast("date"))


def score_dated_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule risk of each uploaded item, with the days to expiry counted from the day of upload.

    An item with a shelf life but no usable date gets 90 days, one without a
    shelf life 999.
    """
    rows = load(spark, tables_dir, "upload_rows")
    files = load(spark, tables_dir, "upload_files").select("upload_id", F.to_date("uploaded_at").alias("day"))
    dates = rows.select(*UPLOAD_KEY, real_date(F.col("expiry_date")).alias("expiry")).join(files, "upload_id")
    left = F.coalesce(F.datediff("expiry", "day"), F.lit(NO_DATE_DAYS))
    dated = uploads.scoring_input(spark, tables_dir).join(dates, UPLOAD_KEY).withColumn(
        "days_to_expire", F.when(F.col("has_shelf_life") == 0, F.lit(NO_SHELF_LIFE_DAYS)).otherwise(left))
    return scoring.with_days_left(scoring.with_rule_risk(dated)).select(
        *UPLOAD_KEY, "days_to_expire", "rule_risk", "estimated_remaining_days")


def _lists(spark: SparkSession, tables_dir: str, items: DataFrame) -> DataFrame:
    """The uploads of known dormitories that have at least one usable item."""
    files = load(spark, tables_dir, "upload_files").select("upload_id", "uploaded_at", "dorm_code")
    return files.filter("dorm_code is not null").join(items.select("upload_id"), "upload_id", "left_semi")


def _latest_lists(spark: SparkSession, tables_dir: str, items: DataFrame) -> DataFrame:
    """The last list of each dormitory."""
    return _lists(spark, tables_dir, items).groupBy("dorm_code").agg(
        F.max(F.struct("uploaded_at", "upload_id")).alias("last")).select("dorm_code", "last.*")


def restock_demand_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the items of every dormitory's latest list run out: items and dormitories by week and category."""
    items = scoring.with_rule_category(scoring.with_days_left(uploads.scoring_input(spark, tables_dir)))
    latest = _latest_lists(spark, tables_dir, items)
    empty_on = F.date_add(F.to_date("uploaded_at"), F.col("estimated_remaining_days"))
    return items.join(latest, "upload_id").groupBy(
        F.trunc(empty_on, "week").alias("week"), F.col("rule_category").alias("category")).agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("dorm_code").alias("dorms"))


def stock_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is new, gone, refilled, used or the same in each dormitory's list against the one before it.

    An item is known by its trimmed name; of a repeated name the first row counts.
    """
    items = uploads.scoring_input(spark, tables_dir).groupBy("upload_id", "item_name").agg(
        F.min_by("remaining_pct", "row_no").alias("pct"))
    order = Window.partitionBy("dorm_code").orderBy("uploaded_at", "upload_id")  # one narrow row per list
    lists = _lists(spark, tables_dir, items).withColumns({
        "previous_upload_id": F.lag("upload_id").over(order), "next_upload_id": F.lead("upload_id").over(order)})
    known = items.join(lists, "upload_id")
    now = known.select("upload_id", "item_name", "previous_upload_id", "dorm_code", F.col("pct").alias("remaining_pct"),
                       F.lit(None).cast("double").alias("previous_pct"))
    before = known.filter("next_upload_id is not null").select(
        F.col("next_upload_id").alias("upload_id"), "item_name", F.col("upload_id").alias("previous_upload_id"), "dorm_code",
        F.lit(None).cast("double").alias("remaining_pct"), F.col("pct").alias("previous_pct"))
    pct, old = F.col("remaining_pct"), F.col("previous_pct")
    change = (F.when(old.isNull(), "new").when(pct.isNull(), "gone").when(pct > old, "refilled")
              .when(pct < old, "used").otherwise("same"))
    return now.unionByName(before).groupBy("upload_id", "item_name", "previous_upload_id", "dorm_code").agg(
        F.max("previous_pct").alias("previous_pct"), F.max("remaining_pct").alias("remaining_pct")).withColumn("change", change)


def stock_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long stocks of each category last: the share that outlives a number of days (product-limit estimate).

    A stock begins when an item is new or refilled and ends when it is refilled or
    gone. One that has not ended counts for the days that it has been seen.
    """
    changes = stock_changes(spark, tables_dir).filter("change in ('new', 'refilled', 'gone')")
    lists = load(spark, tables_dir, "upload_files").select("upload_id", "uploaded_at")
    latest = _latest_lists(spark, tables_dir, uploads.scoring_input(spark, tables_dir)).select("dorm_code", F.to_date("uploaded_at").alias("seen"))
    order = Window.partitionBy("dorm_code", "item_name").orderBy("uploaded_at", "upload_id")  # the lists of one dormitory
    stocks = changes.join(lists, "upload_id").withColumn("ended_at", F.lead("uploaded_at").over(order)).filter("change <> 'gone'")
    first = scoring.with_rule_category(uploads.scoring_input(spark, tables_dir)).groupBy("upload_id", "item_name").agg(
        F.min_by("rule_category", "row_no").alias("category"))
    lived = stocks.join(first, ["upload_id", "item_name"]).join(latest, "dorm_code").select(
        "category", F.datediff(F.coalesce(F.to_date("ended_at"), "seen"), F.to_date("uploaded_at")).alias("days"), "ended_at")
    return survival(lived.select("category", "days", F.col("ended_at").isNotNull().alias("over")), "category")


def survival(lives: DataFrame, key: str) -> DataFrame:
    """Product-limit estimate per ``key`` of lives (key, days, over); lives that are not over are censored."""
    by_days = lives.groupBy(key, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("over").alias("ended"))
    order = Window.partitionBy(key).orderBy("days")  # one row a day of age
    at_risk = F.sum("n").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return by_days.withColumn("at_risk", at_risk).withColumn(
        "surviving", F.product(1 - F.col("ended") / F.col("at_risk")).over(order)).filter("ended > 0").select(
        key, "days", "at_risk", "ended", "surviving")


def borrow_before_buying(spark: SparkSession, tables_dir: str, spare_days: int = SPARE_DAYS) -> DataFrame:
    """For each item that needs restocking, the dormitory whose stock of it lasts longest beyond the day it runs out.

    Lenders must hold the item in good state, in a list from before that day, for
    at least ``spare_days`` more. An item's lenders are reduced to the best one
    of each upload day, and the best so far is carried along the days, so borrowers and lenders never form pairs.
    """
    items = uploads.scoring_input(spark, tables_dir)
    latest = _latest_lists(spark, tables_dir, items).select("upload_id", "dorm_code", F.to_date("uploaded_at").alias("day"))
    row = F.min_by(F.struct("rule_risk", "estimated_remaining_days"), "row_no").alias("s")
    held = scoring.with_days_left(scoring.with_rule_risk(items)).join(latest, "upload_id").groupBy(
        "dorm_code", "item_name", "day").agg(row).select("dorm_code", "item_name", "day", "s.*").withColumns({
            "days_left": F.col("estimated_remaining_days").cast("int"),
            "until": F.date_add("day", F.col("estimated_remaining_days").cast("int"))})
    needed = held.filter(F.col("rule_risk") == L.RESTOCK).select("dorm_code", "item_name", "days_left", F.col("until").alias("day"))
    # The smallest of (days before the epoch, name) lasts longest, and has the smallest name on ties.
    best = F.min(F.struct(F.datediff(F.lit("1970-01-01").cast("date"), "until").alias("end"), F.col("dorm_code").alias("lender")))
    offers = held.filter(F.col("rule_risk") == L.OK).groupBy("item_name", "day").agg(best.alias("offer"))
    days = offers.unionByName(needed.select("item_name", "day").distinct(), allowMissingColumns=True).groupBy("item_name", "day").agg(
        F.min("offer").alias("offer"))
    so_far = days.withColumn("offer", F.min("offer").over(Window.partitionBy("item_name").orderBy("day")))  # one row a day
    left = -F.col("offer.end") - F.datediff("day", F.lit("1970-01-01").cast("date"))
    enough = left >= spare_days
    return needed.join(so_far, ["item_name", "day"]).select(
        "dorm_code", "item_name", "days_left", F.when(enough, F.col("offer.lender")).alias("lender"),
        F.when(enough, left).cast("long").alias("spare_days"))


def upload_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded list and field: values that were missing, unreadable, out of range or usable."""
    rows = load(spark, tables_dir, "upload_rows").select("upload_id", *L.FEATURES).withColumns(cleaning.staged_numbers())
    in_range = {"used_days": lambda v: v >= 0, "remaining_pct": lambda v: v.between(0, 100),
                "weekly_use_count": lambda v: v >= 0, "user_count": lambda v: v >= 1}
    counts, reports = [F.count(F.lit(1)).alias("rows")], []
    for name in L.FEATURES:
        number = F.col(f"_num_{name}")
        if name in L.FLAG_FEATURES:
            unreadable = flag_from(F.col(name), number, -1) == -1
        else:
            number = number if name in L.DOUBLE_FEATURES else truncate_to_int(number)
            unreadable = number.isNull()
        missing = null_if_token(F.col(name)).isNull()
        wrong = ~in_range[name](number) if name in in_range else F.lit(False)
        kind = F.when(missing, "missing").when(unreadable, "unreadable").when(wrong, "out_of_range").otherwise("usable")
        kinds = ["missing", "unreadable", "out_of_range", "usable"]
        counts += [F.count_if(kind == k).alias(f"{name}_{k}") for k in kinds]
        reports.append(F.struct(F.lit(name).alias("field"), "rows", *[F.col(f"{name}_{k}").alias(k) for k in kinds]))
    return rows.groupBy("upload_id").agg(*counts).select("upload_id", F.explode(F.array(*reports)).alias("r")).select("upload_id", "r.*")


def backtest_rules_on_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the rules, and the predictions that were shown, match the risk that reviewers confirmed."""
    log = load(spark, tables_dir, "feedback_log").dropDuplicates(["event_seq"])
    verdict = trim_ws("risk_accepted")
    truth = F.when(verdict == L.ACCEPTED, F.col("predicted_risk")).when(verdict == L.REJECTED, trim_ws("corrected_risk"))
    typed = cleaning.coerce_columns(log.withColumn("true_risk", truth).filter(F.col("true_risk").isin(L.RISKS))).withColumn(
        "days_to_expire", F.when(F.col("has_shelf_life") == 0, F.lit(NO_SHELF_LIFE_DAYS)).otherwise(F.col("days_to_expire")))
    found = scoring.with_rule_risk(typed).groupBy("true_risk").agg(
        F.count(F.lit(1)).alias("reviewed"), F.count_if(F.col("predicted_risk") == F.col("true_risk")).alias("shown_right"),
        F.count_if(F.col("rule_risk") == F.col("true_risk")).alias("rules_right"))
    risks = spark.createDataFrame([(r,) for r in L.RISKS], "true_risk string")
    return risks.join(found, "true_risk", "left").fillna(0, ["reviewed", "shown_right", "rules_right"])


# SQL (DuckDB) stating what the jobs above return.

SCORE_DATED_UPLOADS_SQL = "WITH " + P.SCORING_INPUT.strip() + f""",
dates AS (SELECT DISTINCT r.upload_id, r.row_no, CAST(f.uploaded_at AS DATE) AS day,
  CASE WHEN regexp_full_match({P.trim('r.expiry_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST({P.trim('r.expiry_date')} AS DATE) END AS expiry
  FROM upload_rows r JOIN upload_files f USING (upload_id)),
dated AS (SELECT t.* EXCLUDE (days_to_expire), CASE WHEN has_shelf_life = 0 THEN 999 ELSE coalesce(expiry - day, 90) END
  AS days_to_expire FROM typed t JOIN dates USING (upload_id, row_no))
SELECT upload_id, row_no, days_to_expire, {P.rule_risk()} AS rule_risk, {P.days_left()} AS estimated_remaining_days FROM dated"""

RESTOCK_DEMAND_BY_WEEK_SQL = "WITH " + P.SCORING_INPUT.strip() + f""",
latest AS (SELECT DISTINCT ON (dorm_code) dorm_code, upload_id, uploaded_at FROM upload_files
  WHERE dorm_code IS NOT NULL AND upload_id IN (SELECT upload_id FROM typed) ORDER BY dorm_code, uploaded_at DESC, upload_id DESC)
SELECT CAST(date_trunc('week', CAST(uploaded_at AS DATE) + CAST({P.days_left()} AS INTEGER)) AS DATE) AS week,
  {P.fallback_category(P.item_text('item_name', 'description'))} AS category, count(*) AS items, count(DISTINCT dorm_code) AS dorms
FROM typed JOIN latest USING (upload_id) GROUP BY ALL"""

STOCK_CHANGES_SQL = "WITH " + P.SCORING_INPUT.strip() + """,
items AS (SELECT upload_id, item_name, arg_min(remaining_pct, row_no) AS pct FROM typed GROUP BY ALL),
lists AS (SELECT *, lag(upload_id) OVER (PARTITION BY dorm_code ORDER BY uploaded_at, upload_id) AS previous_upload_id
  FROM (SELECT DISTINCT upload_id, uploaded_at, dorm_code FROM upload_files)
  WHERE dorm_code IS NOT NULL AND upload_id IN (SELECT upload_id FROM items)),
names AS (SELECT l.upload_id, i.item_name FROM lists l JOIN items i ON i.upload_id IN (l.upload_id, l.previous_upload_id) GROUP BY ALL)
SELECT upload_id, item_name, previous_upload_id, dorm_code, b.pct AS previous_pct, a.pct AS remaining_pct,
  CASE WHEN b.pct IS NULL THEN 'new' WHEN a.pct IS NULL THEN 'gone' WHEN a.pct > b.pct THEN 'refilled'
       WHEN a.pct < b.pct THEN 'used' ELSE 'same' END AS change
FROM names JOIN lists USING (upload_id) LEFT JOIN items a USING (upload_id, item_name)
LEFT JOIN (SELECT upload_id AS previous_upload_id, item_name, pct FROM items) b USING (previous_upload_id, item_name)"""


STOCK_SURVIVAL_SQL = f"""WITH changes AS ({STOCK_CHANGES_SQL}),
{P.SCORING_INPUT.strip()},
events AS (SELECT c.*, f.uploaded_at, lead(f.uploaded_at) OVER (PARTITION BY dorm_code, item_name ORDER BY f.uploaded_at, upload_id) AS ended_at
  FROM changes c JOIN (SELECT DISTINCT upload_id, uploaded_at FROM upload_files) f USING (upload_id) WHERE change IN ('new', 'refilled', 'gone')),
latest AS (SELECT dorm_code, max(uploaded_at) AS seen FROM upload_files
  WHERE dorm_code IS NOT NULL AND upload_id IN (SELECT upload_id FROM typed) GROUP BY dorm_code),
firsts AS (SELECT DISTINCT ON (upload_id, item_name) upload_id, item_name, {P.fallback_category(P.item_text('item_name', 'description'))} AS category
  FROM typed ORDER BY upload_id, item_name, row_no),
lives AS (SELECT category, CAST(coalesce(ended_at, seen) AS DATE) - CAST(uploaded_at AS DATE) AS days, ended_at IS NOT NULL AS over
  FROM events JOIN latest USING (dorm_code) JOIN firsts USING (upload_id, item_name) WHERE change <> 'gone'),
ages AS (SELECT category, days, count(*) FILTER (WHERE over) AS ended FROM lives GROUP BY ALL HAVING ended > 0),
risks AS (SELECT a.*, (SELECT count(*) FROM lives l WHERE l.category = a.category AND l.days >= a.days) AS at_risk FROM ages a)
SELECT category, days, at_risk, ended, (SELECT product(1 - b.ended / b.at_risk) FROM risks b WHERE b.category = a.category AND b.days <= a.days) AS surviving
FROM risks a"""

BORROW_BEFORE_BUYING_SQL = "WITH " + P.SCORING_INPUT.strip() + f""",
latest AS (SELECT DISTINCT ON (dorm_code) dorm_code, upload_id, CAST(uploaded_at AS DATE) AS day FROM upload_files
  WHERE dorm_code IS NOT NULL AND upload_id IN (SELECT upload_id FROM typed) ORDER BY dorm_code, uploaded_at DESC, upload_id DESC),
held AS (SELECT DISTINCT ON (dorm_code, item_name) dorm_code, item_name, day, {P.rule_risk()} AS risk, CAST({P.days_left()} AS INTEGER) AS days_left
  FROM typed JOIN latest USING (upload_id) ORDER BY dorm_code, item_name, row_no),
pairs AS (SELECT b.dorm_code, b.item_name, b.days_left, l.dorm_code AS lender, (l.day + l.days_left) - (b.day + b.days_left) AS spare_days
  FROM held b LEFT JOIN held l ON l.item_name = b.item_name AND l.dorm_code <> b.dorm_code AND l.risk = '{L.OK}'
    AND l.day <= b.day + b.days_left AND l.day + l.days_left >= b.day + b.days_left + {SPARE_DAYS}
  WHERE b.risk = '{L.RESTOCK}')
SELECT DISTINCT ON (dorm_code, item_name) * FROM pairs ORDER BY dorm_code, item_name, spare_days DESC NULLS LAST, lender"""
