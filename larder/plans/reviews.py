"""Jobs that set users' reviews against the models' scores and against time."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import lexicon as L
from larder.functions.text import trim_ws
from larder.operators.asof import latest_before
from larder.operators.cleaning import UPLOAD_KEY
from larder.operators.feedback import unique_events
from larder.plans import sql_parts as P
from larder.sources.tables import ensure_checkpoint_dir, load

SCORE_FIELDS = ["scored_at", "upload_id", "row_no", "model_version", "model_category", "forest_risk", "category_top_prob", "risk_top_prob"]
SHIFT_SCORE = 1.22  # a change this clear comes about by chance in one of ten steady series


def _top(probabilities: str) -> Column:
    """The largest number of an array, null and NaN left aside."""
    return F.array_max(F.filter(probabilities, lambda p: p.isNotNull() & ~F.isnan(p)))


def reviews_with_latest_score(reviews: DataFrame, scores: DataFrame, items: DataFrame) -> DataFrame:
    """Add to each review the newest score that its item (by trimmed name) had at the time of the review.

    Reviews without a time or a name, or from before the first score, get nulls.
    """
    named = items.select(*UPLOAD_KEY, trim_ws("item_name").alias("item_name"))
    known = scores.withColumns({"category_top_prob": _top("category_probs"), "risk_top_prob": _top("risk_probs")}).join(
        named, UPLOAD_KEY).filter("item_name is not null and scored_at is not null").select("item_name", F.struct(*SCORE_FIELDS).alias("score"))
    reviews = reviews.withColumn("item_name", trim_ws("item_name"))
    usable = F.col("timestamp").isNotNull() & F.coalesce(F.col("item_name") != "", F.lit(False))
    found = latest_before(reviews.filter(usable), known, "item_name", "timestamp", "score")
    return found.unionByName(reviews.filter(~usable), allowMissingColumns=True).select(*reviews.columns, "score.*")


def _reviews_with_scores(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    log = load(spark, tables_dir, "feedback_log").select("event_seq", "timestamp", "item_name", *columns)
    return reviews_with_latest_score(unique_events(log), load(spark, tables_dir, "model_scores"),
                                     load(spark, tables_dir, "upload_rows"))


def reviews_with_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review with the newest model score of its item at that moment, to trace complaints to model versions."""
    return _reviews_with_scores(spark, tables_dir).select(
        "event_seq", "timestamp", "item_name", "upload_id", "row_no", *[c for c in SCORE_FIELDS if c not in UPLOAD_KEY])


def fit_confidence(verdicts: DataFrame) -> DataFrame:
    """Learn how often answers with a ``stated`` probability are accepted, per ``task``.

    ``verdicts`` holds task, stated and accepted (true or false). The learned
    values never fall as the stated ones grow, and no other such values are
    closer to the verdicts. Verdicts are counted per stated value first, so the fit sees at most
    one row for each probability that the models give.
    """
    ensure_checkpoint_dir(verdicts.sparkSession)
    counted = verdicts.groupBy("task", "stated").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("accepted").alias("accepted")).withColumn(
        "share", F.col("accepted") / F.col("reviews")).checkpoint()
    points = VectorAssembler(inputCols=["stated"], outputCol="features").transform(counted)
    learned = []
    for task in sorted(row["task"] for row in counted.select("task").distinct().collect()):  # two tasks
        own = points.filter(F.col("task") == task)
        learned.append(IsotonicRegression(labelCol="share", weightCol="reviews", predictionCol="learned").fit(own).transform(own))
    result = learned[0] if learned else points.withColumn("learned", F.lit(None).cast("double"))
    for more in learned[1:]:
        result = result.union(more)
    return result.select("task", "stated", "reviews", "accepted", "learned")


def learned_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often users really accept a category or risk answer that a model gives with a stated probability."""
    reviews = _reviews_with_scores(spark, tables_dir, "predicted_category", "category_accepted", "predicted_risk", "risk_accepted")
    tasks = F.array(*[F.struct(F.lit(task).alias("task"), F.col(top).alias("stated"), trim_ws(verdict).alias("verdict"),
                               (F.col(shown) == F.col(model)).alias("same"))
                      for task, top, verdict, shown, model in (
                          ("category", "category_top_prob", "category_accepted", "predicted_category", "model_category"),
                          ("risk", "risk_top_prob", "risk_accepted", "predicted_risk", "forest_risk"))])
    rows = reviews.select(F.explode(tasks).alias("t")).select("t.*").filter(
        F.col("same") & F.col("stated").isNotNull() & F.col("verdict").isin(L.ACCEPTED, L.REJECTED))
    return fit_confidence(rows.select("task", "stated", (F.col("verdict") == L.ACCEPTED).alias("accepted")))


def rejection_shifts(weekly: DataFrame, key: str) -> DataFrame:
    """The week from which each ``key`` was rejected most clearly more often than before.

    ``weekly`` holds key, week, reviews and rejected. ``score`` compares the
    rejections after the change with those that a steady rate would give;
    ``shifted`` says whether that is more than chance.
    """
    order = Window.partitionBy(key).orderBy("week")  # one row a week
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(key)
    n, r, b, x = (F.col(c) for c in ("n", "r", "b", "x"))
    weeks = weekly.select(key, "week", F.sum("reviews").over(whole).alias("n"), F.sum("rejected").over(whole).alias("r"),
                          F.sum("reviews").over(before).alias("b"), F.sum("rejected").over(before).alias("x"))
    excess = F.when(b.isNotNull() & (r > 0) & (r < n), r * b - n * x)
    best = weeks.withColumn("excess", excess).groupBy(key).agg(
        F.max_by(F.struct("*"), F.struct("excess", -F.datediff("week", F.lit("1970-01-01").cast("date")))).alias("w"))
    there = F.col("w.excess").isNotNull()
    r, n, b, x, e = (F.col(f"w.{c}").cast("double") for c in ("r", "n", "b", "x", "excess"))
    return best.select(
        key, F.when(there, F.col("w.week")).alias("shift_week"), F.when(there, x / b).alias("rate_before"),
        F.when(there, (r - x) / (n - b)).alias("rate_after"), F.when(there, e / F.sqrt(n * r * (n - r))).alias("score"),
    ).withColumn("shifted", F.coalesce(F.col("score") > SHIFT_SCORE, F.lit(False)))


def acceptance_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per predicted category, the week from which users rejected it more often than before."""
    log = load(spark, tables_dir, "feedback_log").select("event_seq", "timestamp", "predicted_category", trim_ws("category_accepted").alias("verdict"))
    weekly = unique_events(log).filter((F.col("verdict") != "") & F.col("timestamp").isNotNull()).groupBy(
        "predicted_category", F.trunc(F.to_date("timestamp"), "week").alias("week")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("verdict") == L.REJECTED).alias("rejected"))
    return rejection_shifts(weekly, "predicted_category")


def archive_records(log: DataFrame, known: list[str]) -> DataFrame:
    """Keep every column of a log, known or not: event_seq, a JSON ``record``, and the ``unknown_fields`` that hold a value.

    ``read_field`` reads a field of the archive by its name.
    """
    columns = {name: F.col("`" + name.replace("`", "``") + "`") for name in log.columns}
    times = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    extra = [F.when(columns[name].isNotNull(), F.lit(name)) for name in sorted(log.columns) if name not in known]
    return unique_events(log).select("event_seq", F.to_json(F.struct(*columns.values()), times).alias("record"),
                                     F.array_compact(F.array(*extra)).cast("array<string>").alias("unknown_fields"))


def read_field(name: str, kind: str = "string", record: str = "record") -> Column:
    """A field of an archived record by its name, as the given type; null where the record lacks it."""
    quote = '"' if "'" in name else "'"  # a path cannot hold its own quotation mark
    return F.try_variant_get(F.try_parse_json(record), f"$[{quote}{name}{quote}]", kind)


def feedback_any_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review log as JSON records that keep columns of any layout, with the names of unknown ones."""
    return archive_records(load(spark, tables_dir, "feedback_log"), ["event_seq", *L.FEEDBACK_COLUMNS])


# SQL (DuckDB) stating what the jobs above return.

_REVIEWS = f"""WITH named AS (SELECT DISTINCT upload_id, row_no, {P.trim('item_name')} AS item_name FROM upload_rows),
scores AS (SELECT n.item_name, s.*,
  list_max(list_filter(category_probs, lambda p: NOT isnan(p))) AS category_top_prob,
  list_max(list_filter(risk_probs, lambda p: NOT isnan(p))) AS risk_top_prob
  FROM model_scores s JOIN named n USING (upload_id, row_no)),
log AS (SELECT DISTINCT ON (event_seq) * REPLACE ({P.trim('item_name')} AS item_name) FROM feedback_log),
ranked AS (SELECT l.*, s.* EXCLUDE (item_name), row_number() OVER (PARTITION BY event_seq
    ORDER BY s.scored_at DESC NULLS LAST, s.upload_id DESC, s.row_no DESC) AS nth
  FROM log l LEFT JOIN scores s ON l.item_name <> '' AND s.item_name = l.item_name AND s.scored_at <= l.timestamp)"""

REVIEWS_WITH_SCORES_SQL = _REVIEWS + """
SELECT event_seq, timestamp, item_name, upload_id, row_no, scored_at, model_version, model_category, forest_risk,
  category_top_prob, risk_top_prob FROM ranked WHERE nth = 1"""

# The best rising function, by its definition: the largest over all starts of the smallest over all ends of the mean between them.
LEARNED_CONFIDENCE_SQL = _REVIEWS + f""",
verdicts AS (
  SELECT 'category' AS task, category_top_prob AS stated, {P.trim('category_accepted')} AS verdict FROM ranked
  WHERE nth = 1 AND predicted_category = model_category
  UNION ALL SELECT 'risk', risk_top_prob, {P.trim('risk_accepted')} FROM ranked WHERE nth = 1 AND predicted_risk = forest_risk),
counted AS (SELECT task, stated, count(*) AS reviews, count(*) FILTER (WHERE verdict = '{L.ACCEPTED}') AS accepted
  FROM verdicts WHERE stated IS NOT NULL AND verdict IN ('{L.ACCEPTED}', '{L.REJECTED}') GROUP BY ALL),
sums AS (SELECT *, sum(reviews) OVER w AS n, sum(accepted) OVER w AS a, row_number() OVER w AS i FROM counted
  WINDOW w AS (PARTITION BY task ORDER BY stated)),
means AS (SELECT s.task, s.i AS first, e.i AS last, (e.a - s.a + s.accepted) / (e.n - s.n + s.reviews) AS mean
  FROM sums s JOIN sums e ON e.task = s.task AND e.i >= s.i),
lowest AS (SELECT task, first, last AS i, min(mean) OVER (PARTITION BY task, first ORDER BY last DESC) AS low FROM means)
SELECT c.task, stated, reviews, accepted, max(low) AS learned FROM sums c JOIN lowest l ON l.task = c.task AND l.i = c.i
GROUP BY ALL"""

ACCEPTANCE_SHIFTS_SQL = f"""
WITH log AS (SELECT DISTINCT ON (event_seq) *, {P.trim('category_accepted')} AS verdict FROM feedback_log),
weekly AS (SELECT predicted_category AS c, CAST(date_trunc('week', timestamp) AS DATE) AS week, count(*) AS n,
    count(*) FILTER (WHERE verdict = '{L.REJECTED}') AS r
  FROM log WHERE timestamp IS NOT NULL AND verdict <> '' GROUP BY ALL),
total AS (SELECT c, sum(n) AS n, sum(r) AS r FROM weekly GROUP BY c),
cuts AS (SELECT t.c, t.n, t.r, w.week, (SELECT sum(n) FROM weekly v WHERE v.c = t.c AND v.week < w.week) AS b,
    (SELECT sum(r) FROM weekly v WHERE v.c = t.c AND v.week < w.week) AS x FROM total t JOIN weekly w USING (c)),
best AS (SELECT DISTINCT ON (c) * FROM cuts WHERE b IS NOT NULL AND r > 0 AND r < n ORDER BY c, r * b - n * x DESC, week)
SELECT t.c AS predicted_category, week AS shift_week, x / b AS rate_before, (b2.r - x) / (b2.n - b) AS rate_after,
  (b2.r * b - b2.n * x) / sqrt(CAST(b2.n AS DOUBLE) * b2.r * (b2.n - b2.r)) AS score, coalesce(score > {SHIFT_SCORE}, false) AS shifted
FROM total t LEFT JOIN best b2 USING (c)"""
