"""Balanced sampling, the stratified split, the leakage check and the approximate title count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from larder.operators import catalog, datasets
from larder.plans import catalog as catalog_plan


def test_leakage_hits_match_brute_force(spark, small):
    deduped = catalog_plan.dedup_titles(spark, small)
    terms = datasets.expand_terms(spark.read.parquet(f"{small}/holdout_terms.parquet"))
    got = {(r["source_id"], r["term"], r["category"]) for r in catalog.leakage_hits(deduped, terms).collect()}
    term_list = {r["term"] for r in terms.collect()}
    want = set()
    for r in deduped.select("source_id", "item_name", "category").collect():
        compact = (r["item_name"] or "").replace(" ", "")
        want |= {(r["source_id"], t, r["category"]) for t in term_list if t in compact}
    assert got == want


def test_approx_distinct_titles_close_to_exact(spark, small):
    approx = {r[0]: r[1] for r in catalog_plan.approx_distinct_titles(spark, small).collect()}
    mapped = catalog_plan.map_taxonomy(spark, small)
    exact = {r[0]: r[1] for r in mapped.groupBy("category").agg(
        F.countDistinct(catalog.title_key(F.col("title")))).collect()}
    assert approx.keys() == exact.keys()
    for cat, n in exact.items():
        assert abs(approx[cat] - n) <= 0.05 * n


def test_seeded_draw_matches_sql(spark, small):
    from tests.conftest import assert_same, duck

    got = catalog_plan.sample_balanced(spark, small, k=200, seed=42)
    assert_same(got, duck(small), catalog_plan.sample_balanced_sql(200, 42))


def test_stratified_split_matches_sql(spark, small):
    from tests.conftest import assert_same, duck

    got = catalog_plan.split_stratified(spark, small, k=200, e=50, seed=42)
    assert_same(got, duck(small), catalog_plan.split_stratified_sql(200, 50, 42))
    rows = [(r["dataset_split"], r["category"], r["source_id"]) for r in got.collect()]
    assert rows == sorted(rows)


def test_the_profile_reads_the_catalog_once(spark, small, capsys):
    catalog_plan.profile_splits(spark, small).explain()
    assert capsys.readouterr().out.count("catalog_lines.parquet") == 1


def test_only_lines_with_two_fields_and_a_title_are_parsed(spark):
    # Made-up lines; the last two are not valid UTF-8.
    lines = ["a,b,cd", " a , b ,c  d ", "a,b,c,d", "a,b,c", "a,b,\u3000c\t", "a,b,\U0001f600", "a,b,\U0001f600纸", "a,\u3000,cd", " ,b,cd",
             "a,,cd", ",b,cd", "a,b", "a,b,", "", None, "a\n,\nb,c\n,", ",,,,", "a b,c d, , x", ",,ab,cd"]
    raw = [None if x is None else x.encode() for x in lines] + [b"a,b,\xffc", b"\xff,b,cd"]
    df = spark.createDataFrame([*enumerate(raw)], "line_id int, line binary")
    parsed = catalog.parse_catalog_lines(df)
    assert {r["line_id"]: (r["level2"], r["level3"], r["title"]) for r in parsed.collect()} == {
        0: ("a", "b", "cd"), 1: ("a", "b", "c d"), 2: ("a", "b", "c,d"), 6: ("a", "b", "\U0001f600纸"), 15: ("a", "b", "c ,"),
        17: ("a b", "c d", ", x")}
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
