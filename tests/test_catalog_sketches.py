"""Catalog summaries against exact counts, added file by file. The lines are made up."""

from __future__ import annotations

import random

from larder.operators import sketches
from larder.plans import catalog


def test_summaries_answer_for_any_files(spark, tmp_path):
    draw, words = random.Random(4), [f"词{n}" for n in range(300)]
    titles = {f"f{n}": [" ".join([draw.choice(words[:60 * (n + 1)]) for _ in range(3)] + [f"N{draw.randrange(4000)}"] + ["Hot"] * (i % 40 == 0))
                        for i in range(3_000 + n * 1_500)] for n in range(4)}
    lines = spark.createDataFrame([(name, f"a,a@b,{title}".encode()) for name, rows in titles.items() for title in rows],
                                  "file_name string, line binary")
    store = f"{tmp_path}/store"
    sketches.add_files(lines.filter("file_name < 'f2'"), store)
    sketches.add_files(lines, store)
    stored = sketches.stored_summaries(spark, store)
    assert stored.count() == 4
    found = sketches.describe(stored, ["file_name"]).collect() + sketches.describe(stored).collect()
    some = sketches.describe(stored.filter("file_name in ('f1', 'f3')")).collect()
    sets = [(r, [r["file_name"]] if r["file_name"] else list(titles)) for r in found] + [(some[0], ["f1", "f3"])]
    assert len(sets) == 6
    for row, names in sets:
        own = [t.lower() for name in names for t in titles[name]]
        distinct = len({t.replace(" ", "") for t in own})
        assert row["titles"] == len(own) and abs(row["distinct_titles"] / distinct - 1) < 0.05
        share = {term: sum(term in t.split() for t in own) / len(own) for term in {t for title in own for t in title.split()}}
        assert row["frequent_terms"] == sorted({*row["frequent_terms"]})
        assert {t for t, s in share.items() if s >= 0.02} <= {*row["frequent_terms"]} <= {t for t, s in share.items() if s >= 0.01}


def test_given_catalog(spark, small, tmp_path):
    first = catalog.catalog_sketches(spark, small, f"{tmp_path}/store").collect()
    assert sum(r["titles"] for r in first if r["file_name"]) == [r["titles"] for r in first if not r["file_name"]][0]
    assert sum(r["titles"] for r in first) == 2 * catalog.ingest_catalog_lines(spark, small).count()
    again = catalog.catalog_sketches(spark, small, f"{tmp_path}/store").collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))


def test_a_summary_parses_its_lines_once_for_the_titles_and_once_for_the_terms(spark, small, capsys):
    lines = spark.read.parquet(f"{small}/catalog_lines.parquet").select("file_name", "line")
    sketches.summarize(lines).explain()
    assert capsys.readouterr().out.count("catalog_lines.parquet") == 1  # the titles are counted by then
