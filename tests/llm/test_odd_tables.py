"""Every corpus job on empty tables, and on odd rows beside columns that carry the jobs' own names.

All texts, pages and labels here are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import (
    decontamination, fingerprints, language, lines, near_duplicates, packing, quality, sharding, toxicity, warc,
)

PLAIN = "the quick brown fox jumps over the lazy dog and runs home to sleep until the next bright morning"
TABLES = {
    "documents": ("doc_id long, text string, lang string, source string, n_chars long", [
        *[(i, f"{PLAIN} {i}\n{PLAIN}", "en", "web", 100) for i in range(30)], (1, f"{PLAIN} 1\n{PLAIN}", "en", "web", 100),
        (None, PLAIN, None, None, None), (None, None, None, None, None), (None, None, None, None, None),
        (100, None, "en", "web", 0), (101, "", "en", "web", 0), (102, " \n\n ", "en", "web", 4), (103, "7 7 !!", "en", "web", 6),
        (104, "word " * 50_000, "en", "web", 250_000), (105, "漢" * 50_000, "zh", "web", 50_000), (106, "\x00😀 é\n" * 5, "en", "web", 25)]),
    "labels": ("doc_id long, quality int, toxic int", [
        *[(i, i % 2, i % 2) for i in range(30)], (None, None, None), (None, 1, 0), (100, None, 1)]),
    "benchmark": ("item_id long, text string", [(1, PLAIN), (2, PLAIN), (3, ""), (None, None), (4, "two words")]),
    "pages": ("page_id long, url string, html string", [
        (1, "http://a", "<p>a</p>"), (2, "http://b", "<p>a</p>"), (3, None, None), (4, "x\n y", ""), (None, None, None),
        (5, "http://c", "x" * 3_000_000)]),
}
TAKEN = ["key", "text_id", "_text_id", "bands", "line", "shard", "a", "b", "component", "class_id", "score", "size", "law",
         "slot", "held_out", "hash", "row", "tokens", "start", "length", "sequence_id", "offset", "seed", "label", "n", "value"]
ONE_ROW_PER_DOCUMENT = [sharding.shard_documents, quality.score_documents, near_duplicates.find_near_duplicates,
                        language.identify_languages, toxicity.score_documents, fingerprints.fingerprint_documents]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/empty/{name}.parquet")
        spark.createDataFrame(rows, schema).select("*", *[F.lit("taken").alias(c) for c in TAKEN]).write.parquet(
            f"{root}/odd/{name}.parquet")
    return root


@pytest.mark.parametrize("job", ONE_ROW_PER_DOCUMENT, ids=lambda job: job.__name__)
def test_one_row_for_each_document(spark, folders, job):
    assert job(spark, f"{folders}/empty").count() == 0
    found = job(spark, f"{folders}/odd").select("doc_id").collect()
    assert sorted(map(str, (r[0] for r in found))) == sorted(str(r[0]) for r in TABLES["documents"][1])


def test_packing_keeps_every_document(spark, folders):
    assert packing.pack_corpus(spark, f"{folders}/empty").count() == 0
    pieces = packing.pack_corpus(spark, f"{folders}/odd")
    assert pieces.filter("start = 0").count() == len(TABLES["documents"][1])


def test_archives_keep_every_page(spark, folders):
    assert warc.archive_pages(spark, f"{folders}/empty").count() == 0
    found = {r["page_id"]: r for r in warc.archive_pages(spark, f"{folders}/odd").collect()}
    assert set(found) == {r[0] for r in TABLES["pages"][1]}
    assert found[5]["payload_bytes"] == 3_000_000 and found[1]["refers_to"] == 2


@pytest.mark.parametrize("job", [lines.find_repeated_lines, decontamination.find_benchmark_passages, corpus_pipeline.run],
                         ids=lambda job: job.__name__)
def test_searches_and_pipeline(spark, folders, job):
    assert job(spark, f"{folders}/empty").count() == 0
    assert job(spark, f"{folders}/odd").count() > 0
