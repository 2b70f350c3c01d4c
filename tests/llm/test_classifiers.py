"""Quality, toxicity and language models: held-out accuracy and odd rows. The words are made up for the tests."""

import random

import numpy as np
import pandas as pd
import pytest

from larder.llm import language, quality, toxicity
from larder.llm.hashing import segment_sums, word_hashes
from larder.llm.labels import held_out


def prose(seed: int, syllables: str, words: int = 40) -> str:
    r = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(r.choices(parts, k=r.randint(1, 3))) for _ in range(words)) + "."


EN, DE = "th er an in the of re st", "ung sch ein ver der ich keit zu"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs, labels = [], []
    for i in range(600):
        text, lang = (prose(i, DE), "de") if i % 3 == 0 else (prose(i, EN), "en")
        bad, toxic = i % 4 == 1, i % 5 == 2
        text = " ".join(f"{w}$$$" for w in text.split()) if bad else text
        docs.append((i, text + (" wugglesnort " if toxic else ""), lang, "x"))
        labels.append((i, int(not bad), int(toxic)))
    docs += [(None, "no id", "en", "x"), (1000, None, "en", "x"), (1001, "", None, "x"), (1002, "12 !", "en", "x"),
             (3, docs[3][1], "de", "x"), (1003, "th er an " * 60_000, "en", "x")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, score string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i: (lang, q, t) for (i, _, lang, _), (_, q, t) in zip(docs, labels)}


@pytest.mark.parametrize("score, column", [(quality.score_documents, 1), (toxicity.score_documents, 2)])
def test_held_out_labels_are_predicted(spark, tables, score, column):
    folder, truth = tables
    rows = score(spark, folder).collect()
    assert len(rows) == 606
    assert all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert 80 < len(held) < 160
    assert np.mean([r.predicted == truth[r.doc_id][column] for r in held]) > 0.97


def test_languages_and_texts_without_letters(spark, tables):
    folder, truth = tables
    rows = language.identify_languages(spark, folder).collect()
    assert len(rows) == 606
    assert all(r.lang_pred == truth[r.doc_id][0] for r in rows if r.held_out and r.doc_id in truth)
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id in (1000, 1001, 1002)} == {1000: "und", 1001: "und", 1002: "und"}


def test_models_without_labels_give_a_constant(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for score in (quality.score_documents, toxicity.score_documents):
        assert [r.score for r in score(spark, str(tmp_path)).collect()] == [0.5, 0.5]


def test_equal_words_have_equal_hashes_anywhere():
    hashes, offsets = word_hashes(["one two", "", "two, one"])
    assert offsets.tolist() == [0, 2, 2, 4]
    assert hashes.tolist() == [hashes[0], hashes[1], hashes[1], hashes[0]]
    assert segment_sums(np.ones(4), offsets).tolist() == [2, 0, 2]


def test_null_keys_are_not_held_out(spark):
    rows = spark.createDataFrame([(None,), (1,)], "k long").select(held_out("k", 1, 0).alias("h")).collect()
    assert [r.h for r in rows] == [False, True]


def test_quality_examples_are_made_from_a_block_of_texts_at_a_time():
    texts = ["a b " * 300_000, None, "c", "d " * 600_000, "e"]
    found = list(quality.training_bags(iter([pd.DataFrame({"text": texts, "label": [1, 0, 1, 0, 1]})]), quality.BITS))
    assert [list(frame["label"]) for frame in found] == [[1], [0, 1, 0], [1]]
    assert all(sum(shares) == pytest.approx(1, abs=1e-5) for frame in found for shares in frame["shares"] if len(shares))
