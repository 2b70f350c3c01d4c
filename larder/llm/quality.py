"""Document quality: logistic regression on hashed word n-grams.

A document is the bag of its words, symbol runs and pairs of neighbours, each
hashed into one of ``2 ** bits`` buckets and weighted by its share of the
document. The weights are learned by follow-the-regularised-leader updates,
which keep rare and useless buckets at exactly zero, and a document's score is
the sparse dot product of its shares with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.hashing import blocks, mix, segment_sums, word_hashes
from larder.llm.labels import collect_examples, held_out, training_rows
from larder.sources.tables import load

BITS = 20
TRAINING_DOCUMENTS = 12_000
KEEP_FROM = 0.3
SCALE = 10.0  # of the shares, so that one step moves a weight enough


@dataclass
class QualityModel:
    """One weight per bucket and the intercept."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        buckets, offsets = hashed_ngrams(texts, int(np.log2(len(self.weights))))
        shares = segment_sums(self.weights[buckets], offsets) / np.maximum(np.diff(offsets), 1)
        return 1 / (1 + np.exp(-np.clip(shares * SCALE + self.bias, -30, 30)))


def hashed_ngrams(texts: list[str], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and pairs of neighbouring words, and each text's offsets."""
    words, offsets = word_hashes(texts, symbols=True)
    shift = np.uint64(64 - bits)
    buckets = np.empty((len(words), 2), np.int64)
    buckets[:, 0] = words >> shift
    buckets[:, 1] = buckets[:, 0]
    if len(words) > 1:
        pairs = mix(words[:-1] + np.uint64(3) * words[1:]) >> shift
        pairs[words[:-1] == words[1:]] = 0  # a word that repeats itself is one feature, whatever the word
        inside = np.ones(len(pairs), bool)
        ends = offsets[1:-1] - 1
        inside[ends[(ends >= 0) & (ends < len(pairs))]] = False
        buckets[:-1, 1][inside] = pairs[inside]
    return buckets.ravel(), offsets * 2


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, bits: int = BITS, epochs: int = 3,
        alpha: float = 0.3, beta: float = 0.1, l1: float = 0.01, l2: float = 0.01) -> QualityModel:
    """Follow the regularised leader over ``(buckets, shares)`` bags and their 0/1 labels.

    Without bags of both labels the score is one constant, the share of good rows (0.5 without rows).
    """
    size = 1 << bits
    if not 0 < labels.sum() < len(labels):
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        return QualityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last bucket is the intercept

    def leader(at: np.ndarray) -> np.ndarray:
        held = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -held / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(labels)):
            buckets, shares = bags[i]
            at, x = np.append(buckets, size), np.append(shares * SCALE, 1.0)
            w = leader(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = leader(np.arange(size + 1))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def training_bags(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """The buckets and shares of each ``text``, and its ``label``; a block of texts at a time, as bags take more memory than texts."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in blocks(batch["text"]):
            buckets, offsets = hashed_ngrams(texts, bits)
            bags = [np.unique(buckets[i:j], return_counts=True) for i, j in zip(offsets, offsets[1:])]
            yield pd.DataFrame({"buckets": [b.astype(np.int32) for b, _ in bags],
                                "shares": [(n / max(1, n.sum())).astype(np.float32) for _, n in bags],
                                "label": labels[:len(texts)]})
            labels = labels[len(texts):]


def train(rows: DataFrame, bits: int = BITS) -> QualityModel:
    """Fit on the ``text`` and 0/1 ``label`` of a bounded set of rows."""
    return fit(*collect_examples(rows.mapInPandas(
        lambda batches: training_bags(batches, bits), "buckets array<int>, shares array<float>, label int")), bits)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """How likely the whole text is good, 0 to 1. Null and empty texts get the model's intercept."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)  # 4 MB at 20 bits

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.concatenate([shared.value.score(t) for t in blocks(batch)] or [np.zeros(0)]))

    return score(F.col(text) if isinstance(text, str) else text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all of ``documents`` with a model fitted on four fifths of the labelled ones.

    Returns doc_id, held_out (the fifth that was not learned from), score and
    predicted (1 from a score of 0.3). Every row of the table gives one row.
    """
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_on_labels(spark, docs, tables_dir)
    return docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"),
                       quality_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def train_on_labels(spark: SparkSession, docs: DataFrame, tables_dir: str,
                    max_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``max_documents`` of ``docs`` that table ``labels`` marks, without the held-out fifth."""
    marks = load(spark, tables_dir, "labels").filter(~held_out("doc_id", 5, 0))
    return train(training_rows(docs, marks, "quality", max_documents))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose score is below 0.3; all columns stay as they are."""
    model = train_on_labels(spark, docs, tables_dir)
    return docs.filter(quality_score("text", model) >= KEEP_FROM)
