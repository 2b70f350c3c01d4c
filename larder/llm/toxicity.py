"""Toxicity: a character n-gram classifier scaled by naive Bayes log-count ratios.

Each run of five characters that a text contains is a feature. Its scale is the
log ratio of how often toxic and other texts contain it, so that a rare insult
counts and common syllables do not. A logistic regression learns one weight per
scaled feature. Features are looked up by their exact characters, so a very
long text does not turn toxic through hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.hashing import blocks, segment_sums
from larder.llm.labels import collect_examples, held_out, training_rows
from larder.sources.tables import ensure_checkpoint_dir, load

LENGTH = 5
TRAINING_DOCUMENTS = 12_000
VOCABULARY = 20_000
TOXIC_FROM = 0.5


def char_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each run of five lower-case characters as a 60-bit key, and the n + 1 offsets of the texts."""
    lower = [text.lower() + "\n" * LENGTH for text in texts]  # so that no run spans two texts
    offsets = np.zeros(len(lower) + 1, np.int64)
    np.cumsum([len(text) for text in lower], out=offsets[1:])
    points = np.frombuffer("".join(lower).encode("utf-32-le", "replace"), np.uint32).astype(np.int64) & 0xFFF
    keys = points.copy()
    for i in range(1, LENGTH):
        keys[:-i] |= points[i:] << (12 * i)
    return keys, offsets


@dataclass
class ToxicityModel:
    """The known n-grams in ascending order, the weight of each, and the intercept."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)  # most n-grams of a text are not known: a cheap first look
        self.maybe[self._slot(self.ngrams)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys ^ (keys >> 19) ^ (keys >> 38)) & 0xFFFFF

    def found(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the known n-grams that each text has, each once, and the texts' offsets."""
        keys, offsets = char_ngrams(texts)
        at = np.flatnonzero(self.maybe[self._slot(keys)])
        index = np.minimum(np.searchsorted(self.ngrams, keys[at]), len(self.ngrams) - 1)
        real = self.ngrams[index] == keys[at]
        text = np.searchsorted(offsets, at[real], side="right") - 1
        once = np.unique(text * len(self.ngrams) + index[real])
        return once % len(self.ngrams), np.searchsorted(once // len(self.ngrams), np.arange(len(texts) + 1))

    def score(self, texts: list[str]) -> np.ndarray:
        if not len(self.ngrams):
            return np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        index, offsets = self.found(texts)
        return 1 / (1 + np.exp(-np.clip(segment_sums(self.weights[index], offsets) + self.bias, -30, 30)))


def fit(ngrams: np.ndarray, ratios: np.ndarray, bags: list[np.ndarray], labels: np.ndarray,
        steps: int = 300, rate: float = 0.1, l2: float = 1e-4) -> ToxicityModel:
    """Logistic regression on the features that each text has, scaled by their log-count ratios.

    Without texts of both labels the score is one constant, the share of toxic rows (0.5 without rows).
    """
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    bias = np.log(share / (1 - share))
    if not len(ngrams) or not 0 < labels.sum() < len(labels):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias)
    index = np.concatenate(bags).astype(np.int64)
    sizes = np.array([len(bag) for bag in bags])
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    weights = np.ones(len(ngrams)) * 0.1
    moments = np.zeros((2, len(ngrams) + 1))
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(segment_sums((weights * ratios)[index], offsets) + bias, -30, 30)))
        error = (p - labels) / len(labels)
        slope = np.append(np.bincount(index, np.repeat(error, sizes), len(ngrams)) * ratios + l2 * weights, error.sum())
        moments[0] += 0.1 * (slope - moments[0])
        moments[1] += 0.01 * (slope * slope - moments[1])
        move = rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    return ToxicityModel(ngrams, weights * ratios, float(bias))


def train(rows: DataFrame, vocabulary: int = VOCABULARY, least_texts: int = 5) -> ToxicityModel:
    """Fit on the ``text`` and 0/1 ``label`` of a bounded set of rows.

    The ``vocabulary`` features with the most telling counts are kept, out of
    those that ``least_texts`` texts have.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}  # two rows

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = {0: [np.zeros(0, np.int64)], 1: [np.zeros(0, np.int64)]}
            labels = iter(batch["label"])
            for texts in blocks(batch["text"]):
                found, offsets = char_ngrams(texts)
                for a, b in zip(offsets, offsets[1:]):
                    keys[next(labels)].append(np.unique(found[a:b]))
            for label, parts in keys.items():
                ngram, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pd.DataFrame({"ngram": ngram, "toxic": n * label, "clean": n * (1 - label)})

    toxic, clean = (F.col(c) for c in ("toxic", "clean"))
    ratio = (F.log((toxic + 1) / (sizes.get(1, 0) + 2)) - F.log((clean + 1) / (sizes.get(0, 0) + 2)))
    known = (rows.mapInPandas(counts, "ngram long, toxic long, clean long")
             .groupBy("ngram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter(toxic + clean >= least_texts).withColumn("ratio", ratio)
             .orderBy(F.desc(F.abs("ratio") * F.sqrt(toxic + clean)), "ngram").limit(vocabulary)
             .select("ngram", "ratio").toPandas().sort_values("ngram"))
    ngrams, ratios = known["ngram"].to_numpy(np.int64), known["ratio"].to_numpy(float)
    if not len(ngrams):
        return fit(ngrams, ratios, [], np.repeat([0, 1], [sizes.get(0, 0), sizes.get(1, 0)]))
    lookup = ToxicityModel(ngrams, ratios, 0.0)

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [index[a:b] for texts in blocks(batch["text"]) for index, o in [lookup.found(texts)]
                     for a, b in zip(o, o[1:])]
            yield pd.DataFrame({"bag": [bag.astype(np.int32) for bag in found], "label": batch["label"]})

    found, labels = collect_examples(rows.mapInPandas(bags, "bag array<int>, label int"))
    return fit(ngrams, ratios, [bag for bag, in found], labels)


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """How likely the whole text is toxic, 0 to 1. Null and empty texts get the model's intercept."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)  # 1.3 MB at 20,000 features

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.concatenate([shared.value.score(t) for t in blocks(batch)] or [np.zeros(0)]))

    return score(F.col(text) if isinstance(text, str) else text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all of ``documents`` with a model fitted on four fifths of the labelled ones.

    Returns doc_id, held_out (the fifth that was not learned from), score and
    predicted (1 from a score of 0.5). Every row of the table gives one row.
    """
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    marks = load(spark, tables_dir, "labels").filter(~held_out("doc_id", 5, 0))
    model = train(training_rows(docs, marks, "toxic", TRAINING_DOCUMENTS))
    return docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"),
                       toxicity_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
