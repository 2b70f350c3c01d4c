"""Language identification: averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords, which are all runs of
three and four bytes that lie within one word and its borders, hashed into
buckets. A linear layer and a softmax turn the average into one probability
per language. Both layers are trained together by stochastic gradient descent.
A temperature and a rejection threshold are then fitted on texts that were not
trained on, so that a score means what it says.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.hashing import blocks, joined, mix, segment_sums, tokens
from larder.llm.labels import collect_examples, held_out, training_rows
from larder.sources.tables import load

BITS = 16
DIMENSIONS = 16
TRAINING_DOCUMENTS = 6_000
UNDETERMINED = "und"


def subwords(texts: list[str], bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all subwords of all texts, and the n + 1 offsets of the texts."""
    data, offsets = joined([text.lower() for text in texts])
    letters = np.zeros(len(data) + 4, np.uint32)  # all that is not part of a word is a border
    for start, end in [tokens(data)] if len(data) else []:
        inside = np.zeros(len(data) + 1, np.int8)
        inside[start] += 1
        inside[end] -= 1
        letters[: len(data)] = data * (np.cumsum(inside[:-1], dtype=np.int8) > 0)
    a, b, c, d = (letters[i: len(data) + i] for i in range(4))
    three = a | b << 8 | c << 16
    keys = np.stack([three, three | d << 24], axis=1)
    real = np.stack([(b > 0) & ((a > 0) | (c > 0)), (b > 0) & (c > 0)], axis=1)
    buckets = (mix(keys.astype(np.uint64)[real]) >> np.uint64(64 - bits)).astype(np.int64)
    counts = np.zeros(len(data) + 1, np.int64)
    np.cumsum(real.sum(axis=1), out=counts[1:])
    return buckets, counts[offsets]


@dataclass
class LanguageModel:
    """The languages in order, each bucket's share in their logits, and the calibration."""

    languages: list[str]
    logits: np.ndarray  # embedding x linear layer; averaging commutes with the linear layer
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def raw(self, texts: list[str]) -> np.ndarray:
        buckets, offsets = subwords(texts, int(np.log2(len(self.logits))))
        return segment_sums(self.logits[buckets], offsets) / np.maximum(np.diff(offsets), 1)[:, None] + self.bias

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The index of the likeliest language of each text, and its calibrated probability."""
        p = softmax(self.raw(texts) / self.temperature)
        return p.argmax(axis=1), p.max(axis=1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], bits: int = BITS, epochs: int = 4,
        rate: float = 2.0, wanted_precision: float = 0.99) -> LanguageModel:
    """Train on ``(buckets, shares)`` bags; each fifth one only calibrates.

    The temperature is the one with the least log loss. Scores below the
    lowest threshold that gives ``wanted_precision`` count as rejected.
    """
    languages = sorted(set(labels)) or [UNDETERMINED]
    target = np.array([languages.index(label) for label in labels], int)
    random = np.random.default_rng(7)
    embeddings = random.normal(0, 0.1, (1 << bits, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    layer[: len(languages)] += np.eye(*layer.shape)[: len(languages)]
    learned = np.array([i for i in range(len(bags)) if i % 5 or len(bags) < 50], int)
    steps = epochs * len(learned)
    for step in range(steps):
        if step % len(learned) == 0:
            order = random.permutation(learned)
        i = order[step % len(learned)]
        buckets, shares = bags[i]
        mean = shares @ embeddings[buckets]
        error = softmax(mean @ layer + bias)
        error[target[i]] -= 1
        error *= rate * (1 - step / steps)
        back = layer @ error
        layer -= np.outer(mean, error)
        bias -= 0.01 * error
        embeddings[buckets] -= shares[:, None] * back
    model = LanguageModel(languages, (embeddings @ layer).astype(np.float32), bias)
    kept = [i for i in range(len(bags)) if i not in set(learned.tolist())]
    if kept:
        raw = np.array([bags[i][1] @ model.logits[bags[i][0]] + bias for i in kept])
        truth = target[kept]
        loss = {t: -np.log(softmax(raw / t)[np.arange(len(kept)), truth] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
        model.temperature = float(min(loss, key=loss.get))
        p = softmax(raw / model.temperature)
        order = np.argsort(-p.max(axis=1))
        precision = np.cumsum((p.argmax(axis=1) == truth)[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(precision >= wanted_precision)
        model.reject_below = float(p.max(axis=1)[order[good[-1]]]) if len(good) and good[-1] + 1 < len(order) else 0.0
    return model


def train(rows: DataFrame, bits: int = BITS) -> LanguageModel:
    """Fit on the ``text`` and language ``label`` of a bounded set of rows."""

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = [(b[i:j]) for t in blocks(batch["text"]) for b, o in [subwords(t, bits)] for i, j in zip(o, o[1:])]
            found = [np.unique(b, return_counts=True) for b in cut]
            yield pd.DataFrame({"buckets": [b.astype(np.int32) for b, _ in found],
                                "shares": [(n / max(1, n.sum())).astype(np.float32) for _, n in found],
                                "label": batch["label"]})

    found, labels = collect_examples(rows.mapInPandas(bags, "buckets array<int>, shares array<float>, label string"))
    return fit(found, labels.tolist(), bits)


def language(text: str | Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``accepted`` for the whole text.

    Null texts and texts without a letter are ``und`` with score 0.
    ``accepted`` is false where the score is too low to be trusted.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)  # 256 KB per language at 16 bits
    column = F.col(text) if isinstance(text, str) else text

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(shared.value.languages, object)
        for batch in batches:
            found = [shared.value.predict(t) for t in blocks(batch)]
            best = np.concatenate([b for b, _ in found] or [np.zeros(0, int)])
            score = np.concatenate([s for _, s in found] or [np.zeros(0)])
            yield pd.DataFrame({"lang_pred": names[best], "score": score, "accepted": score >= shared.value.reject_below})

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return F.when(F.coalesce(column.rlike(r"\p{L}"), F.lit(False)), predict(column)).otherwise(unknown)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all of ``documents``, learning from two thirds of them.

    Returns doc_id, held_out (the third that was not learned from), lang_pred,
    score and accepted. Every row of the table gives one row.
    """
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    marks = docs.select("doc_id", "lang").filter(~held_out("doc_id", 3, 1))
    model = train(training_rows(docs, marks, "lang", TRAINING_DOCUMENTS))
    return docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), language("text", model).alias("_found")).select(
        "doc_id", "held_out", "_found.*")
