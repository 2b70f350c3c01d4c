"""Drawing the rows that classifiers learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the table that is kept for measuring. Null keys do not."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def training_rows(docs: DataFrame, marks: DataFrame, label: str, max_marks: int) -> DataFrame:
    """The (text, label) rows of at most ``max_marks`` marked documents, the same on every run.

    The draw takes the smallest hashes of ``doc_id`` from the narrow ``marks``
    (doc_id, label), so the texts are read once and never shuffled. Rows
    without a text, label or doc_id are left out.
    """
    drawn = (marks.select("doc_id", F.col(label).alias("label")).dropna()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_marks))
    return (docs.select("doc_id", "text").filter(F.col("text").isNotNull())
            .join(F.broadcast(drawn), "doc_id").select("text", "label"))  # max_marks narrow rows at most


def collect_examples(frame: DataFrame) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray]:
    """Bring a bounded training set to the model: the arrays of each row, and the last column as labels.

    Arrow keeps the numbers packed, so thousands of documents take tens of megabytes.
    """
    rows: list[tuple[np.ndarray, ...]] = []
    table = frame.toArrow()
    for batch in table.to_batches():
        columns = []
        for column in batch.columns[:-1]:
            offsets = column.offsets.to_numpy()
            columns.append(np.split(column.flatten().to_numpy(zero_copy_only=False), offsets[1:-1] - offsets[0]))
        rows += zip(*columns) if len(batch) else []
    return rows, table.column(table.num_columns - 1).to_numpy()
