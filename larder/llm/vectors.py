"""Reading columns of embedding vectors, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(name: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(name, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return F.coalesce(finite, F.lit(False))


def matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch, all of one length, as rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)
