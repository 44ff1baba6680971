"""Embedding vectors as whole numbers, so that scores and distances are exact and the same on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, column: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: each component times ``scale``, rounded down, as a double.

    Rows without an id take no part, nor do those whose vector is null or holds
    a null, NaN or infinity.  Sums of products stay exact up to 2 ** 53, that
    is for scaled components of up to some millions.
    """
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    label = F.col("label") if "label" in rows.columns else F.lit(None)
    return rows.filter(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & ~odd).select(
        F.col("vec_id").cast("long").alias("vec_id"), label.cast("int").alias("label"),
        F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    values, sizes = np.asarray(column.flatten(), dtype=float), np.asarray(column.value_lengths(), dtype=int)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out
