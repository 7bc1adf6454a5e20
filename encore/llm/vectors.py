"""Vector columns: which rows can be searched, and their form as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(df: DataFrame, id_col: str, vector_col: str, keep: Column | None = None) -> DataFrame:
    """``id, vec, keep`` of the rows whose vector is not null and holds only finite numbers.

    ``keep`` marks rows by an expression over the table (null counts as false).
    """
    vector = F.col(vector_col)
    mark = F.coalesce(keep, F.lit(False)) if keep is not None else F.lit(False)
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (df.select(F.col(id_col).alias("id"), vector.alias("vec"), mark.alias("keep"), odd.alias("odd"))
            .where("vec IS NOT NULL AND NOT odd").drop("odd"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a list column as rows of doubles; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out
