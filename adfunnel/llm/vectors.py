"""Columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_width(vectors: DataFrame, vector_col: str) -> int:
    """The most frequent length of the vectors, the longer one if two are equally
    frequent; 0 if there are none."""
    sizes = vectors.groupBy(F.size(vector_col).alias("width")).agg(F.count(F.lit(1)).alias("n"))
    best = sizes.where("width > 0").agg(F.max(F.struct("n", "width"))).first()[0]
    return best["width"] if best else 0


def finite_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the vectors that have ``width`` finite entries, and those
    vectors as rows of doubles."""
    fits = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(column), width), False))
    at = np.flatnonzero(fits)
    values = column.take(pa.array(at)).flatten().cast(pa.float64())
    rows = values.to_numpy(zero_copy_only=False).reshape(len(at), width)
    finite = np.isfinite(rows).all(axis=1)
    return at[finite], rows[finite]
