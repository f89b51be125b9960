"""Vector columns: which rows can be compared, and blocks of rows as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id and vector (doubles) of the rows that have an id and a vector of finite numbers."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col(id_col).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))


def matrix(lists: pa.Array) -> np.ndarray:
    """A list column whose rows are equally long, as a matrix."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), -1)
