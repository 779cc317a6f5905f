"""Vectors checked for use, and blocks of them that meet blocks of queries."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ordering import materialize


def usable_vectors(table: DataFrame, vector: str = "embedding", zero: bool = True) -> DataFrame:
    """(vec_id, vector as doubles) of the rows that can be compared, stored.

    Left out are a null id or vector, an empty one, null or non-finite components, and unless
    ``zero`` vectors of zeros only.  Vectors of different lengths stay, each to meet its own length.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    if not zero:
        fine = fine & F.exists("vector", lambda x: x != 0)
    return materialize(rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & fine))


def n_blocks(rows: DataFrame, size: int) -> int:
    return max(1, math.ceil(rows.count() / size))


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """A column of equally long lists of doubles as a matrix."""
    flat = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def best_of_each(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every query in ``found(query_id, vec_id, score)``, ranked from 1; ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
