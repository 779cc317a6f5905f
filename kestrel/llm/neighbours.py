"""Approximate nearest neighbours along shifted Hilbert curves.

A Hilbert curve lines up points so that neighbours on the line are close in space.  The
reverse fails at the curve's folds, so several curves are laid, each over another projection
and shift of the vectors.  A curve's keys are cut into ranges.  Queries are compared with their
own range on every curve first.  The last of the best found so far is then a floor: from the
ranges further along, only better rows come back.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.batches import with_computed
from kestrel.llm.vectors import best_of_each, matrix, usable_vectors
from kestrel.operators.ordering import materialize
from kestrel.sources.tables import read_table

CURVES, DIMENSIONS, BITS = 4, 8, 7
ROWS_PER_RANGE = 2048
#: Part of each curve that a query is compared with.  Vectors without clusters need about
#: this much for a recall of 0.9; clustered ones far less.
WINDOW_SHARE = 0.5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole numbers below 2 ** ``bits``.

    Each bit plane, from the highest, turns or mirrors the planes below it; the Gray code
    of the planes, read across dimensions, is the position.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for plane in range(bits - 1, 0, -1):
        below = (1 << plane) - 1
        for d in range(n):
            high = (x[d] >> plane & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[d]) & below)
            x[0] ^= np.where(high, below, swap)
            x[d] ^= swap
    for d in range(1, n):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for plane in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] >> plane & 1, (1 << plane) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for plane in range(bits - 1, -1, -1):
        for d in range(n):
            key = key << 1 | (x[d] >> plane & 1)
    return key


def _curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of unit vectors on one curve: a random projection, spread evenly over the grid and shifted."""
    rng = np.random.default_rng(1000 + curve)
    width = vectors.shape[1]
    seen = vectors @ rng.normal(size=(width, min(DIMENSIONS, width)))
    place = 0.5 + 0.5 * np.tanh(0.8 * seen)          # a projection of a unit vector is about standard normal
    cells = (place * 0.75 + rng.uniform(0, 0.25, seen.shape[1])) * (1 << BITS)
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS)


def nearest_by_cosine(rows: DataFrame, queries: DataFrame, k: int, curves: int = CURVES, share: float = WINDOW_SHARE) -> DataFrame:
    """The ``k`` nearest rows found for every query: query_id, rank, vec_id, score.

    ``rows(vec_id, vector)`` hold no zero vectors; ``queries`` (vec_id) names some of them.  A
    query's own vec_id is no candidate and ties go to the smaller vec_id.  Only vectors of equal
    length are compared.  The score is the cosine of the original vectors in double precision.

    Of many equal vectors only the ``k`` + 1 with the smallest ids can be among anyone's
    nearest, so the others are not compared, but they may ask like all rows.
    """
    def start():
        def compute(batch):
            table = pa.table({"vector": batch.column("vector")})
            lengths = batch.column("length").to_numpy()
            keys = np.zeros((len(lengths), curves), dtype=np.int64)
            for length in np.unique(lengths):
                own = lengths == length
                v = matrix(table.filter(pa.array(own)))
                v = v / np.abs(v).max(axis=1, keepdims=True)
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                keys[own] = np.stack([_curve_keys(v, c) for c in range(curves)], axis=1)
            return [keys.tolist()]
        return compute
    copies = Window.partitionBy("vector").orderBy("vec_id")
    offered = rows.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vector", F.lit(False).alias("asks"))
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").select("vec_id", "vector", F.lit(True).alias("asks"))
    keyed = materialize(with_computed(offered.unionByName(asked).withColumn("length", F.size("vector")), {"keys": T.ArrayType(T.LongType())}, start))
    ranges = max(1, math.ceil(keyed.count() / ROWS_PER_RANGE))

    def meet(block: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if block.num_rows and asked.num_rows:
            v, ids = matrix(block), block.column("vec_id").to_numpy()
            norms = np.sqrt((v * v).sum(axis=1))
            q, names = matrix(asked), asked.column("vec_id").to_numpy()
            q_norms = np.sqrt((q * q).sum(axis=1))
            rough = (q / q_norms[:, None]) @ (v / norms[:, None]).T
            rough[names[:, None] == ids[None, :]] = -np.inf
            enough = min(k, len(ids))
            floor, floor_id = asked.column("floor").to_numpy(), asked.column("floor_id").to_numpy()
            least = np.maximum(-np.partition(-rough, enough - 1, axis=1)[:, enough - 1], floor) - 1e-9
            for i, name in enumerate(names.tolist()):
                near = np.flatnonzero((rough[i] >= least[i]) & (rough[i] > -np.inf))
                score = (v[near] * q[i]).sum(axis=1) / (norms[near] * q_norms[i])
                better = (score > floor[i]) | ((score == floor[i]) & (ids[near] < floor_id[i]))
                near, score = near[better], score[better]
                best = np.lexsort((ids[near], -score))[:k]
                out[0] += [name] * len(best)
                out[1] += ids[near][best].tolist()
                out[2] += score[best].tolist()
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})

    lines = [materialize(keyed.select("vec_id", "vector", "length", "asks", F.col("keys")[curve].alias("key"))
                         .repartitionByRange(ranges, "length", "key", "vec_id").withColumn("range", F.spark_partition_id())) for curve in range(curves)]

    def search(line: DataFrame, asking: DataFrame) -> DataFrame:
        blocks = line.where("NOT asks").select("vec_id", "vector", "length", "range").groupBy("length", "range")
        asked = asking.select(*(F.col(c).alias(c) for c in ("vec_id", "vector", "length", "range", "floor", "floor_id")))     # columns of their own
        return blocks.cogroup(asked.groupBy("length", "range")).applyInArrow(
            meet, "query_id long, vec_id long, score double")

    no_floor = {"floor": F.lit(float("-inf")), "floor_id": F.lit(0).cast("long")}
    near = reduce(DataFrame.unionByName, [search(line, line.where("asks").withColumns(no_floor)) for line in lines])
    best = materialize(best_of_each(near.distinct(), k))
    for line in lines:
        # every length has a stretch of the line to itself, and the window stays within it
        stretch = line.groupBy("length").agg(F.min("range").alias("low"), F.max("range").alias("high"))
        wide = F.ceil(share * (F.col("high") - F.col("low") + 1)).cast("int")
        first = F.greatest(F.col("low"), F.least(F.col("range") - F.floor(wide / 2).cast("int"), F.col("high") + 1 - wide))
        floors = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"), F.col("vec_id").alias("floor_id"))
        others = F.array_remove(F.sequence(first, F.least("high", first + wide - 1)), F.col("range"))
        asking = (line.where("asks").join(stretch, "length").join(floors, "vec_id", "left")
                  .select("vec_id", "vector", "length", F.coalesce("floor", no_floor["floor"]).alias("floor"),
                          F.coalesce("floor_id", no_floor["floor_id"]).alias("floor_id"), F.explode(others).alias("range")))
        found = search(line, asking).unionByName(best.drop("rank"))
        best = materialize(best_of_each(found.distinct(), k))
    return best


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """For every ``every``-th embedding, the ``k`` others nearest by cosine, as found along the curves."""
    rows = usable_vectors(read_table(spark, data_dir, "embeddings"), zero=False)
    return nearest_by_cosine(rows, rows.where(F.col("vec_id") % every == 0).select("vec_id"), k)
