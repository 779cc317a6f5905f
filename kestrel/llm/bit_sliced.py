"""Exact top-k search by inner product over a bit-sliced index.

The index of a block holds one bitmap for every bit of every attribute.  A query adds up
the bitmaps that its own bits select, so that all rows of the block are scored by a few
thousand operations on bitmaps, and reads the best rows off the sum from its highest bit
down.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.vectors import best_of_each, matrix, n_blocks, usable_vectors
from kestrel.sources.tables import read_table

ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 32_768, 1024
FOUND = "query_id long, vec_id long, score long"


class BitSlicedIndex:
    """Bitmaps of whole-number vectors: ``slices[b, d]`` has bit b of attribute d less its minimum."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.low = values.min(axis=0)
        above = values - self.low
        self.bits = max(1, int(above.max()).bit_length())
        self.top = (1 << self.bits) - 1
        self.slices = np.stack([self._pack((above >> b & 1).T) for b in range(self.bits)])
        self.all = self._pack(np.ones((1, self.n), dtype=np.uint8))[0]

    @staticmethod
    def _pack(rows: np.ndarray) -> np.ndarray:
        packed = np.packbits(rows.astype(np.uint8), axis=1, bitorder="little")
        return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)

    def score(self, query: np.ndarray) -> list[np.ndarray]:
        """The bitmaps of every row's inner product with ``query`` plus a constant that makes it non-negative.

        A negative factor adds the attribute's complement.  Three bitmaps of one weight
        become one of that weight and one of the next (a full adder) until one is left.
        """
        size, flip = np.abs(query), np.where(query < 0, ~np.uint64(0), np.uint64(0))
        waiting: dict[int, list[np.ndarray]] = {}
        for a in range(int(size.max()).bit_length() if len(size) else 0):
            chosen = np.flatnonzero(size >> a & 1)
            if len(chosen):
                for b in range(self.bits):
                    waiting.setdefault(a + b, []).append(self.slices[b, chosen] ^ flip[chosen, None])
        total, weight = [], 0
        while waiting:
            parts = waiting.pop(weight, [])
            rows = np.concatenate(parts) if parts else np.zeros((1, len(self.all)), dtype=np.uint64)
            while len(rows) > 1:
                k = max(1, len(rows) // 3)
                x, y = rows[:k], rows[k:2 * k]
                either = x ^ y
                if len(rows) == 2:
                    carry, rows = x & y, either
                else:
                    z = rows[2 * k:3 * k]
                    carry = (x & y) | (either & z)
                    rows = np.concatenate([either ^ z, rows[3 * k:]])
                waiting.setdefault(weight + 1, []).append(carry)
            total.append(rows[0])
            weight += 1
        return total

    def best(self, query: np.ndarray, k: int, without: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows surely among the ``k`` best, and the rows tied for what is left; never those in ``without``."""
        open_rows, chosen = self.all.copy(), np.zeros_like(self.all)
        for row in without:
            open_rows[row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        for bitmap in reversed(self.score(query)):
            high = open_rows & bitmap
            n = int(np.bitwise_count(high).sum())
            if n >= k:
                open_rows = high
            else:
                chosen |= high
                open_rows &= ~bitmap
                k -= n
        return self._rows(chosen), self._rows(open_rows)

    def _rows(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little")[:self.n])


def search_inner_product(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query: query_id, rank, vec_id, score.

    ``rows`` and ``queries`` are (vec_id, vector) with whole numbers; a query's own vec_id is
    no candidate, and ties go to the smaller vec_id.  Only vectors of equal length are
    compared.  Every block of queries meets every block of rows, whose index lives only as long as that meeting; products must fit in 62 bits.
    """
    across, down = n_blocks(rows, ROWS_PER_BLOCK), n_blocks(queries, QUERIES_PER_BLOCK)
    spread = lambda df, own, n, other, m: df.withColumns({
        "length": F.size("vector"),
        own: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))})

    def meet(block: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if block.num_rows and asked.num_rows:
            values, ids = matrix(block).astype(np.int64), block.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            values, ids = values[order], ids[order]
            index = BitSlicedIndex(values)
            for query, name in zip(matrix(asked).astype(np.int64), asked.column("vec_id").to_pylist()):
                own = np.arange(np.searchsorted(ids, name), np.searchsorted(ids, name, "right"))
                sure, tied = index.best(query, k, own)
                found = np.concatenate([sure, tied[:k - len(sure)]])       # rows are in order of vec_id
                out[0] += [name] * len(found)
                out[1] += ids[found].tolist()
                out[2] += (values[found] @ query).tolist()
        return pa.table({n: pa.array(v, pa.int64()) for n, v in zip(("query_id", "vec_id", "score"), out)})

    found = (spread(rows, "row_block", across, "query_block", down).groupBy("length", "row_block", "query_block")
             .cogroup(spread(queries, "query_block", down, "row_block", across).groupBy("length", "row_block", "query_block"))
             .applyInArrow(meet, FOUND))
    return best_of_each(found, k)


def top_products(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """For every ``every``-th embedding, the ``k`` others with the largest inner product in whole steps of 1 / ``scale``."""
    rows = usable_vectors(read_table(spark, data_dir, "embeddings"))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return search_inner_product(rows, rows.where(F.col("vec_id") % every == 0), k)
