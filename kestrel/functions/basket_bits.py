"""Counting in how many baskets sets of items occur, for Arrow-batched tasks.

A block of baskets is a table of bits, with a row for each item and a column for each basket.
The baskets that hold a set are the bits that all its items' rows share.  Pickled by value so
executors need only numpy and pyarrow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

#: Baskets in a block; an item takes 2 kB there.
BASKETS = 1 << 14


def packer(n_items: int) -> Callable[[pa.Table], pa.Table]:
    """What turns the rows (place, number) of a block into its table of bits, ``n_items`` rows of ``width`` 64-bit words."""
    def pack(rows: pa.Table) -> pa.Table:
        place, number = (rows.column(c).to_numpy() for c in ("place", "number"))
        bits = np.zeros((n_items, int(place.max()) // 64 + 1), dtype=np.uint64)
        np.bitwise_or.at(bits, (number, place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
        return pa.table({"bits": pa.array([bits.tobytes()], pa.binary()), "width": pa.array([bits.shape[1]], pa.int32())})
    return pack


def count_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row (bits, width, chunk, asked) the baskets that hold each ``held`` of ``asked`` with each one of its ``others``."""
    for batch in batches:
        counts = []
        for bits, width, asked in zip(*(batch.column(c) for c in ("bits", "width", "asked"))):
            items = np.frombuffer(bits.as_buffer(), np.uint64).reshape(-1, width.as_py())
            found = []
            for one in asked.as_py():
                shared = np.bitwise_and.reduce(items[one["held"]], axis=0)
                found.append(np.bitwise_count(items[one["others"]] & shared).sum(axis=1, dtype=np.int64))
            counts.append(np.concatenate(found))
        yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(counts, pa.list_(pa.int64()))], names=["chunk", "counts"])


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
