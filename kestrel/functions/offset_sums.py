"""Sums that pass film offsets through the users who rated the films, for Arrow-batched tasks.

Pickled by value so executors need only numpy and pyarrow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def through_users(offsets: np.ndarray, penalty: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that adds up, per film, what its users' offsets become when the films' are ``offsets``.

    Its rows are users with a list ``films`` of positions in ``offsets``.  A user's offset is
    the sum over their films, divided by their number plus ``penalty``.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(offsets))
        for batch in batches:
            films = batch.column("films").flatten().to_numpy()
            sizes = batch.column("films").value_lengths().to_numpy()
            user = np.repeat(np.arange(len(sizes)), sizes)
            shares = np.bincount(user, offsets[films], len(sizes)) / (sizes + penalty)
            total += np.bincount(films, shares[user], len(offsets))
        film = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(film), pa.array(total[film])], names=["film", "amount"])
    return add_up


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
