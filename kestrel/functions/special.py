"""Vectorised special functions for numpy arrays (log-gamma, hypergeometric series).

Used inside Arrow-batched UDFs; they are pickled by value so executors need
only numpy.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import cloudpickle

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def lgamma(z: np.ndarray) -> np.ndarray:
    """log Gamma(z) for z > 0: shift by eight with the recurrence, then Stirling's series."""
    z = np.asarray(z, dtype="float64")
    shift = np.zeros_like(z)
    w = z.copy()
    for _ in range(8):
        shift += np.log(w)
        w = w + 1.0
    inv = 1.0 / w
    inv2 = inv * inv
    series = inv * (1.0 / 12 - inv2 * (1.0 / 360 - inv2 * (1.0 / 1260 - inv2 * (1.0 / 1680 - inv2 / 1188))))
    return (w - 0.5) * np.log(w) - w + _HALF_LOG_2PI + series - shift


def hyp2f1_series(a: np.ndarray, b: np.ndarray, c: np.ndarray, z: np.ndarray, max_terms: int = 5000) -> np.ndarray:
    """Gauss hypergeometric 2F1(a, b; c; z) for 0 <= z < 1 by its power series, element-wise.

    NaN where ``max_terms`` do not settle the sum, which takes z very near 1.
    """
    a, b, c, z = (np.asarray(v, dtype="float64") for v in (a, b, c, z))
    term = np.ones(np.broadcast(a, b, c, z).shape)
    total = term.copy()
    active = np.ones(term.shape, dtype=bool)
    for k in range(max_terms):
        term = np.where(active, term * (a + k) * (b + k) / ((c + k) * (k + 1.0)) * z, 0.0)
        total = total + term
        active = active & (np.abs(term) > 1e-17 * np.abs(total))
        if not active.any():
            break
    return np.where(active, np.nan, total)


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
