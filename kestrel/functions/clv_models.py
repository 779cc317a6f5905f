"""Purchase and spend models for customer lifetime value, as numpy functions.

BG/NBD (Fader, Hardie and Lee, Marketing Science 24(2), 2005) models repeat
purchases and drop-out; gamma-gamma (Fader, Hardie and Lee, Journal of
Marketing Research 42(4), 2005) models spend per purchase.  These functions
evaluate log-likelihoods, conditional expectations and count probabilities
for arrays of customers; Spark calls them inside Arrow-batched UDFs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.special import hyp2f1_series, lgamma


def bgnbd_loglik(params, x, t_x, big_t):
    """Per-customer BG/NBD log-likelihood for (frequency x, recency t_x, age T)."""
    r, alpha, a, b = params
    a1 = lgamma(r + x) - lgamma(r) + r * np.log(alpha)
    a2 = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    a3 = -(r + x) * np.log(alpha + big_t)
    a4 = np.log(a) - np.log(b + np.maximum(x, 1.0) - 1.0) - (r + x) * np.log(alpha + t_x)
    top = np.where(x > 0, np.maximum(a3, a4), a3)
    inner = np.exp(a3 - top) + np.where(x > 0, np.exp(a4 - top), 0.0)
    return a1 + a2 + np.log(inner) + top


def gamma_gamma_loglik(params, x, m):
    """Per-customer gamma-gamma log-likelihood for x purchases of mean value m."""
    p, q, v = params
    px = p * x
    return (lgamma(px + q) - lgamma(px) - lgamma(q) + q * np.log(v) + (px - 1) * np.log(m)
            + px * np.log(x) - (px + q) * np.log(x * m + v))


def bgnbd_expected(t, x, t_x, big_t, r, alpha, a, b):
    """Expected purchases in the next t periods given (x, t_x, T).

    Uses 2F1(r+x, b+x; a+b+x-1; z) = (1-z)^(a-1-r-x) 2F1(a+b-1-r, a-1; a+b+x-1; z),
    whose series stays short however large x is.  The formula has a gap at a = 1, which is
    bridged from both sides.
    """
    gap = 1e-5
    if abs(a - 1.0) < gap / 2:
        below, above = (bgnbd_expected(t, x, t_x, big_t, r, alpha, near, b) for near in (1.0 - gap, 1.0 + gap))
        return below + (above - below) * (a - 1.0 + gap) / (2 * gap)
    t, x, t_x, big_t = (np.asarray(v, dtype="float64") for v in (t, x, t_x, big_t))
    z = t / (alpha + big_t + t)
    c = a + b + x - 1.0
    hyp = hyp2f1_series(np.full_like(x, a + b - 1.0 - r), np.full_like(x, a - 1.0), c, z)
    head = (a + b + x - 1.0) / (a - 1.0) * (1.0 - (1.0 - z) ** (a - 1.0) * hyp)
    ratio = np.where(x > 0, a / (b + np.maximum(x, 1.0) - 1.0) * ((alpha + big_t) / (alpha + t_x)) ** (r + x), 0.0)
    out = head / (1.0 + ratio)
    return np.where(t > 0, out, 0.0)


def bgnbd_count_probability(k, big_t, r, alpha, a, b):
    """P(X(T) = k): the probability of k purchases in a period of length T."""
    k = np.asarray(k, dtype="float64")
    big_t = np.asarray(big_t, dtype="float64")

    def log_beta(u, v):
        return lgamma(u) + lgamma(v) - lgamma(u + v)

    def log_nb(j):
        return (lgamma(r + j) - lgamma(r) - lgamma(j + 1.0) + r * np.log(alpha / (alpha + big_t))
                + j * np.log(big_t / (alpha + big_t)))

    first = np.exp(log_beta(a, b + k) - log_beta(a, b) + log_nb(k))
    kmax = int(np.max(k)) if k.size else 0
    below = np.zeros_like(big_t)
    for j in range(kmax):
        below = below + np.where(j < k, np.exp(log_nb(np.full_like(big_t, float(j)))), 0.0)
    second = np.where(k > 0, np.exp(log_beta(a + 1.0, b + np.maximum(k, 1.0) - 1.0) - log_beta(a, b)) * (1.0 - below), 0.0)
    return first + second


def gamma_gamma_expected(x, m, p, q, v):
    """Expected spend per purchase: p (v + x m) / (p x + q - 1)."""
    return p * (v + x * m) / (p * x + q - 1.0)


@F.pandas_udf(T.DoubleType())
def expected_purchases_udf(t: pd.Series, x: pd.Series, t_x: pd.Series, big_t: pd.Series, r: pd.Series,
                           alpha: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    if len(t) == 0:
        return pd.Series([], dtype="float64")
    return pd.Series(bgnbd_expected(t.to_numpy(float), x.to_numpy(float), t_x.to_numpy(float),
                                    big_t.to_numpy(float), float(r.iloc[0]), float(alpha.iloc[0]),
                                    float(a.iloc[0]), float(b.iloc[0])))


@F.pandas_udf(T.DoubleType())
def count_probability_udf(k: pd.Series, big_t: pd.Series, r: pd.Series, alpha: pd.Series,
                          a: pd.Series, b: pd.Series) -> pd.Series:
    if len(k) == 0:
        return pd.Series([], dtype="float64")
    return pd.Series(bgnbd_count_probability(k.to_numpy(float), big_t.to_numpy(float), float(r.iloc[0]),
                                             float(alpha.iloc[0]), float(a.iloc[0]), float(b.iloc[0])))


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
