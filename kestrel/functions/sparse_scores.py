"""Scores between two blocks of sparse weight vectors, for Arrow-batched tasks.

Each task receives the (id, term, weight) rows of two blocks of items and
returns every item's best candidates from the other block.  Pickled by value
so executors need only numpy and pandas.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle


def rank_rows(row_ids: np.ndarray, col_ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """Best ``k`` positive entries per row of a score matrix, by rounded score then column id.

    A partial sort per row finds each row's k-th best rounded score; only
    entries at or above it (ties included) are sorted exactly.
    """
    key = np.round(scores, 10)
    key[scores <= 0] = -np.inf
    if key.shape[1] > k:
        kth = -np.partition(-key, k - 1, axis=1)[:, k - 1]
        keep = (key >= kth[:, None]) & (scores > 0)
    else:
        keep = scores > 0
    r, c = np.nonzero(keep)
    cand = pd.DataFrame({"movie_id": row_ids[r], "neighbour_id": col_ids[c], "score": scores[r, c],
                         "_key": key[r, c]})
    cand = cand.sort_values(["movie_id", "_key", "neighbour_id"], ascending=[True, False, True])
    return cand.groupby("movie_id", sort=False).head(k)


def block_product(left: pd.DataFrame, right: pd.DataFrame, chunk: int = 256, piece: int = 16384):
    """Dense score matrix left x right (films) from their sparse term weights."""
    l_codes, l_ids = pd.factorize(left["movie_id"])
    r_codes, r_ids = pd.factorize(right["movie_id"])
    shared = np.intersect1d(left["term"].unique(), right["term"].unique())
    scores = np.zeros((len(l_ids), len(r_ids)))
    if shared.size == 0:
        return np.asarray(l_ids), np.asarray(r_ids), scores
    lt = pd.Index(shared).get_indexer(left["term"])
    rt = pd.Index(shared).get_indexer(right["term"])
    lkeep, rkeep = lt >= 0, rt >= 0
    lrow, lterm, lw = l_codes[lkeep], lt[lkeep], left["weight"].to_numpy()[lkeep]
    rrow, rterm, rw = r_codes[rkeep], rt[rkeep], right["weight"].to_numpy()[rkeep]
    order = np.argsort(lrow, kind="stable")
    lrow, lterm, lw = lrow[order], lterm[order], lw[order]
    for c0 in range(0, len(r_ids), chunk):
        c1 = min(c0 + chunk, len(r_ids))
        sel = (rrow >= c0) & (rrow < c1)
        dense = np.zeros((shared.size, c1 - c0))
        dense[rterm[sel], rrow[sel] - c0] = rw[sel]
        for p0 in range(0, lrow.size, piece):
            rows = lrow[p0:p0 + piece]
            contrib = dense[lterm[p0:p0 + piece]]
            contrib *= lw[p0:p0 + piece, None]
            starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            scores[rows[starts], c0:c1] += np.add.reduceat(contrib, starts, axis=0)
    return np.asarray(l_ids), np.asarray(r_ids), scores


def pair_candidates(k: int):
    def score_pair(pdf: pd.DataFrame) -> pd.DataFrame:
        same_block = pdf["_bl"].iat[0] == pdf["_br"].iat[0]
        left = pdf[pdf["_side"] == 0]
        right = left if same_block else pdf[pdf["_side"] == 1]
        l_ids, r_ids, scores = block_product(left, right)
        if same_block:
            np.fill_diagonal(scores, 0.0)
            return rank_rows(l_ids, r_ids, scores, k)
        return pd.concat([rank_rows(l_ids, r_ids, scores, k), rank_rows(r_ids, l_ids, scores.T, k)])
    return score_pair


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
