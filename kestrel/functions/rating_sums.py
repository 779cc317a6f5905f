"""Sums behind the correlations of many titles at once, for Arrow-batched tasks.

A task gets the ratings that some users gave to two blocks of titles.  Where users rated few
titles, each user's pairs of ratings are listed and added up.  Where they rated many, the six
sums are products of two matrices with the users as rows and a block's titles as columns.
Pickled by value so executors need only numpy and pyarrow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

#: Titles in a block, and users in the matrices at a time (8 MB each).
TITLES, USERS = 512, 2048
#: Pairs of ratings that are listed at a time; with more among ``USERS`` users, matrices are faster.
PAIRS = 1 << 20
SUMS = ("n", "sx", "sy", "sxx", "syy", "sxy")


def _listed(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], each: np.ndarray) -> np.ndarray:
    """The sums of all pairs of titles from (user, title, rating) in order of users, ``each`` user having so many in ``b``."""
    times = each[a[0]]
    left = np.repeat(np.arange(len(times)), times)
    right = np.arange(len(left)) + np.repeat((np.cumsum(each) - each)[a[0]] - (np.cumsum(times) - times), times)
    cell, x, y = a[1][left] * TITLES + b[1][right], a[2][left], b[2][right]
    return np.stack([np.bincount(cell, w, TITLES * TITLES).reshape(TITLES, TITLES) for w in (None, x, y, x * x, y * y, x * y)])


def _multiplied(*ratings: tuple[np.ndarray, ...]) -> np.ndarray:
    """The same sums as products of matrices."""
    sides = []
    for user, title, rating in ratings:
        seen, value = np.zeros((USERS, TITLES)), np.zeros((USERS, TITLES))
        seen[user, title], value[user, title] = 1, rating
        sides.append((seen, value))
    (seen_a, a), (seen_b, b) = sides
    return np.stack([x.T @ y for x, y in [(seen_a, seen_b), (a, seen_b), (seen_a, b), (a * a, seen_b), (seen_a, b * b), (a, b)]])


def pair_sums(rows: pa.Table) -> pa.Table:
    """Per pair of titles a < b in ``rows(low, high, user_id, title_id, rating)``: the users who rated both and their sums."""
    low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
    user, title, rating = (rows.column(c).to_numpy() for c in ("user_id", "title_id", "rating"))
    users = np.intersect1d(user[title // TITLES == low], user[title // TITLES == high])
    met = np.isin(user, users)
    user, title, rating = user[met], title[met], rating[met]
    first, last, place = title // TITLES == low, title // TITLES == high, np.searchsorted(users, user)
    sums = np.zeros((len(SUMS), TITLES, TITLES))
    for start in range(0, len(users), USERS):
        sides = []
        for side in (first, last):
            here = np.flatnonzero(side & (place >= start) & (place < start + USERS))
            here = here[np.argsort(place[here], kind="stable")]
            sides.append((place[here] - start, title[here] % TITLES, rating[here]))
        each = np.bincount(sides[1][0], minlength=USERS)
        listed = each[sides[0][0]].sum() <= PAIRS
        sums += _listed(*sides, each) if listed else _multiplied(*sides)
    i, j = np.nonzero(np.triu(sums[0], 1) if low == high else sums[0])
    return pa.table([pa.array(low * TITLES + i), pa.array(high * TITLES + j), *(pa.array(s[i, j]) for s in sums)], names=["a", "b", *SUMS])


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
