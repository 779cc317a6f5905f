"""Word and shingle hashes of whole texts, computed with numpy over Arrow buffers.

A word is a maximal run of characters other than space and the control characters
tab to carriage return.  Texts are cut into words and hashed without a Python loop
over words: the bytes of many texts are handled as one array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
#: Small chunks keep a worker small: each byte needs some 40 more while its text is cut.
CHUNK_BYTES = 1 << 18

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES * 2), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class WordChunk:
    """The words of the texts ``first_row`` .. of a batch; text i owns words cuts[i]:cuts[i + 1]."""
    first_row: int
    data: np.ndarray       # the bytes of the texts, one after another
    starts: np.ndarray     # first byte of each word in data
    ends: np.ndarray       # byte after each word
    hashes: np.ndarray     # 64-bit hash of each word
    cuts: np.ndarray       # word offsets of the texts


def _text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    return (np.frombuffer(body, dtype=np.uint8) if body else np.empty(0, np.uint8)), offsets


def word_chunks(column: pa.Array, lower: bool = False, gaps: np.ndarray = _IS_SPACE) -> Iterator[WordChunk]:
    """Cut the texts of a string column into hashed words, about ``CHUNK_BYTES`` at a time.

    A null counts as an empty text.  ``lower`` folds A-Z to a-z and nothing else.  ``gaps``
    tells for each byte value whether it stands between words.
    """
    if not len(column):
        return
    body, offsets = _text_buffers(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        data = body[offsets[row]:offsets[stop]]
        if lower:
            data = _LOWER[data]
        bounds = offsets[row:stop + 1] - offsets[row]
        n = len(data)
        edge = np.zeros(n + 1, dtype=bool)
        edge[bounds] = True
        solid = ~gaps[data]
        before = np.ones(n, dtype=bool)
        before[1:] = ~solid[:-1]
        after = np.ones(n, dtype=bool)
        after[:-1] = ~solid[1:]
        starts = np.flatnonzero(solid & (before | edge[:-1]))
        ends = np.flatnonzero(solid & (after | edge[1:])) + 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _power_table(_BASE, n), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, n + 1)[starts])
        yield WordChunk(row, data, starts, ends, hashes, np.searchsorted(starts, bounds))
        row = stop


def rolling_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` neighbouring words; empty when there are fewer."""
    if len(hashes) < k:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - k + 1, dtype=np.uint64)
    for j in range(k):
        out = out * np.uint64(_BASE) + hashes[j:len(hashes) - k + 1 + j]
    return mix(out)
