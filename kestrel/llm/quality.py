"""Quality rules on whole documents: repetition counts and bands of compressibility.

How far a text shrinks tells repetitive text (it shrinks too much) from text without any
structure, such as encoded data (it hardly shrinks).  What is usual depends on the length,
as a compressor first has to learn the text, so every length has a band of its own.  Each
fixed chunk of a document is judged like the whole: a long document may hide a bad half
behind a good one.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kestrel.llm.batches import with_computed
from kestrel.llm.words import WordChunk, rolling_hashes, word_chunks
from kestrel.sources.tables import read_table

WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
CHUNK_BYTES = 4096
#: Share of a document's bytes that may lie in chunks outside their band.
MOST_ODD_SHARE = 0.25
#: From so many bytes on, compressed size / size is between the two limits in ordinary text.
BANDS = [(0, 0.0, 9.0), (128, 0.40, 1.20), (256, 0.30, 0.95), (1024, 0.25, 0.80), (4096, 0.20, 0.72), (65536, 0.12, 0.70)]
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACE = b" \t\n\v\f\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def in_band(size: int, compressed: int) -> bool:
    _, low, high = BANDS[bisect_right(BANDS, size, key=lambda band: band[0]) - 1]
    return low * size <= compressed <= high * size


def repeated_words(hashes: np.ndarray) -> int:
    """How many words lie in a window of five words that the text holds twice or more."""
    windows = rolling_hashes(hashes, WINDOW_WORDS)
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    found = np.zeros(len(windows), dtype=bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    covered = np.zeros(len(hashes), dtype=bool)
    for i in range(WINDOW_WORDS):
        covered[i:i + len(found)] |= found
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def odd_share(text: bytes, compress) -> float:
    """Share of the bytes that lie in chunks whose compressibility is out of the ordinary."""
    parts = [text[at:at + CHUNK_BYTES] for at in range(0, len(text), CHUNK_BYTES)]
    return sum(len(p) for p in parts if not in_band(len(p), len(compress(p)))) / max(1, len(text))


def _count_chars(chunk: WordChunk, wanted: np.ndarray) -> np.ndarray:
    """Per text, the bytes for which ``wanted`` holds."""
    edges = np.append(chunk.starts, len(chunk.data))[chunk.cuts]      # what lies between two texts is no word
    return np.diff(np.concatenate([[0], np.cumsum(wanted)])[edges])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdicts for every row of ``docs(doc_id, text)``.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols (any of ``#*$%&|<>``),
    n_dup_lines, n_repeat_words, base_failed (fewer than 10 words, or over a fifth of them in
    repeated windows), kept, ratio (compressed size / size, null for an empty text) and odd_share.
    A document is kept if it passes the base rules and its size when compressed is ordinary, as
    a whole and in its chunks.

    A null text counts as empty and fails.  Every row is judged by itself, so repeated rows
    and null ids come back as they are; other columns are ignored.
    """
    def start():
        compress = zstandard.ZstdCompressor(level=3).compress

        def compute(batch: pa.RecordBatch) -> list:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            rows = []
            for chunk in word_chunks(batch.column("text")):
                solid = np.zeros(len(chunk.data) + 1, dtype=np.int8)
                solid[chunk.starts] = 1
                np.subtract.at(solid, chunk.ends, 1)
                first_bytes = (np.cumsum(solid[:-1]) > 0) & ((chunk.data & 0xC0) != 0x80)
                chars, symbols = _count_chars(chunk, first_bytes), _count_chars(chunk, _SYMBOL[chunk.data])
                for i, (a, b) in enumerate(zip(chunk.cuts[:-1].tolist(), chunk.cuts[1:].tolist())):
                    text, n = texts[chunk.first_row + i], b - a
                    repeated = repeated_words(chunk.hashes[a:b])
                    failed = n < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * n
                    size, odd = len(compress(text)), odd_share(text, compress)
                    rows.append((n, int(chars[i]), int(symbols[i]), repeated_lines(text), repeated, failed,
                                 not failed and in_band(len(text), size) and odd <= MOST_ODD_SHARE,
                                 size / len(text) if text else None, odd))
            return list(zip(*rows))
        return compute
    added = {name: T.LongType() for name in COUNTS} | {
        "base_failed": T.BooleanType(), "kept": T.BooleanType(), "ratio": T.DoubleType(), "odd_share": T.DoubleType()}
    return with_computed(docs.select("doc_id", "text"), added, start, ["doc_id"])


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return judge_quality(read_table(spark, data_dir, "documents"))
