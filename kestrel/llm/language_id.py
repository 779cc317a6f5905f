"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of equal length.  Filters two, three and four bytes wide slide
over a window, each keeps its strongest response, and a softmax turns these into language
probabilities; a text's are the mean over its windows.  The network is trained with numpy
on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.batches import with_computed
from kestrel.llm.words import _LOWER, _text_buffers
from kestrel.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS, LETTER_SIZE = 8, 8
#: Texts in the training sample, and the characters that each one gives.
SAMPLE_TEXTS, SAMPLE_CHARS = 4000, 600
NO_LANGUAGE = "und"


def byte_windows(column: pa.Array, limit: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text index, used length, bytes) of the windows of all texts, ``limit`` windows at a time; A-Z lower-cased, ends filled with 0."""
    body, offsets = _text_buffers(column)
    sizes = np.diff(offsets)
    n = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(n)), n)
    start = offsets[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * WINDOW
    used = np.minimum(WINDOW, offsets[1:][text] - start)
    for at in range(0, len(text), limit):
        cut = slice(at, at + limit)
        place = start[cut, None] + np.arange(WINDOW)
        inside = np.arange(WINDOW) < used[cut, None]
        yield text[cut], used[cut], np.where(inside, _LOWER[body[np.where(inside, place, 0)]], 0).astype(np.uint8)


class ByteNetwork:
    """Letter vectors, filters of several widths, max pooling and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.letters = rng.normal(0, 0.5, (256, LETTER_SIZE)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w * LETTER_SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = np.zeros((len(WIDTHS) * FILTERS, len(languages)), dtype=np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, passes: int = 4, batch: int = 64, rate: float = 0.01) -> None:
        """Minimise cross-entropy with Adam; a pooled filter passes its gradient to the spot of its maximum."""
        weights = [self.letters, *self.filters, self.out, self.bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        rng, step = np.random.default_rng(2), 0
        for _ in range(passes):
            for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
                x, step = windows[rows], step + 1
                spots, pooled, views = [], [], []
                seen = self.letters[x]
                for width, f in zip(WIDTHS, self.filters):
                    view = np.concatenate([seen[:, j:WINDOW - width + 1 + j] for j in range(width)], axis=2)
                    response = view @ f
                    spot = response.argmax(axis=1)
                    spots.append(spot)
                    views.append(view)
                    pooled.append(np.take_along_axis(response, spot[:, None], axis=1)[:, 0])
                hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
                error = _softmax(hidden @ self.out + self.bias)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out.T) * (hidden > 0)
                letters, filters = np.zeros_like(self.letters), []
                row = np.arange(len(rows))[:, None]
                for i, (width, f) in enumerate(zip(WIDTHS, self.filters)):
                    part = back[:, i * FILTERS:(i + 1) * FILTERS]
                    at = views[i][row, spots[i]]                       # rows x filters x inputs
                    filters.append(np.einsum("nfi,nf->if", at, part))
                    down = (part[:, :, None] * f.T).reshape(len(rows), FILTERS, width, LETTER_SIZE)
                    for j in range(width):
                        np.add.at(letters, x[row, spots[i] + j], down[:, :, j])
                for w, g, m, s in zip(weights, [letters, *filters, hidden.T @ error, error.sum(axis=0)], means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What a pair of bytes adds to every filter that starts at it, and to those that started two bytes before.

        A convolution over letter vectors is a sum over bytes, so it can be looked up.
        """
        part = [[self.letters @ f[j * LETTER_SIZE:(j + 1) * LETTER_SIZE] for j in range(w)] for w, f in zip(WIDTHS, self.filters)]
        first = np.concatenate([p[0][:, None] + p[1][None, :] for p in part], axis=2).reshape(65536, -1)
        zero = np.zeros((256, FILTERS), dtype=np.float32)
        third = np.concatenate([(p[2] if len(p) > 2 else zero)[:, None] + (p[3] if len(p) > 3 else zero)[None, :] for p in part], axis=2)
        return first, third.reshape(65536, -1)

    def predict(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Language probabilities of each window."""
        first, third = tables
        pooled = np.empty((len(windows), len(WIDTHS) * FILTERS), dtype=np.float32)
        for at in range(0, len(windows), 64):                          # small enough for the processor's cache
            x = windows[at:at + 64].astype(np.uint16)
            pairs = x[:, :-1] << 8 | x[:, 1:]
            pooled[at:at + 64] = (first[pairs[:, :-2]] + third[pairs[:, 2:]]).max(axis=1)
        return _softmax(np.maximum(pooled, 0) @ self.out + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(labelled: DataFrame, sample: int = SAMPLE_TEXTS) -> ByteNetwork | None:
    """A network fitted on ``labelled(doc_id, text, lang)``; None when no text has letters and a label.

    The sample is ``sample`` texts picked by a hash, each with a stretch of SAMPLE_CHARS from
    a hashed place, so its size does not depend on the table's.
    """
    at = 1 + F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1)))
    rows = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select(F.xxhash64("doc_id").alias("pick"), "lang", F.substring("text", at.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")))
    # twice the sample lies below this hash, so that tasks do not each send a whole sample to the driver
    share = min(1.0, 2 * sample / max(1, rows.count()))
    highest = min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))
    rows = rows.where(F.col("pick") <= highest).orderBy("pick", "lang", "text").limit(sample).collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    index, _, windows = next(byte_windows(pa.array([r.text for r in rows]), limit=1 << 30), (np.empty(0, int), None, np.empty((0, WINDOW), np.uint8)))
    network = ByteNetwork(languages)
    network.fit(windows, np.array([languages.index(r.lang) for r in rows])[index])
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the whole text.

    A null text or one without letters is ``und`` with score 0, as are all without a network.
    """
    def start():
        tables = network.tables() if network else None

        def compute(batch):
            column = batch.column(text)
            lettered = [any(map(str.isalpha, t)) if t else False for t in column.to_pylist()]
            if not network:
                return [[NO_LANGUAGE] * len(column), [0.0] * len(column)]
            total = np.zeros((len(column), len(network.languages)))
            for index, used, windows in byte_windows(column):
                np.add.at(total, index, network.predict(windows, tables) * used[:, None])
            share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-30)
            best = share.argmax(axis=1)
            return [[network.languages[b] if ok else NO_LANGUAGE for b, ok in zip(best, lettered)],
                    [float(min(1.0, s[b])) if ok else 0.0 for s, b, ok in zip(share, best, lettered)]]
        return compute
    return with_computed(docs, {"lang_pred": T.StringType(), "score": T.DoubleType()}, start, keep)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def predict_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone by a network that has not seen the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    network = train_network(docs.where(~held_out()))
    return (identify_languages(docs.select("doc_id", "text"), network, keep=["doc_id"])
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
