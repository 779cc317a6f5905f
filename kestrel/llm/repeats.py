"""Removing passages that an earlier document already holds, found with FM-indexes.

Every window of ``length`` words names its rarest-looking run of a few words (the one with
the smallest hash).  Equal windows name the same run, so cutting texts where the name
changes and sharding the pieces by name brings all occurrences of a passage together, while
pieces whose name occurs in one document only are never moved.  Each shard indexes its
distinct pieces in a compressed FM-index and streams them through a backward search, which
tells for every window the first document that holds it.  A name whose pieces would not fit
a shard, such as a line of a common licence, is split into its single windows instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.batches import StoredTables, likely_in, release_shuffles, with_computed
from kestrel.llm.words import mix, rolling_hashes, word_chunks
from kestrel.operators.ordering import materialize
from kestrel.sources.tables import read_table

WINDOW_WORDS, NAME_WORDS = 50, 8
WORDS_PER_SHARD = 500_000


class BitVector:
    """Packed bits with the number of ones before every 64th."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 + -len(packed) % 8)).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """The number of ones among the first ``end`` bits."""
        at = end >> 6
        part = self.words[at] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[at] + np.bitwise_count(part)


class FMIndex:
    """Index of a sequence of symbols 0 .. n_symbols - 1, its last-column string kept in a wavelet tree."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        self.suffixes = self._sort(text)
        column = text[self.suffixes - 1]
        self.levels = []
        self.bits = max(1, (n_symbols - 1).bit_length())
        for b in range(self.bits - 1, -1, -1):
            bit = (column >> b & 1).astype(bool)
            self.levels.append(BitVector(bit))
            column = np.concatenate([column[~bit], column[bit]])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])[:-1]
        symbols = np.arange(n_symbols)
        self.base = self._descend(symbols, np.zeros(n_symbols, dtype=np.int64))

    @staticmethod
    def _sort(text: np.ndarray) -> np.ndarray:
        """All suffixes in order, by doubling the length that is compared."""
        n, step, rank = len(text), 1, text.astype(np.int64) + 1
        while True:
            after = np.zeros(n, dtype=np.int64)
            after[:n - step] = rank[step:] if step < n else 0
            key = rank * (max(n, int(rank.max())) + 1) + after
            order = np.argsort(key, kind="stable")
            new = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0) + 1
            rank[order] = new
            if new[-1] == n:
                return order
            step *= 2

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level, bits in enumerate(self.levels):
            ones = bits.ones(place)
            place = np.where(symbol >> (self.bits - 1 - level) & 1, bits.zeros + ones, place - ones)
        return place

    def extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """One step of backward search: a bound of the suffixes that start with ``symbol`` and then what ``place`` bounds."""
        return self.first[symbol] + self._descend(symbol, place) - self.base[symbol]


def first_holders(pieces: list[np.ndarray], holders: np.ndarray, length: int) -> list[np.ndarray]:
    """For each window of ``length`` words of each piece, the smallest holder of a piece that has the same window."""
    sizes = np.array([len(p) for p in pieces])
    names, symbols = np.unique(np.concatenate(pieces), return_inverse=True)
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(pieces), dtype=np.int64)          # 0 ends every piece
    inside = np.ones(len(text), dtype=bool)
    inside[starts + sizes] = False
    text[inside] = symbols + 1
    index = FMIndex(text, len(names) + 1)
    order = index.suffixes

    # neighbours in suffix order that agree on ``length`` words form one group
    rolled = rolling_hashes(mix(text.astype(np.uint64) + np.uint64(1)), length)
    same = np.full(len(text), 0, dtype=np.uint64)
    same[:len(rolled)] = rolled
    cut = np.flatnonzero(np.diff(same[order], prepend=~same[order[:1]]))
    owner = np.repeat(holders, sizes + 1)[order]
    least = np.minimum.reduceat(owner, cut)
    group = np.repeat(np.arange(len(cut)), np.diff(np.append(cut, len(order))))

    out = [np.zeros(max(0, n - length + 1), dtype=np.int64) for n in sizes]
    flat = np.zeros(len(text), dtype=np.int64)
    by_size = np.argsort(-sizes, kind="stable")
    low, high = np.zeros(len(pieces), dtype=np.int64), np.full(len(pieces), len(text), dtype=np.int64)
    for step in range(1, int(sizes.max()) + 1):                              # all pieces at once, from their last words
        going = by_size[:np.searchsorted(-sizes[by_size], -step, "right")]
        at = starts[going] + sizes[going] - step
        both = index.extend(np.tile(text[at], 2), np.concatenate([low[going], high[going]]))
        low[going], high[going] = both[:len(going)], both[len(going):]
        if step >= length:
            flat[at] = least[group[low[going]]]
    for i, s in enumerate(starts.tolist()):
        out[i] = flat[s:s + len(out[i])]
    return out


def _named_runs(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, first window, windows, name, digest) of the runs of windows with one name."""
    wide = length - NAME_WORDS + 1
    for chunk in word_chunks(column):
        low = rolling_hashes(chunk.hashes, NAME_WORDS)
        have = 1
        while have < wide and len(low):
            step = min(have, wide - have)
            low, have = np.minimum(low[:-step], low[step:]), have + step
        sizes = np.diff(chunk.cuts)
        windows = np.maximum(0, sizes - length + 1)
        text = np.repeat(np.arange(len(sizes)), windows)
        if not len(text):
            continue
        window = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        name = low[chunk.cuts[:-1][text] + window]
        new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(name.view(np.int64), prepend=0) != 0) | (np.arange(len(text)) == 0))
        count = np.diff(np.append(new, len(text)))
        # a digest of each run's words: window hashes tell runs apart, so their sum by place does
        rolled = rolling_hashes(chunk.hashes, length)[chunk.cuts[:-1][text] + window]
        place = np.arange(len(text)) - np.repeat(new, count)
        digest = np.add.reduceat(mix(rolled + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), new)
        yield text[new] + chunk.first_row, window[new], count, name[new].view(np.int64), digest.view(np.int64)


def _holders_by_window(filled: DataFrame, length: int) -> DataFrame:
    """(digest, name, holders) as from ``first_holders``, for ``filled(name, digest, doc_id, words)`` of any size.

    Every window is a row of its own, so no task needs all pieces of a name.
    """
    def start():
        return lambda batch: [[rolling_hashes(np.frombuffer(w, np.uint64), length).view(np.int64) for w in batch.column("words").to_pylist()]]
    hashed = with_computed(filled, {"windows": T.ArrayType(T.LongType())}, start, ["name", "digest", "doc_id"])
    windows = materialize(hashed.select("name", "digest", "doc_id", F.posexplode("windows").alias("place", "window")))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("holder"))
    placed = F.array_sort(F.collect_list(F.struct("place", "holder")))
    return (windows.join(first, "window").groupBy("digest", "name").agg(placed.alias("placed"))
            .select("digest", "name", F.col("placed.holder").alias("holders")))


def repeated_windows(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, windows): first words of the windows of each document that start in one with a smaller doc_id."""
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for text, start, count, name, digest in _named_runs(batch.column("text"), length):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids[text], start, count, name, digest)],
                                                 names=["doc_id", "start", "count", "name", "digest"])
    tables = StoredTables(docs.sparkSession, "repeated_passages")
    runs = texts.mapInArrow(cut, "doc_id long, start long, count long, name long, digest long")
    names = runs.groupBy("name").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    runs = tables.store(likely_in(runs, "name", names))
    pieces = runs.groupBy("name", "digest").agg(F.min(F.struct("doc_id", "start", "count")).alias("at"), F.max("doc_id").alias("last"))
    shared = pieces.groupBy("name").agg(F.min("at.doc_id").alias("low"), F.max("last").alias("high")).where("low < high")
    pieces = tables.store(pieces.join(shared.select("name"), "name").select("name", "digest", "at.*"))
    release_shuffles(docs.sparkSession)
    words = pieces.agg(F.coalesce(F.sum(F.col("count") + length), F.lit(0))).first()[0]
    shards = 1 + words // WORDS_PER_SHARD
    # at most one name for each shard's worth of words
    frequent = tables.store(pieces.groupBy("name").agg(F.sum(F.col("count") + length).alias("words"))
                           .where(F.col("words") > WORDS_PER_SHARD).select("name"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids, asked = batch.column("doc_id").to_pylist(), batch.column("pieces").to_pylist()
                out: list[list] = [[], [], [], []]
                for chunk in word_chunks(batch.column("text")):
                    for i, (a, b) in enumerate(zip(chunk.cuts[:-1].tolist(), chunk.cuts[1:].tolist()), chunk.first_row):
                        for p in asked[i]:
                            if a + p["start"] + p["count"] + length - 1 <= b:
                                for column, value in zip(out, (p["name"], p["digest"], ids[i],
                                                               chunk.hashes[a + p["start"]:a + p["start"] + p["count"] + length - 1].tobytes())):
                                    column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                                 names=["name", "digest", "doc_id", "words"])

    def filled(pieces: DataFrame) -> DataFrame:
        wanted = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "name", "digest")).alias("pieces"))
        return likely_in(texts, "doc_id", pieces).join(wanted, "doc_id").mapInArrow(fetch, "name long, digest long, doc_id long, words binary")

    def search(shard: pa.Table) -> pa.Table:
        found = first_holders([np.frombuffer(w, np.uint64) for w in shard.column("words").to_pylist()],
                              shard.column("doc_id").to_numpy(), length)
        return pa.table({"digest": shard.column("digest"), "name": shard.column("name"),
                         "holders": pa.array([h.tolist() for h in found], pa.list_(pa.int64()))})
    some = not frequent.isEmpty()
    fitting = pieces.join(F.broadcast(frequent), "name", "left_anti") if some else pieces
    searched = tables.store(filled(fitting).withColumn("shard", F.pmod(F.xxhash64("name"), F.lit(shards))).groupBy("shard")
                           .applyInArrow(search, "digest long, name long, holders array<long>"))
    if some:
        searched = searched.unionByName(tables.store(_holders_by_window(filled(pieces.join(F.broadcast(frequent), "name", "left_semi")), length)))
    release_shuffles(docs.sparkSession)
    held = F.filter(F.transform("holders", lambda h, i: F.when(h < F.col("doc_id"), F.col("start") + i)), lambda x: x.isNotNull())
    return tables.store(runs.join(searched, ["name", "digest"]).select("doc_id", held.alias("windows")).where(F.size("windows") > 0)
                        .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("windows"))).alias("windows")))


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Each document's words less those that a window repeated from an earlier document covers.

    Returns doc_id, n_words, n_removed and kept, the remaining words joined by one space.
    Windows are judged on the texts as they come in.  A null text has no words; a row without
    doc_id is neither searched nor a source; rows that share a doc_id do not repeat each other.
    """
    def start():
        def clean(text: str | None, windows: list[int] | None) -> tuple[int, int, str]:
            words = (text or "").encode().split()
            if not windows:
                return len(words), 0, b" ".join(words).decode()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            at = np.array([w for w in windows if w + length <= len(words)], dtype=np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept.tolist()]).decode()
        return lambda batch: list(zip(*map(clean, batch.column("text").to_pylist(), batch.column("windows").to_pylist()))) or [[], [], []]
    docs, windows = docs.select("doc_id", "text"), repeated_windows(docs, length)
    release_shuffles(docs.sparkSession)
    clean_ones = likely_in(docs, "doc_id", windows, others=True).withColumn("windows", F.lit(None).cast("array<long>"))
    joined = likely_in(docs, "doc_id", windows).join(windows, "doc_id", "left").unionByName(clean_ones)
    return with_computed(joined, {"n_words": T.LongType(), "n_removed": T.LongType(), "kept": T.StringType()}, start, ["doc_id"])


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier one holds, as counts and a digest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
