"""Ranked search of all documents for the terms of given items.

A document is reduced to the terms that some item asks for, the most frequent ones first.
So reduced, documents share the beginnings of their term lists, and lists laid together by
their beginnings form a tree.  Each of its nodes knows the most that any document below
it can have of each term, and the shortest length norm; so a search may pass over whole
branches that cannot reach the best scores found so far.  Every task builds trees of the
documents that it reads and hands on its best ones only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.batches import StoredTables, with_computed
from kestrel.llm.words import word_chunks
from kestrel.sources.tables import read_table

#: Items are searched in groups of about so many characters, whose terms every task holds.
GROUP_CHARS = 20_000_000
TREE_DOCS, LEAF_DOCS = 8192, 64
#: Nodes keep their largest counts in so many slots (a power of two); terms that share one only loosen a bound.
SLOTS = 4096
_GAPS = np.zeros(256, dtype=bool)
_GAPS[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


@dataclass
class Items:
    """Searched items; item i asks for terms[cuts[i]:cuts[i + 1]], each with its weight."""
    ids: list
    cuts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n (terms of the text, with repeats), and the ascending places in ``vocabulary`` of those in it, with counts.

    ``vocabulary`` holds sorted 64-bit term hashes.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            sizes, terms, counts = [], [], []
            for chunk in word_chunks(batch.column("text"), lower=True, gaps=_GAPS):
                place = np.minimum(np.searchsorted(known.value, chunk.hashes), len(known.value) - 1)
                hit = np.flatnonzero(known.value[place] == chunk.hashes)
                text = np.searchsorted(chunk.cuts, hit, "right") - 1
                found, times = np.unique(text * len(known.value) + place[hit], return_counts=True)
                ends = np.searchsorted(found, np.arange(1, len(chunk.cuts)) * len(known.value))
                found = (found % len(known.value)).astype(np.int32)
                sizes += np.diff(chunk.cuts).tolist()
                terms += np.split(found, ends[:-1])
                counts += np.split(times.astype(np.int32), ends[:-1])
            return [sizes, terms, counts]
        return compute
    added = {"n": T.LongType(), "terms": T.ArrayType(T.IntegerType()), "counts": T.ArrayType(T.IntegerType())}
    return with_computed(docs.select("doc_id", "text"), added, start, ["doc_id"])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of the ranges that begin at ``starts``, one range after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class DocumentTree:
    """Documents by their term lists (``sizes`` long, frequent terms first), each with its norm."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        raw, ends = terms.astype(">u4").tobytes(), np.cumsum(sizes)
        paths = [raw[4 * a:4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__), dtype=np.int64)
        places = _spread((ends - sizes)[order], sizes[order])
        self.ids, self.terms, sizes, norms = ids[order], terms[places], sizes[order], norms[order]
        counts = counts[places].astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.worth = term_worth(counts, np.repeat(norms, sizes))
        self.spans, self.children = [(0, len(ids))], []
        while len(self.children) < len(self.spans):
            parts = self._branches(*self.spans[len(self.children)])
            self.children.append(np.arange(len(self.spans), len(self.spans) + len(parts)))
            self.spans += parts
        self.most = np.zeros((len(self.spans), SLOTS), dtype=np.int64)
        self.norm = np.zeros(len(self.spans), dtype=np.int64)
        for node in range(len(self.spans) - 1, -1, -1):        # children come after their parent
            below, (a, b) = self.children[node], self.spans[node]
            if len(below):
                self.most[node], self.norm[node] = self.most[below].max(axis=0), self.norm[below].min()
            else:
                inside = slice(self.starts[a], self.starts[b])
                np.maximum.at(self.most[node], self.terms[inside] % SLOTS, counts[inside])
                self.norm[node] = norms[a:b].min()

    def _branches(self, a: int, b: int) -> list[tuple[int, int]]:
        """Cut the documents a:b after their common terms, by the next one; small neighbours stay together."""
        if b - a <= LEAF_DOCS:
            return []
        first, last = (self.terms[self.starts[i]:self.starts[i + 1]] for i in (a, b - 1))
        short = min(len(first), len(last))
        apart = np.flatnonzero(first[:short] != last[:short])
        at = self.starts[a:b] + (apart[0] if len(apart) else short)
        following = np.where(at < self.starts[a + 1:b + 1], self.terms[np.minimum(at, len(self.terms) - 1)].astype(np.int64), -1)
        cuts = [a, *(np.flatnonzero(np.diff(following)) + a + 1).tolist(), b]
        if len(cuts) == 2:                                      # all alike
            return []
        kept = [a]
        for here, after in zip(cuts[1:], [*cuts[2:], b + LEAF_DOCS + 1]):
            if after - kept[-1] > LEAF_DOCS:
                kept.append(here)
        return list(zip(kept[:-1], kept[1:]))

    def search(self, terms: np.ndarray, weights: np.ndarray, weight_of: np.ndarray, best: Best) -> None:
        """Offer ``best`` all documents that can be among the best for ``terms``; ``weight_of`` has their weights by term."""
        slots, waiting = terms % SLOTS, [(np.iinfo(np.int64).max, 0)]
        while waiting:
            bound, node = waiting.pop()
            if bound < best.least:
                continue
            below, (a, b) = self.children[node], self.spans[node]
            if len(below):
                bounds = term_worth(self.most[below][:, slots], self.norm[below][:, None]) @ weights
                waiting += [(int(bounds[i]), int(below[i])) for i in np.argsort(bounds) if bounds[i] >= best.least]
            else:
                inside = slice(self.starts[a], self.starts[b])
                worth = weight_of[self.terms[inside]] * self.worth[inside]
                best.offer(np.add.reduceat(worth, self.starts[a:b] - self.starts[a]), self.ids[a:b])


class Best:
    """The ``k`` best documents so far, equal scores by ascending id; ``least`` is the score that another one needs."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores = self.ids = np.empty(0, dtype=np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.least = int(self.scores[-1])


def term_worth(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What so many occurrences of a term add to a document's score, before the term's weight."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


def _search(vectors: DataFrame, items: Items, rank: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of every task for every item; ``rank`` numbers the terms by frequency."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, rank))

    def tree(rows: pa.Table) -> DocumentTree:
        terms, counts = rows.column("terms").combine_chunks(), rows.column("counts").combine_chunks()
        sizes = terms.value_lengths().to_numpy().astype(np.int64)
        ranks, doc = shared.value[1][terms.flatten().to_numpy()], np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((ranks, doc))
        norms = 100 - 75 + 75 * rows.column("n").to_numpy() * n_docs // n_terms
        return DocumentTree(rows.column("doc_id").to_numpy(), norms, sizes, ranks[order], counts.flatten().to_numpy()[order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, _ = shared.value
        best = [Best(k) for _ in items.ids]
        weight_of = np.zeros(len(shared.value[1]), dtype=np.int64)

        def search(rows: list[pa.RecordBatch]) -> None:
            docs = tree(pa.Table.from_batches(rows))
            for i, (a, b) in enumerate(zip(items.cuts[:-1], items.cuts[1:])):
                terms = items.terms[a:b]
                weight_of[terms] = items.weights[a:b]
                docs.search(terms, items.weights[a:b], weight_of, best[i])
                weight_of[terms] = 0
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TREE_DOCS:
                search(held)
                held = []
        if held:
            search(held)
        for name, found in zip(items.ids, best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found.ids), pa.int64()), pa.array(found.ids), pa.array(found.scores)],
                                                 names=["item_id", "doc_id", "score"])
    return vectors.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Returns item_id, rank (from 1), doc_id and score; only scores above 0 count, and equal ones
    go by ascending doc_id.  Terms are runs of letters, digits and any characters beyond ASCII,
    A-Z lower-cased.  A term adds more the rarer it is, the more often it occurs, and the
    shorter the document; a term that an item repeats counts each time.

    Null and empty texts have no terms.  Rows without an id take no part.  Rows of one item_id
    are searched as one item, their terms taken together; each row of a repeated doc_id is
    ranked by itself.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).where("item_id IS NOT NULL")
    groups = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS
    found = [_rank_group(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == i), k) for i in range(groups)]
    found = [f for f in found if f is not None]
    everything = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for part in found:
        everything = everything.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (everything.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _rank_group(docs: DataFrame, items: DataFrame, k: int) -> DataFrame | None:
    """The best documents of every task for a group of items that fits into memory; None if no document can be found."""
    asked = items.orderBy("item_id").toArrow()
    hashes, owner = [], []
    for chunk in word_chunks(asked.column("text").combine_chunks(), lower=True, gaps=_GAPS) if asked.num_rows else ():
        hashes.append(chunk.hashes)
        owner.append(np.repeat(np.arange(len(chunk.cuts) - 1) + chunk.first_row, np.diff(chunk.cuts)))
    vocabulary, term = np.unique(np.concatenate([*hashes, np.empty(0, np.uint64)]), return_inverse=True)
    if not len(vocabulary):
        return None
    tables = StoredTables(docs.sparkSession, "lexical_search")
    vectors = tables.store(term_vectors(docs, vocabulary).where("n > 0"))
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
    seen = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    if not seen.num_rows:
        return None
    df = np.zeros(len(vocabulary), dtype=np.int64)
    df[seen.column("term").to_numpy()] = seen.column("count").to_numpy()
    rank = np.empty(len(vocabulary), dtype=np.int32)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(vocabulary))
    weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], dtype=np.int64)

    ids, item = np.unique(asked.column("item_id").to_numpy(), return_inverse=True)
    pairs, times = np.unique(item[np.concatenate(owner)] * len(vocabulary) + term, return_counts=True)
    which, term = pairs // len(vocabulary), pairs % len(vocabulary)
    searched = Items(ids.tolist(), np.searchsorted(which, np.arange(len(ids) + 1)), rank[term].astype(np.int64), weight[term] * times)
    return _search(vectors.where(F.size("terms") > 0), searched, rank, n_docs, n_terms, k)


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
