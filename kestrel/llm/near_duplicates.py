"""Near-duplicate documents: those whose sets of five-word shingles overlap enough.

One hash per shingle places it in a bin and ranks it there, so a single pass gives the
minimum of every bin (one-permutation hashing); an empty bin borrows from the first full
one in an order of its own (optimal densification).  Documents that agree on a band of
bins share a bucket.  A bucket proposes a star: pairs of one centre with the others, not
all pairs.  What the stars leave apart in a bucket is split by rare shingles: two sets that
overlap enough share one among the rarest few of each, so no other pairs need comparing.
Every proposed pair is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.batches import StoredTables, likely_in, release_shuffles, with_computed
from kestrel.llm.words import mix, rolling_hashes, word_chunks
from kestrel.sources.tables import read_table

SHINGLE_WORDS = 5
#: Pairs at 0.85 miss all 24 bands of 6 bins once in 80,000 times.
BANDS, BAND_BINS = 24, 6
BINS = BANDS * BAND_BINS
#: Shingles are counted in so many slots (a power of two; 4 bytes each, sent to every task) to tell rare ones.
#: Shared slots cost some speed on large tables, never a pair.
COUNT_SLOTS = 1 << 20
#: Up to so many pairs (16 bytes each), their documents' sets are picked before any is moved.
BROADCAST_PAIRS = 200_000
#: A task takes so many links (16 bytes each), so that a few links do not keep hundreds of tasks busy.
LINKS_PER_TASK = 100_000
#: Row i is the order in which empty bin i looks for a full one.
_BORROW = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
_BAND_SALT = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def shingle_sets(column, size: int = SHINGLE_WORDS):
    """The sorted distinct shingle hashes of each text of an Arrow column, A-Z lower-cased.

    A text with fewer words than a shingle has one, its whole sequence; one without words has none.
    """
    for chunk in word_chunks(column, lower=True):
        rolled = rolling_hashes(chunk.hashes, size)
        for a, b in zip(chunk.cuts[:-1].tolist(), chunk.cuts[1:].tolist()):
            if b - a >= size:
                found = np.sort(rolled[a:b - size + 1])
                yield found[np.flatnonzero(np.diff(found, prepend=~found[:1]))]
            else:
                yield rolling_hashes(chunk.hashes[a:b], b - a) if b > a else chunk.hashes[:0]


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin, from the sorted shingle hashes of a text that has some."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)     # rises with the hash
    first = np.flatnonzero(np.diff(bins.astype(np.int64), prepend=-1))
    full, low = np.zeros(BINS, dtype=bool), np.zeros(BINS, dtype=np.uint64)
    full[bins[first]], low[bins[first]] = True, shingles[first]
    empty = np.flatnonzero(~full)
    if len(empty):
        order = _BORROW[empty]
        low[empty] = low[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return low


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit keys per set, one key for each band of bins."""
    low = np.array([bin_minima(s) for s in sets], dtype=np.uint64).reshape(-1, BANDS, BAND_BINS)
    keys = np.tile(_BAND_SALT, (len(low), 1))
    for i in range(BAND_BINS):
        keys = mix(keys ^ low[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
    return keys.view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (a digest of the set; null for an empty one) and bands."""
    def start():
        def compute(batch):
            sets = list(shingle_sets(batch.column("text")))
            bands = iter(band_keys([s for s in sets if len(s)]))
            return [[len(s) for s in sets], [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    [next(bands) if len(s) else None for s in sets]]
        return compute
    added = {"n_shingles": T.LongType(), "set_key": T.BinaryType(), "bands": T.ArrayType(T.LongType())}
    return with_computed(docs.select("doc_id", "text"), added, start, ["doc_id"])


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each sorted hash: enough to tell the shingles of two texts apart."""
    return (shingles >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), dtype=np.uint8)
    wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view(np.uint64)[:, 0]


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets (node, shingles) of the documents in ``wanted(node)``."""
    def start():
        return lambda batch: [[_packed(s) for s in shingle_sets(batch.column("text"))]]
    texts = likely_in(docs.select(F.col("doc_id").alias("node"), "text"), "node", wanted).join(wanted, "node")
    return with_computed(texts, {"shingles": T.BinaryType()}, start, ["node"])


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose sets share at least ``percent`` of their union."""
    def start():
        def alike(a: bytes, b: bytes) -> bool:
            x, y = _unpacked(a), _unpacked(b)
            at = np.searchsorted(x, y)
            both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
            return 100 * both >= percent * (len(x) + len(y) - both)
        return lambda batch: [[alike(x, y) for x, y in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist())]]
    few = pairs.count() <= BROADCAST_PAIRS

    def side(name: str) -> DataFrame:
        wanted = pairs.select(F.col(name).alias("node")).distinct()
        needed = sets.join(F.broadcast(wanted), "node", "left_semi") if few else sets
        return needed.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    joined = pairs.join(side("b"), "b").join(side("a"), "a")
    return with_computed(joined, {"alike": T.BooleanType()}, start, ["a", "b"], rows=256).where("alike").select("a", "b")


def components(links: DataFrame, tables: StoredTables | None = None) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Links are re-hung on the smallest neighbour, alternately from all larger and from all
    smaller ones, until each component is a star; long chains take a logarithm of their length.
    """
    tables = tables or StoredTables(links.sparkSession, "components")
    edges = tables.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"))
    tasks = 1 + edges.count() // LINKS_PER_TASK

    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        both = both.coalesce(tasks)
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = both.join(low, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
        return moved.where("a <> b").coalesce(tasks).distinct()

    def all_stars(edges: DataFrame) -> bool:
        """Whether every node is either a centre or hangs on a single one."""
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs"))).coalesce(tasks)
        counts = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.count("*").alias("links"))
        return counts.agg(F.count_if((F.col("hangs") > 0) & (F.col("links") > 1))).first()[0] == 0

    while not all_stars(edges):
        edges = tables.store(hang(hang(edges, larger=True), larger=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).coalesce(tasks).distinct())


def _similar_size(percent: int) -> Column:
    """Whether the sizes ``n`` and ``centre.n`` allow two sets to share ``percent`` of their union."""
    return 100 * F.least("n", "centre.n") >= percent * F.greatest("n", "centre.n")


def _rarity(sets: DataFrame) -> np.ndarray:
    """How often each slot of shingles occurs in ``sets(shingles)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNT_SLOTS, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("shingles"):
                np.add.at(seen, _slots(_unpacked(packed.as_py())), 1)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["slot", "times"])
    counted = sets.select("shingles").mapInArrow(count, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(COUNT_SLOTS, dtype=np.int64)
    times[counted.column("slot").to_numpy()] = counted.column("times").to_numpy()
    return np.minimum(times, (1 << 31) - 1).astype(np.int32)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNT_SLOTS - 1)).astype(np.int64)


def _pairs_by_rare_shingles(sets: DataFrame, percent: int, tables: StoredTables) -> DataFrame:
    """All pairs (a, b) of ``sets(node, component, shingles)`` from two components that can share ``percent`` of their union.

    With the shingles of every set in one order, rare ones first, such a pair has its first
    common shingle so early in both that enough others follow.
    """
    times = sets.sparkSession.sparkContext.broadcast(_rarity(sets))

    def start():
        def rarest(packed: bytes) -> np.ndarray:
            shingles = _unpacked(packed)
            n = len(shingles)
            order = np.argsort(times.value[_slots(shingles)], kind="stable")      # ties stay in order of the hash
            return shingles[order[:n - (percent * n + 99) // 100 + 1]].view(np.int64)
        return lambda batch: [[len(p) // 5 for p in batch.column("shingles").to_pylist()],
                              [rarest(p) for p in batch.column("shingles").to_pylist()]]
    rare = with_computed(sets, {"n": T.LongType(), "rare": T.ArrayType(T.LongType())}, start, ["node", "component"])
    placed = tables.store(rare.select("node", "component", "n", F.posexplode("rare").alias("place", "shingle")))
    # the largest component of a shingle meets the others only, not itself
    largest = (placed.groupBy("shingle", "component").count().groupBy("shingle")
               .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"))
               .where("components > 1").select("shingle", "main"))
    met = tables.store(placed.join(largest, "shingle"))
    x, y = met.where("component <> main").alias("x"), met.alias("y")
    both = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                   & ((F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
                   & ((100 + percent) * both >= percent * (F.col("x.n") + F.col("y.n"))))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def link_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of near-duplicates among ``docs(doc_id, text)``.

    Returns doc_id, n_shingles (distinct shingles), component_id (smallest doc_id that links
    lead to) and kept (whether that is the document itself).  Two documents are linked when
    their sets share ``percent`` of their union.  Documents with equal sets are one node, so
    copies cost no pairs.  Documents of a bucket that its star leaves in more than one
    component are compared wherever their rare shingles allow a link, so a centre that is
    unlike the rest does not hide the links between them.

    A null or blank text has an empty set and is linked with nothing, and so is a row without
    doc_id.  Every row comes back, repeated ones too.
    """
    docs = docs.select("doc_id", "text")
    tables = StoredTables(docs.sparkSession, "near_duplicates")
    rows = tables.store(_sketches(docs))
    known = rows.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    sets = tables.store(known.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"),
                                                     F.first("bands").alias("bands")))
    buckets = sets.select("node", "n", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size")).where("low < high")
    members_at = tables.made
    members = tables.store(buckets.join(shared.select("bucket", "size"), "bucket"))
    shingles = tables.store(_sets(docs, members.select("node").distinct()))
    release_shuffles(docs.sparkSession)
    # who meets most others is most like the rest of its group, and the centre of most of the group's buckets
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    centres = members.join(met, "node").groupBy("bucket").agg(F.max_by(F.struct("node", "n"), F.struct("met", "node")).alias("centre"))
    pairs = tables.store(members.join(centres, "bucket").where((F.col("node") != F.col("centre.node")) & _similar_size(percent))
                         .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct())
    links = tables.store(_confirmed(shingles, pairs, percent))
    found, found_at = components(links, tables), tables.made - 1
    members = members.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    split = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = members.join(split.select("bucket"), "bucket").select("node", "component").distinct()
    release_shuffles(docs.sparkSession)
    pairs = tables.store(_pairs_by_rare_shingles(tables.store(shingles.join(apart, "node")), percent, tables))
    more = tables.store(_confirmed(shingles, pairs, percent))
    if not more.isEmpty():
        found, found_at = components(found.toDF("a", "b").unionByName(more), tables), tables.made - 1
    # of all tables since the members', only the components' last one is still read
    tables.drop_between(members_at, found_at)
    tables.drop_between(found_at + 1, tables.made)
    groups = sets.select("set_key", "node")
    groups = groups.join(found, "node", "left").withColumn("node", F.coalesce("component", "node"))
    return (rows.join(groups.select("set_key", F.col("node").alias("group")), "set_key", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; ``kept`` marks one document of each."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"))
