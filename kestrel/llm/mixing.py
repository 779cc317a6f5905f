"""Mixing sources to target weights, in blocks of words of equal length.

The words of a source are laid end to end, in document order, and cut into blocks.  A
source's share of the mix is a number of slots, and each pass over the source fills its
slots in another pseudorandom order of its blocks.  All slots are dealt to the output
shards like a shuffled deck: a shard gets a multinomial draw of sources, and because the
deck is dealt out, the totals still meet the targets.  Both orders are keyed permutations
of an index, so every block works out its own slots and nothing is stored or sorted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.batches import with_computed
from kestrel.llm.words import WORD, mix
from kestrel.operators.ordering import materialize, with_position, with_running_total
from kestrel.sources.tables import read_table

BLOCK_WORDS = 128
BLOCKS_PER_SHARD = 8192
#: A source is passed over at most this many times.
MAX_REPEATS = 3
#: Sources weigh 1, 2, 3, 1, 2, ... in order of name.
WEIGHTS = (1, 2, 3)
PIECES = T.ArrayType(T.StructType([T.StructField("shard", T.LongType()), T.StructField("place", T.LongType()),
                                   T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())]))


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed pseudorandom permutation of 0 .. size - 1 sends ``index`` (all uint64 arrays).

    A four-round Feistel network permutes the next even power of two; results past
    ``size`` are sent through it again until they land inside.
    """
    half = ((np.ceil(np.log2(np.maximum(size, 2).astype(np.float64) + 1)).astype(np.uint64) + np.uint64(1)) >> np.uint64(1))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = index.copy()
    todo = np.arange(len(index))
    while len(todo):
        left, right, h, m = out[todo] >> half[todo], out[todo] & low[todo], half[todo], low[todo]
        for turn in range(4):
            left, right = right, left ^ (mix(right + key[todo] * np.uint64(2 * turn + 3)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes(source_key, source_size)``: each source's share of all words.

    Sources share by weight.  One whose share is above ``max_repeats`` times its size stops
    there and the others share what it leaves, until none is above.
    """
    ranked = with_position(sizes, ["source_key"], name="nth")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("nth") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = materialize(ranked.withColumns({"weight": weight.cast("double"), "most": (F.col("source_size") * max_repeats).cast("double")}))
    level = -1.0                                     # words per unit of weight
    while True:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        total, taken, weighing = ranked.agg(F.sum("source_size"), F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        now = (total - taken) / weighing if weighing else level
        if now <= level:
            break
        level = now
    return ranked.withColumn("target", F.least("most", F.lit(level) * F.col("weight"))).drop("nth", "weight", "most")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, blocks_per_shard: int = BLOCKS_PER_SHARD) -> DataFrame:
    """For every row of ``docs(doc_id, text, source)``, the parts of it that the mix takes.

    Returns doc_id, text_hash, size (words; 0 for a null text), source_size, target and
    ``pieces``: (shard, place, first_word, n_words), where ``place`` orders the blocks of
    all shards.  A word is in at most ``max_repeats`` pieces.  A null source is a source of
    its own, after all others.  The same rows always give the same mix, whatever their
    order; repeated rows are documents of their own.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source")).alias("source_key"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = with_running_total(rows, F.struct("doc_id", "text_hash"), "size", ["source_key"], "stop")
    rows = materialize(rows)
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = (source_targets(sizes, weights, max_repeats)
               .withColumn("n_blocks", blocks)
               .withColumn("slots", F.when(blocks == 0, 0).otherwise(F.least(
                   blocks * max_repeats, F.round(F.col("target") * blocks / F.col("source_size")))).cast("long")))
    sources = materialize(with_running_total(sources, "source_key", "slots", name="slots_stop")
                          .withColumn("slots_start", F.col("slots_stop") - F.col("slots")).drop("slots_stop"))
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]

    def start():
        def compute(batch):
            columns = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("stop", "size", "n_blocks", "slots", "slots_start", "source_seed")}
            return [_pieces(columns, block_words, blocks_per_shard, total, max_repeats)]
        return compute
    joined = rows.join(sources, "source_key").withColumn("source_seed", F.xxhash64("source_key"))
    return with_computed(joined, {"pieces": PIECES}, start, ["doc_id", "text_hash", "size", "source_size", "target"], rows=10_000)


def _pieces(c: dict[str, np.ndarray], block_words: int, blocks_per_shard: int, total: int, max_repeats: int) -> list[list[dict]]:
    first = c["stop"] - c["size"]
    low = first // block_words
    n = np.where(c["size"] > 0, (c["stop"] - 1) // block_words - low + 1, 0)
    doc = np.repeat(np.arange(len(n)), n)
    block = low[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    begin = np.maximum(first[doc], block * block_words)
    words = np.minimum(c["stop"][doc], (block + 1) * block_words) - begin
    out: list[list[dict]] = [[] for _ in n]
    seed = c["source_seed"].astype(np.int64).view(np.uint64)[doc]
    size = c["n_blocks"].astype(np.uint64)[doc]
    for turn in range(max_repeats):
        slot = size * np.uint64(turn) + permute(block.astype(np.uint64), size, mix(seed + np.uint64(turn)))
        taken = np.flatnonzero(slot < c["slots"].astype(np.uint64)[doc])
        deck = c["slots_start"].astype(np.uint64)[doc[taken]] + slot[taken]
        place = permute(deck, np.full(len(deck), total, np.uint64), np.full(len(deck), 1, np.uint64)).astype(np.int64)
        for d, p, a, w in zip(doc[taken].tolist(), place.tolist(), (begin - first[doc])[taken].tolist(), words[taken].tolist()):
            out[d].append({"shard": p // blocks_per_shard, "place": p, "first_word": a, "n_words": w})
    return out


def taken_words(pieces: Column) -> Column:
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda a, p: a + p["n_words"])


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix as rows of ``docs``: each piece is a row with the piece's words as its text.

    Rows are dealt to partitions by shard and follow the mix's order there.  ``n_chars``, if
    there is one, is counted anew; other columns are the document's.  Documents without
    words have no place in a mix.  Rows equal in doc_id and text share one place.
    """
    order = docs.columns
    plan = (mix_sources(docs, **options).where(F.size("pieces") > 0).dropDuplicates(["doc_id", "text_hash"])
            .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "pieces"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))

    def start():
        def cut(text: str, pieces: list[dict]) -> list[dict]:
            words = text.encode().split()
            return [{"place": p["place"], "shard": p["shard"], "first_word": p["first_word"],
                     "text": b" ".join(words[p["first_word"]:p["first_word"] + p["n_words"]]).decode()} for p in pieces]
        return lambda batch: [list(map(cut, batch.column("text").to_pylist(), batch.column("pieces").to_pylist()))]
    parts = T.ArrayType(T.StructType([T.StructField("place", T.LongType()), T.StructField("shard", T.LongType()),
                                      T.StructField("first_word", T.LongType()), T.StructField("text", T.StringType())]))
    others = [c for c in order if c != "text"]
    pieces = with_computed(docs.join(plan, same), {"_parts": parts}, start, others, rows=200).select(*others, F.inline("_parts").alias("_place", "_shard", "_first_word", "text"))
    if "n_chars" in order:
        pieces = pieces.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return (pieces.repartition("_shard").sortWithinPartitions("_place", "doc_id", "_first_word").select(*order))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", taken_words(F.col("pieces")).alias("taken"))
