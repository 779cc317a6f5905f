"""The prefix trie of conversations: what they share from their first turn on.

Conversations that begin alike can be stored, and run through a model, once up to where
they part.  The trie is a burst trie.  A node with few turns below it keeps them as a
container of suffixes, and only where there are more does it become part of the trie's
head, with a container for each possible next turn.  Containers are dealt over shards, and
each is sorted and swept into its nodes by one task; the head is summed up by Spark, so
neither a popular opening nor an endless conversation has to fit a task.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.batches import StoredTables
from kestrel.llm.words import WORD
from kestrel.operators.ordering import with_position, with_running_total
from kestrel.sources.tables import read_table

#: A container with more turns bursts; a shard holds about as many in all.
CONTAINER_TURNS = 1000
SHARD_TURNS = 5000
#: Up to so many head nodes are sent to every task, 50 bytes each.
BROADCAST_NODES = 200_000
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role and text of ``turns`` in order; null roles and texts are empty."""
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return with_position(rows, ["turn", "role", "text"], ["conv_id"], "place").select("conv_id", "place", "role", "text")


def regrafted(turns: DataFrame, family: int = 20, most: int = 4) -> DataFrame:
    """Give conversations the opening of the first one of their family, as when users retry from a common start.

    Conversation c takes the first h turns of conversation c - c % ``family`` (all if there are
    fewer, none if it is absent), then its own turns after its first h, where h is the crc32 of
    c as text modulo ``most``.  Takes and returns conv_id, place, role and text; a
    conversation that is left without turns has one row, with place 0.
    """
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % most
    first = F.col("conv_id") - F.col("conv_id") % family
    openings = (turns.where(F.col("place") < most).groupBy("conv_id")
                .agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("opening")))
    convs = turns.groupBy("conv_id").agg(F.max("place").alias("own")).withColumns({"h": head, "first": first})
    convs = convs.join(openings.withColumnRenamed("conv_id", "first"), "first", "left")
    convs = convs.withColumn("opening", F.coalesce(F.slice("opening", F.lit(1), F.col("h").cast("int")), F.expr("array()")))
    taken = convs.select("conv_id", F.inline("opening"))
    bare = convs.where((F.size("opening") == 0) & (F.col("own") <= F.col("h"))).select(
        "conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), F.lit("").alias("text"))
    # own turns move up only where the opening is shorter than h
    short = convs.where(F.size("opening") < F.col("h")).select("conv_id", (F.col("h") - F.size("opening")).alias("gap"))
    own = turns.where(F.col("place") > head).join(short, "conv_id", "left").select(
        "conv_id", (F.col("place") - F.coalesce("gap", F.lit(0))).alias("place"), "role", "text")
    return taken.unionByName(own).unionByName(bare)


def _turn_name() -> Column:
    """96 bits that stand for a turn at its depth; a prefix is named by their sum, which has room for any number of turns."""
    high = F.xxhash64("depth", "role", "text").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)")
    low = F.xxhash64("text", "role", "depth").bitwiseAND(F.lit((1 << 32) - 1))
    return (high + low.cast("decimal(10,0)")).cast("decimal(31,0)")


@dataclass
class Node:
    above: Node | None       # in its container
    head: str                # the trie head's node over the container
    depth: int
    words: int
    low: int                 # smallest member
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)

    def close(self) -> None:
        self.leaves += not self.children
        self.saved += (self.members - 1) * self.words
        if self.above:
            self.above.children += 1
            self.above.leaves += self.leaves
            self.above.saved += self.saved

    def row(self) -> tuple:
        ends = sha256(",".join(map(str, sorted(self.ends))).encode()).hexdigest()
        return (self.low, self.depth, self.above and self.above.low, self.members, self.children, self.leaves, self.saved, ends,
                None if self.above else self.head)


def _sweep(rows: pa.Table) -> pa.Table:
    """The nodes of all containers in ``rows(container, head, conv_id, depth, turn, words)``.

    A container's suffixes are sorted, so a node's are neighbours: it opens where a suffix
    leaves the one before, and closes where the next one leaves it.
    """
    suffixes: dict[int, tuple] = {}
    for row in rows.sort_by([("conv_id", "ascending"), ("depth", "ascending")]).to_pylist():
        turns, words = suffixes.setdefault(row["conv_id"], (row["container"], [], row["conv_id"], row["depth"], row["head"], []))[1::4]
        turns.append(row["turn"])
        words.append(row["words"])
    nodes: list[Node] = []
    path: list[Node] = []
    last, last_turns = None, []
    for container, turns, conv, depth, head, words in sorted(suffixes.values()):
        shared = 0
        if container == last:
            shared = next((i for i, (a, b) in enumerate(zip(turns, last_turns)) if a != b), min(len(turns), len(last_turns)))
        while len(path) > shared:
            path.pop().close()
        for i in range(shared, len(turns)):
            path.append(Node(path[-1] if path else None, head, depth + i, words[i], conv))
            nodes.append(path[-1])
        for node in path:
            node.members += 1
            node.low = min(node.low, conv)
        path[-1].ends.append(conv)
        last, last_turns = container, turns
    while path:
        path.pop().close()
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*(n.row() for n in nodes)), [pa.int64()] * 7 + [pa.string()] * 2)],
                                names=[*COLUMNS, "head"])


def _head_nodes(head: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of the trie's head, from its rows and the topmost nodes of the containers below it.

    What a subtree holds is counted at the smallest member of each node.  The sum over a
    member's later turns, summed over the members of a node, is then the sum over its subtree.
    """
    ending = F.sort_array(F.collect_list(F.when(F.col("left") == 1, F.col("conv_id"))))
    nodes = head.groupBy("depth", "name").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.max("words").alias("words"),
        F.count("*").alias("n_convs"), F.sha2(F.array_join(ending, ","), 256).alias("ends_sha256"))
    below = nodes.where("depth > 0").select(F.col("depth") - 1, "parent").unionByName(tops.select(F.col("depth") - 1, F.col("head").alias("parent")))
    children = below.toDF("depth", "name").groupBy("depth", "name").agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["depth", "name"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    counted = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                           ((F.col("n_convs") - 1) * F.col("words")).alias("saved")).unionByName(
        tops.select("conv_id", F.col("depth") - 1, "n_leaves", "saved_tokens").toDF("conv_id", "depth", "leaves", "saved"))
    counted = counted.groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    sums = head.select("conv_id", "depth", "name").join(counted, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "name", F.expr("stack(2, 'leaves', coalesce(leaves, 0L), 'saved', coalesce(saved, 0L)) AS (what, amount)"))
    sums = with_running_total(sums, -F.col("depth"), "amount", ["conv_id", "what"], "below")
    sums = sums.groupBy("depth", "name").agg(F.sum(F.when(F.col("what") == "leaves", F.col("below"))).alias("n_leaves"),
                                             F.sum(F.when(F.col("what") == "saved", F.col("below"))).alias("saved_tokens"))
    return nodes.join(sums, ["depth", "name"])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns(conv_id, place, role, text)``, the root included.

    Members of a node are the conversations that begin with its turns.  Returns conv_id (the
    smallest member), depth, parent_conv_id (the parent's conv_id; null for the root), n_convs
    (members), n_children, n_leaves (childless nodes from here down), saved_tokens (words that
    need no second storing from here down) and ends_sha256 (of the ascending ids of the members
    that end here, joined by commas).

    ``place`` counts the turns of a conversation from 1; a row with place 0 makes a conversation
    without turns a member of the root.  Without conversations there is no root.
    """
    tables = StoredTables(turns.sparkSession, "conversation_trie")
    rows = tables.store(turns.withColumn("depth", F.col("place")).select(
        "conv_id", "depth", F.xxhash64("role", "text").alias("turn"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        _turn_name().alias("step")))
    roots = rows.select("conv_id").distinct().selectExpr("conv_id", "0L AS depth", "0L AS turn", "0L AS words", "CAST(0 AS DECIMAL(31,0)) AS step")
    # (depth, name) is a node; left counts a conversation's turns from there on
    rows = with_running_total(rows.where("depth > 0").unionByName(roots), "depth", "step", ["conv_id"], "name")
    rows = with_running_total(rows, -F.col("depth"), F.lit(1).cast("long"), ["conv_id"], "left")
    rows = tables.store(rows.withColumn("parent", (F.col("name") - F.col("step")).cast("string")).withColumn("name", F.col("name").cast("string"))
                        .drop("step"))

    burst = tables.store(rows.groupBy("depth", "name").agg(F.sum("left").alias("size"))
                         .where((F.col("depth") == 0) | (F.col("size") > CONTAINER_TURNS)).select("depth", "name"))
    if burst.count() <= BROADCAST_NODES:
        burst = F.broadcast(burst)
    head = tables.store(rows.join(burst, ["depth", "name"], "left_semi"))
    kept = rows.join(burst, ["depth", "name"], "left_anti")
    top = F.first(F.struct("name", "parent")).over(Window.partitionBy("conv_id").orderBy("depth"))     # at most a container's turns each
    kept = tables.store(kept.withColumn("top", top).select("conv_id", "depth", "turn", "words", F.col("top.name").alias("container"),
                                                           F.col("top.parent").alias("head")))
    shards = 1 + kept.count() // SHARD_TURNS
    swept = tables.store(kept.groupBy(F.pmod(F.xxhash64("container"), F.lit(shards))).applyInArrow(_sweep, NODE + ", head string"))
    tops = swept.where("head IS NOT NULL")

    nodes = tables.store(_head_nodes(head, tops))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("head"), F.col("conv_id").alias("over"))
    everything = swept.unionByName(nodes.withColumnRenamed("parent", "head").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*swept.columns))
    return (everything.join(parents, ["depth", "head"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "over"))
            .select(*COLUMNS))


def trie_of_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each regrafted on the opening of its family."""
    return prefix_trie(regrafted(numbered_turns(read_table(spark, data_dir, "conversations"))))
