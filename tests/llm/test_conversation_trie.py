"""The prefix trie against plain dictionaries, on small tables and on conversations made up for the test."""

import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from kestrel.llm import conversation_trie
from kestrel.sources.tables import read_table


def trie_by_hand(rows):
    own = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.conv_id, r.turn is not None, r.turn or 0, (r.role or "").encode(), (r.text or "").encode())):
        own[r.conv_id].append((r.role or "", r.text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = crc32(str(c).encode()) % 4
        turns = tuple(own.get(c - c % 20, [])[:h] + own[c][h:])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * words
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
                   sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def trie(turns):
    got = conversation_trie.prefix_trie(conversation_trie.regrafted(conversation_trie.numbered_turns(turns)))
    return sorted(tuple(-1 if v is None else v for v in r) for r in got.collect())


@pytest.mark.parametrize("folder,container", [("sf0.01", 1000), ("sf0.01", 12), ("odd", 40)])
def test_trie_of_conversations(spark, data_root, folder, container, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CONTAINER_TURNS", container)
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", 100)
    turns = read_table(spark, f"{data_root}/{folder}", "conversations")
    assert trie(turns) == trie_by_hand(turns.collect())


def test_copies_long_conversations_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CONTAINER_TURNS", 10)
    rows = [(c, t, "user", f"turn {t} of many") for c in range(0, 60) for t in range(3)]            # copies
    rows += [(c, t, "user", f"a {t if t < 50 else (c, t)}") for c in (100, 101, 120) for t in range(60)]
    rows += [(201, 0, None, None), (202, None, "user", ""), (202, None, "user", ""), (203, 1, "b", "x"), (203, 1, "a", "y")]
    turns = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    assert trie(turns) == trie_by_hand(turns.collect())
    assert trie(turns.limit(0)) == []
