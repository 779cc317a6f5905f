"""Byte-pair encoding with a deterministic automaton, and decoding from its arc labels.

The automaton starts as the byte-by-byte trie of the words to encode.  Every merge
``u v -> uv`` is then compiled into it, lowest rank first: where ``u`` leads from p to q
and ``v`` from q to r, the arc q to r is replaced by one from p to r labelled ``uv``,
while q keeps its other arcs.  What is left is deterministic: a word has one path from
the root, and that path's labels are its tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kestrel.llm.batches import with_computed
from kestrel.sources.tables import read_table

#: Words whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it is printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordAutomaton:
    """Tokens of words, given as sequences of start symbols, under a list of merges.

    ``merges`` maps u << 16 | v to rank << 16 | uv.  Each token must come from one merge only,
    so that whatever a merge makes possible has a higher rank than the merge itself.
    """

    def __init__(self, merges: dict[int, int]):
        self.merges = merges

    def encode(self, words: Iterable[list[int]]) -> list[list[int]]:
        """The tokens of each word.  The last symbol of a word must not occur within words."""
        step: dict[int, int] = {}
        parent, label, first, sibling = [0], [0], [0], [0]
        finals = []
        for word in words:
            state = 0
            for symbol in word:
                key = state << 16 | symbol
                after = step.get(key)
                if after is None:
                    after = step[key] = len(parent)
                    parent.append(state)
                    label.append(symbol)
                    sibling.append(first[state])
                    first.append(0)
                    first[state] = after
                state = after
            finals.append(state)
        self._compile(parent, label, first, sibling)
        out = []
        for state in finals:
            tokens = []
            while state:
                tokens.append(label[state])
                state = parent[state]
            tokens.reverse()
            out.append(tokens)
        return out

    def _compile(self, parent: list[int], label: list[int], first: list[int], sibling: list[int]) -> None:
        """Apply the merges to the trie, by rank and then from the left.

        ``waiting`` has, for each rank, the states where its merge may end; along a path
        their numbers rise from the left.  ``moved`` lists the states that merges have hung
        below a state, while those of the trie are linked as siblings.
        """
        get, moved, waiting = self.merges.get, {}, {}
        for r, (p, v) in enumerate(zip(parent, label)):
            if p and (found := get(label[p] << 16 | v)) is not None:
                waiting.setdefault(found >> 16, []).append(r)
        ranks = list(waiting)
        heapify(ranks)

        def wait(found: int, r: int) -> None:
            if (states := waiting.get(found >> 16)) is None:
                waiting[found >> 16] = [r]
                heappush(ranks, found >> 16)
            else:
                states.append(r)

        while ranks:
            rank = heappop(ranks)
            for r in sorted(waiting.pop(rank)):
                q = parent[r]
                found = get(label[q] << 16 | label[r]) if q else None
                if found is None or found >> 16 != rank:      # an earlier merge took one of the two arcs
                    continue
                p = parent[r] = parent[q]
                merged = label[r] = found & 0xFFFF
                if p:
                    moved.setdefault(p, []).append(r)
                    if (found := get(label[p] << 16 | merged)) is not None:
                        wait(found, r)
                merged <<= 16
                c = first[r]
                while c:
                    if parent[c] == r and (found := get(merged | label[c])) is not None:
                        wait(found, c)
                    c = sibling[c]
                for c in moved.get(r, ()):
                    if parent[c] == r and (found := get(merged | label[c])) is not None:
                        wait(found, c)


class Tokenizer:
    """Encoder and decoder for a byte-level BPE vocabulary with word ends, from its JSON description.

    Strings of added tokens are cut out first.  The rest is normalised (NFC, lower case),
    cut into words by the file's pattern, and encoded word by word.
    """

    def __init__(self, description: str, remembered: int = REMEMBERED_WORDS):
        self.remembered = remembered
        spec = json.loads(description)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.automaton = WordAutomaton({vocab[u] << 16 | vocab[v]: rank << 16 | vocab[u + v]
                                        for rank, (u, v) in enumerate(spec["model"]["merges"])})
        if len({found & 0xFFFF for found in self.automaton.merges.values()}) < len(spec["model"]["merges"]):
            raise ValueError("two merges of this vocabulary make the same token")
        letters = _byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + suffix] for c in letters]
        self.byte = {c: b for b, c in enumerate(letters)}
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.library = tokenizers.Tokenizer.from_str(description)
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.labels = {i: t for t, i in [*vocab.items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]}
        self.chunks: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    def _words(self, chunk: str) -> list[bytes]:
        """The words of a chunk.  Beyond Latin letters the library cuts them, whose tables of letters may be of another age."""
        if chunk.isascii() or max(chunk) < "\u0250":
            return [w.encode() for w in self.word.findall(unicodedata.normalize("NFC", chunk).lower())]
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(chunk))
        return [bytes(map(self.byte.__getitem__, w)) for w, _ in pieces]

    def _learn(self, chunks: list[str]) -> None:
        """Remember the tokens of chunks of text that hold no white space."""
        cut = [self._words(c) for c in chunks]
        new = sorted({w for ws in cut for w in ws if w not in self.words})
        tokens = self.automaton.encode([*map(self.inner.__getitem__, w[:-1]), self.last[w[-1]]] for w in new)
        self.words.update((w, array("I", t).tobytes()) for w, t in zip(new, tokens))
        known = self.words
        self.chunks.update((c, b"".join([known[w] for w in ws])) for c, ws in zip(chunks, cut))

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        cut = [self._split(t or "") for t in texts]
        new = {c for chunks in cut for c in chunks if c not in self.chunks}
        if len(self.chunks) + len(new) > self.remembered:
            self.chunks, self.words = dict(self.added), {}
            new = {c for chunks in cut for c in chunks}
        self._learn(list(new - self.added.keys()))
        self.chunks.update(self.added)
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in cut]

    def _split(self, text: str) -> list[str]:
        """Cut at white space, with strings of added tokens as chunks of their own."""
        if "<|" in text:
            parts = self.added_pattern.split(text)
            return [c for i, p in enumerate(parts) for c in ([p] if i % 2 else self._cut(p))]
        return self._cut(text)

    @staticmethod
    def _cut(text: str) -> list[str]:
        """str.split would also cut at four control characters that are no white space."""
        return regex.findall(r"\S+", text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def decode(self, ids: bytes) -> str:
        """The labels of the tokens' arcs, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, memoryview(ids).cast("I")))


_loaded: dict[str, Tokenizer] = {}


def _tokenizer(description: str) -> Tokenizer:
    key = sha256(description.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = Tokenizer(description)
    return _loaded[key]


def _shared_description(spark: SparkSession, path: str | None):
    """The tokenizer file (a few megabytes at most), read once and sent to every executor."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, path: str | None = None, text: str = "text", keep: list[str] | None = None,
           remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Add ``ids``, the tokens of the text as little-endian 32-bit integers, and ``n_tokens``.

    A task remembers the tokens of up to ``remembered`` words, about 300 bytes each.  The memory
    stays with the Python worker, so jobs that share their workers do well to lower it.
    """
    shared = _shared_description(docs.sparkSession, path)

    def start():
        tokenizer = _tokenizer(shared.value)
        tokenizer.remembered = remembered

        def compute(batch):
            ids = tokenizer.encode_batch(batch.column(text).to_pylist())
            return [ids, [len(i) // 4 for i in ids]]
        return compute
    return with_computed(docs, {"ids": T.BinaryType(), "n_tokens": T.LongType()}, start, keep)


def decode(encoded: DataFrame, path: str | None = None, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text that the tokens in ``ids`` spell; null where ``ids`` is null."""
    shared = _shared_description(encoded.sparkSession, path)

    def start():
        tokenizer = _tokenizer(shared.value)
        return lambda batch: [[None if i is None else tokenizer.decode(i) for i in batch.column(ids).to_pylist()]]
    return with_computed(encoded, {"decoded": T.StringType()}, start, keep)


def token_digests(docs: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """Encode every text and decode it again in one pass: doc_id, n_tokens and digests of ids and decoded text."""
    shared = _shared_description(docs.sparkSession, path)

    def start():
        tokenizer = _tokenizer(shared.value)

        def compute(batch):
            ids = tokenizer.encode_batch(batch.column(text).to_pylist())
            return [[len(i) // 4 for i in ids], [sha256(i).hexdigest() for i in ids],
                    [sha256(tokenizer.decode(i).encode()).hexdigest() for i in ids]]
        return compute
    added = {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}
    return with_computed(docs.select("doc_id", text), added, start, ["doc_id"])


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, as digests that also cover the way back to text."""
    return token_digests(read_table(spark, data_dir, "documents"))
