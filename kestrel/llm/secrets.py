"""Secrets in documents: fixed patterns, and passwords judged by how hard they are to guess.

Patterns find long tokens.  A password can be shorter and hold any character, so the
value after a word like ``pwd`` is judged by the number of guesses that an attacker
needs who tries common words, dates, repeats and keyboard walks before single characters.
The words are those of the documents themselves, ranked by how many documents use them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from bisect import bisect_right
from math import log10

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.batches import with_computed
from kestrel.sources.tables import read_table

ASSIGNMENT = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
CONTEXT = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private)[_-]?key|credentials?)["']?\x20*[:=]\x20*["']?([^\s"'<>]{6,})""", re.A)
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))

#: Common parts of passwords, most frequent first.
COMMON_WORDS = (
    "password", "admin", "welcome", "love", "dragon", "monkey", "letmein", "login", "princess", "sunshine", "master",
    "shadow", "football", "baseball", "secret", "super", "hello", "summer", "winter", "spring", "autumn", "test",
    "guest", "root", "user", "change", "changeme", "default", "example", "qwerty", "pass", "word", "temp", "demo",
    "access", "server", "database", "system", "none", "null", "true", "false", "your", "here", "the", "and", "my")
#: So many words of the documents are sent to every task (about a megabyte), if so many documents use them.
MOST_WORDS, LEAST_DOCUMENTS = 100_000, 3
#: Letters of the shortest and longest word that is looked up.
WORD_LETTERS = (3, 24)
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.S)
#: Log10 of guesses from which a value in a credential's place counts as a secret.
HARD_TO_GUESS = 10.0

_NEXT_KEYS = {a + b for row in KEY_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}


def _character_cost(c: str) -> float:
    if c.isdigit():
        return log10(10)
    return log10(26) if c.isalpha() and c.isascii() else log10(33) if c.isascii() else log10(1000)


def _ranks(words: Iterable[str]) -> dict[str, int]:
    ranks: dict[str, int] = {}
    for w in words:
        ranks.setdefault(w, len(ranks) + 1)
    return ranks


COMMON_RANKS = _ranks(COMMON_WORDS)


def guess_cost(value: str, ranks: dict[str, int] = COMMON_RANKS) -> float:
    """Log10 of the guesses for the cheapest way to cut ``value`` into guessable parts.

    A word costs its rank (and a factor two if capitals are mixed in), a date the days of
    two centuries, a repeat its unit and count, a keyboard walk its start and length, and
    any other character its class.
    """
    low, n = value.lower(), len(value)
    if len(low) != n:                         # a few letters grow when lower-cased
        low = value
    spans: dict[int, list[tuple[int, float]]] = {}
    for pattern, cost in ((DATE, lambda m: log10(73_000)),
                          (REPEAT, lambda m: sum(map(_character_cost, m[1])) + log10(len(m[0]) / len(m[1])))):
        for m in pattern.finditer(value):
            spans.setdefault(m.end(), []).append((m.start(), cost(m)))
    best, walk = [0.0] * (n + 1), 0
    for end in range(1, n + 1):
        cost = best[end - 1] + _character_cost(value[end - 1])
        for start in range(max(0, end - WORD_LETTERS[1]), end - 2):
            if rank := ranks.get(low[start:end]):
                cost = min(cost, best[start] + log10(rank + 1) + (log10(2) if value[start:end] != low[start:end] else 0))
        walk = walk if end > 1 and low[end - 2:end] in _NEXT_KEYS else end - 1
        if end - walk >= 3:
            cost = min(cost, best[walk] + log10(47 * (end - walk)))
        for start, part in spans.get(end, ()):
            cost = min(cost, best[start] + part)
        best[end] = cost
    return best[n]


def document_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The words that most documents use, most frequent first; values in a credential's place do not count."""
    plain = F.regexp_replace(F.lower(F.col(text)), CONTEXT.pattern, " ")
    found = F.array_distinct(F.regexp_extract_all(plain, F.lit(r"\p{L}{%d,}" % WORD_LETTERS[0]), F.lit(0)))
    used = docs.select(F.explode(found).alias("word")).where(F.length("word") <= WORD_LETTERS[1]).groupBy("word").count()
    top = used.where(F.col("count") >= LEAST_DOCUMENTS).orderBy(F.desc("count"), "word").limit(MOST_WORDS)
    return top.select("word").toArrow().column("word").to_pylist()


def secret_spans(text: str | None, ranks: dict[str, int] = COMMON_RANKS, hard: float = HARD_TO_GUESS) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and kind; characters, end exclusive.

    Each pattern's matches are taken from the left without overlap.  A ``guess`` span is a
    value in a credential's place that no pattern touches and that is hard to guess.
    """
    if not text:
        return []
    found = [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    if "=" in text or ":" in text:            # both patterns below need one of them
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
        starts, ends = [], []                 # of the stretches that patterns cover
        for _, start, end in sorted(found, key=lambda s: s[1]):
            if ends and start <= ends[-1]:
                ends[-1] = max(end, ends[-1])
            else:
                starts.append(start)
                ends.append(end)
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            near = bisect_right(ends, start)
            if (near == len(ends) or starts[near] >= end) and guess_cost(m[1], ranks) >= hard:
                found.append(("guess", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), to every document; null texts have none."""
    words = docs.sparkSession.sparkContext.broadcast(document_words(docs, text))

    def start():
        ranks = _ranks([*COMMON_WORDS, *words.value])
        return lambda batch: [[[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t, ranks)]
                               for t in batch.column(text).to_pylist()]]
    return with_computed(docs, {"secrets": SPANS}, start, keep)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Put ``[kind]`` in the place of every secret; overlapping ones become one mark.  Columns stay."""
    words = docs.sparkSession.sparkContext.broadcast(document_words(docs, text))

    def clean(value: str | None, ranks: dict[str, int]) -> str | None:
        spans = secret_spans(value, ranks)
        if not spans:
            return value
        parts, at = [], 0
        for kind, start, end in spans:
            if start >= at:
                parts += [value[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    def start():
        ranks = _ranks([*COMMON_WORDS, *words.value])
        return lambda batch: [[clean(t, ranks) for t in batch.column(text).to_pylist()]]
    order = docs.columns
    return with_computed(docs, {text: T.StringType()}, start).select(*order)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans as text, and a digest of the patterns' own."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
