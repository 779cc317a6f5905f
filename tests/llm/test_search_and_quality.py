"""Ranked search and quality rules against plain Python, on the smallest tables and odd rows made up for the tests."""

import re
from collections import Counter
from math import floor, log

import pytest

from kestrel.llm import lexical_search, quality
from kestrel.sources.tables import read_table

ODD = ["", None, " \n\t ", "one", "One one ONE", "zwei\x00zwei é", "la " * 300, "a|b|c " * 40, "x" * 30_000, "a\x1cb c é d", "line\nline\n \n\nline\n"]
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_by_hand(docs, items, k=10):
    bags = {i: Counter(terms(t)) for i, t in docs.items()}
    bags = {i: b for i, b in bags.items() if b}
    n_docs, length = len(bags), sum(b.total() for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    found = []
    for item, text in items.items():
        scores = []
        for i, bag in bags.items():
            m = 25 + 75 * bag.total() * n_docs // length
            scores.append((-sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                                for t in terms(text) if bag[t]), i))
        found += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranked_search_equals_scoring_every_document(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 4)
    docs, items = (read_table(spark, f"{data_root}/{folder}", t) for t in ("documents", "benchmark"))
    want = best_by_hand({r.doc_id: r.text for r in docs.collect()}, {r.item_id: r.text for r in items.collect()})
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items).collect())) == want


def test_ranked_search_of_odd_rows(spark):
    docs = {i: t for i, t in enumerate(ODD * 3)}
    items = {1: "one LA zwei", 2: None, 3: "b b é", 4: "nowhere", 5: "line"}
    table = spark.createDataFrame([(i, t, "x") for i, t in docs.items()] + [(None, "one", "x")], "doc_id long, text string, n string")
    asked = spark.createDataFrame([*items.items(), (None, "one")], "item_id long, text string")
    assert sorted(map(tuple, lexical_search.rank_documents(table, asked, 4).collect())) == best_by_hand(docs, items, 4)
    assert lexical_search.rank_documents(table.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(table, asked.limit(0)).count() == 0


def counts_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def test_quality_counts_equal_plain_python(spark, data_root):
    odd = spark.createDataFrame([(-1 - i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, kept int")
    docs = odd.select("doc_id", "text").unionByName(read_table(spark, f"{data_root}/odd", "documents").select("doc_id", "text"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in quality.judge_quality(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts_by_hand(texts[r.doc_id]), r
        assert not (r.kept and r.base_failed)
    assert quality.judge_quality(odd).count() == len(ODD) and quality.judge_quality(odd.limit(0)).count() == 0


def test_repetitive_and_encoded_texts_are_rejected(spark):
    import base64
    import random
    rng = random.Random(3)
    letters = "etaoinshrdlucmfwypvbgkjqxz"
    known = ["".join(rng.choices(letters, range(26, 0, -1), k=rng.randrange(2, 10))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(known, [1 / (i + 1) for i in range(3000)], k=n))
    encoded = lambda n: " ".join(base64.b64encode(rng.randbytes(57)).decode() for _ in range(n))
    cycle = " ".join(known[:4])
    drill = "\n".join(f"{cycle} {i}" for i in range(3000))             # no five words repeat, yet nothing new is said
    texts = {1: prose(40), 2: prose(900), 3: prose(30_000), 4: encoded(200), 5: drill, 6: prose(900) + "\n" + encoded(100)}
    got = quality.judge_quality(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in got} == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}
