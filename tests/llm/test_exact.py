"""Operators with an exact result, against brute force or the way back, on rows made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tokenizers

from kestrel.llm import bit_sliced, bpe, chat, mixing, near_duplicates, neighbours, repeats, secrets, url_filter, vectors
from kestrel.llm.words import rolling_hashes, word_chunks

DOCS = "doc_id long, text string, source string, score double"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts, near and exact copies of them, shared passages, and odd rows."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(rng.randrange(60)) for _ in range(n))
    base, passage = [text(120) for _ in range(12)], text(70)
    rows = list(base)
    for t in base:
        w = t.split(" ")
        for n in (1, 2, 3, 4, 6):
            v = list(w)
            for _ in range(n):
                v[rng.randrange(len(v))] = "new" + str(rng.randrange(9))
            rows.append(" ".join(v))
        rows += [t, t.upper() + "\n", text(30) + " " + passage + "\t" + text(20)]
    rows += ["", None, " \n ", "one", "one", "one two", "la " * 300, "la " * 200, "x" * 50_000, "a\x1cb\u00a0c é"]
    rng.shuffle(rows)
    table = [(i * 3, t, [None, "a", "b", "Z"][i % 4], 0.5) for i, t in enumerate(rows)]
    return spark.createDataFrame(table, DOCS).repartition(5), {i: t for i, t, _, _ in table}


def test_near_duplicate_groups_equal_brute_force(docs):
    table, texts = docs
    low = {i: words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in texts.items()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in low.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = near_duplicates.link_near_duplicates(table).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == group[r.doc_id]) for r in got)


def test_two_copies_are_found_among_many_unlike_versions(spark):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(400)]

    def version(changes):
        changed = set(rng.sample(range(5, 395, 6), changes))
        return " ".join(f"x{rng.randrange(10**9)}" if i in changed else w for i, w in enumerate(base))
    texts = [version(3 if i in (400, 700) else 9) for i in range(1000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gone = near_duplicates.link_near_duplicates(table).where("NOT kept").collect()
    assert [(r.doc_id, r.component_id) for r in gone] == [(700, 400)]


def test_long_chains_are_one_component(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in near_duplicates.components(chain).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_repeated_passages_equal_brute_force(docs):
    table, texts = docs
    first = {}
    for i in sorted(texts):
        w = words(texts[i])
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for r in repeats.remove_repeats(table).collect():
        w = words(texts[r.doc_id])
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < r.doc_id for j in range(50)}
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_a_line_in_most_documents_does_not_fill_one_task(spark, monkeypatch):
    rng = random.Random(2)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    # the smallest hash makes the line name nearly every window that holds it
    lines = [text(8) for _ in range(2000)]
    hashes = [rolling_hashes(c.hashes[a:a + 8], 8)[0] for c in word_chunks(pa.array(lines)) for a in c.cuts[:-1]]
    line, passage = lines[int(np.argmin(hashes))], text(60)
    texts = [f"{text(60)} {line} {passage if i in (50, 90) else text(60)}" for i in range(300)]
    search = repeats.first_holders

    def bounded(pieces, holders, length):
        assert sum(map(len, pieces)) <= 8000
        return search(pieces, holders, length)
    monkeypatch.setattr(repeats, "first_holders", bounded)
    monkeypatch.setattr(repeats, "WORDS_PER_SHARD", 2000)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(table).collect()}
    assert removed == {i: 68 if i == 90 else 0 for i in range(300)}


def test_cutting_long_columns_needs_little_memory():
    column = pa.array([" ".join(f"w{i * j}" for j in range(400)) for i in range(1500)])
    list(repeats._named_runs(column[:1], 50))
    tracemalloc.start()
    runs = sum(len(text) for text, *_ in repeats._named_runs(column, 50))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs > 1500 and column.nbytes > 3 << 20
    assert peak < 20 << 20


def test_tokens_equal_the_library(docs):
    table, texts = docs
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = bpe.decode(bpe.encode(table, keep=["doc_id"])).collect()
    assert len(coded) == len(texts)
    for r in coded:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_odd_characters_and_control_strings_encode_as_in_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = tokenizers.Tokenizer.from_file(path), bpe.Tokenizer(open(path, encoding="utf-8").read())
    texts = ["aaaaaaa AAA aa", "x<|endoftext|>y <|startoftext|>", "ΟΔΟΣ İ ß é́ 日本 ٣½", "don'tell 'reality we'll", "a\x1cb\x00", "😀!!??"]
    assert [np.frombuffer(i, "<u4").tolist() for i in own.encode_batch(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_mix_meets_targets_and_does_not_depend_on_order(docs):
    table, texts = docs
    mixed = lambda t: {r.doc_id: r for r in mixing.mix_sources(t, block_words=16).collect()}
    got, again = mixed(table), mixed(table.repartition(3, "text"))
    assert got == again and got.keys() == texts.keys()
    taken = {i: sum(p.n_words for p in r.pieces) for i, r in got.items()}
    assert all(r["size"] == len(words(texts[i])) and taken[i] <= 3 * r["size"] for i, r in got.items())
    frame = pd.DataFrame([(r.source_size, r.target, taken[i]) for i, r in got.items()], columns=["size", "target", "taken"])
    sums = frame.groupby(["size", "target"]).taken.sum().reset_index()
    assert sums.target.sum() == pytest.approx(sum(len(words(t)) for t in texts.values()))
    assert (abs(sums.taken - sums.target) <= 32).all()
    pieces = mixing.mixed_texts(table, block_words=16).collect()
    assert sum(len(words(p.text)) for p in pieces) == sum(taken.values())


def test_secrets_by_pattern_and_by_guess_cost(spark):
    # The credentials below are made up for this test.
    text = 'é Token = "abcdefghijkl" pwd: gK#9v!xQ2m&Z pwd=password2020 AKIAABCDEFGHIJKLMN 0123456789abcdef secret=short'
    spans = secrets.secret_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("assign", 'Token = "abcdefghijkl'), ("guess", "gK#9v!xQ2m&Z"), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef")]
    assert secrets.guess_cost("aaaaaaaaaaaa") < secrets.guess_cost("qwertyuiop12") < secrets.guess_cost("xk7Qz!p0Wd#2")
    table = spark.createDataFrame([(1, text, 7), (2, None, 8), (3, "", 9)], "doc_id long, text string, secrets int")
    assert [r.text for r in secrets.redact(table.select("doc_id", "text")).orderBy("doc_id").collect()] == [
        'é [assign]" pwd: [guess] pwd=password2020 [access] [hex] secret=short', None, ""]
    assert {r.doc_id: len(r.secrets) for r in secrets.find_secrets(table).collect()} == {1: 4, 2: 0, 3: 0}


def test_words_of_the_documents_are_no_secrets(spark):
    # The credentials below are made up for this test.
    plain = ["patience is required", "Patience was required, étonnamment", "required: patience, étonnamment", "étonnamment"]
    asked = ["password: required", "secret: patience", "pwd: étonnamment", *["pwd: vqzjxkwpfh"] * 4]
    table = spark.createDataFrame(list(enumerate(plain + asked)), "doc_id long, text string")
    assert [r.text for r in secrets.redact(table).orderBy("doc_id").collect()] == plain + asked[:3] + ["pwd: [guess]"] * 4


def test_cascade_answers_every_key_exactly(spark):
    pages = spark.range(3000).selectExpr("id AS page_id", "concat('http://H', id % 1500, '.example.biz/a?b') AS url", "'x' AS verdict")
    odd = spark.createDataFrame([(-1, None, "x"), (-2, "no scheme", "x"), (-3, "a://example.net/en/b#c", "x"), (-4, "a://example.net", "x")], pages.schema)
    listed = spark.range(0, 1500, 7).selectExpr("concat('h', id, '.example.biz') AS host")
    for size in (10**6, 100):
        got = {r.page_id: r for r in url_filter.filter_urls(pages.union(odd), listed, hosts_per_cascade=size).collect()}
        assert len(got) == 3004
        assert all((got[i].verdict == "block") == (i % 1500 % 7 == 0) for i in range(3000))
        assert (got[-3].rule, got[-3].verdict, got[-3].path) == ("example.net/en/", "allow", "/en/b")
        assert [(got[i].host, got[i].path, got[i].rule) for i in (-1, -2, -4)] == [("", "", None), ("", "", None), ("example.net", "", None)]


def test_chat_windows_read_back_whole(spark):
    # Chat turns made up for this test; some hold the template's own marks.
    rng = random.Random(3)
    marks = ["<|im_end|>", "<|im_start|>assistant", "<\\|", "plain words here", "\n", "<"]
    rows = []
    for conv in (1, 2, None):
        rows += [(conv, 0, "system", "be kind <|")] if conv else []
        rows += [(conv, t, ("user", "assistant", None, "odd\nrole")[rng.randrange(4)], " ".join(rng.choices(marks, k=rng.choice((0, 3, 12, 90)))) or None)
                 for t in range(1, 40)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(table, budget=160, history=40)
    assert windows.where("window > 0 AND n_repeated > 1").count()
    assert windows.where("tokens > 160 AND n_turns - n_repeated > 1").count() == 0
    for r in chat.digest_conversations(windows).collect():
        own = sorted(((t, ro or "", tx or "") for c, t, ro, tx in rows if c == r.conv_id))
        said, learned = "".join(f"{ro}\n{tx}\n" for _, ro, tx in own), "".join(tx for _, ro, tx in own if ro == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(own), digest(said), len(learned), digest(learned))


def test_searches_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced, "ROWS_PER_BLOCK", 130)
    monkeypatch.setattr(bit_sliced, "QUERIES_PER_BLOCK", 9)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(600, 12)).round(2)
    points[100:200] = points[100]                       # ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, vector array<double>")
    whole = spark.createDataFrame([(i, np.floor(v * 8).tolist()) for i, v in enumerate(points)], "vec_id long, vector array<double>")
    got = bit_sliced.search_inner_product(whole, whole.where("vec_id % 20 = 0"), 9).toPandas().sort_values(["query_id", "rank"])
    near = neighbours.nearest_by_cosine(table, table.where("vec_id % 20 = 0").select("vec_id"), 5).toPandas().sort_values(["query_id", "rank"])
    ids, hits = np.arange(600), 0
    for q in range(0, 600, 20):
        score = (np.floor(points * 8) @ np.floor(points[q] * 8)).astype(int)
        best = [i for i in np.lexsort((ids, -score)) if i != q][:9]
        assert got[got.query_id == q].vec_id.tolist() == best and got[got.query_id == q].score.tolist() == score[best].tolist()
        cosine = (points * points[q]).sum(axis=1) / np.linalg.norm(points, axis=1) / np.linalg.norm(points[q])
        hits += len({i for i in np.argsort(-cosine, kind="stable") if i != q} and set([i for i in np.argsort(-cosine, kind="stable") if i != q][:5]) & set(near[near.query_id == q].vec_id))
    assert hits >= 0.9 * 30 * 5 * 0.9                    # ties may be ordered otherwise by rounding


def test_a_longer_vector_does_not_hide_the_others(spark):
    rows = [(i, [float(i % 7 + 1), float(i % 5), 1.0]) for i in range(60)] + [(100 + i, [1.0, 2.0, 3.0, float(i)]) for i in range(2)]
    table = vectors.usable_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>"), "vector")
    asked = table.where("vec_id IN (0, 100)")
    for found in (bit_sliced.search_inner_product(table, asked, 3), neighbours.nearest_by_cosine(table, asked.select("vec_id"), 3)):
        got = [(r.query_id, r.vec_id) for r in found.collect()]
        assert sum(q == 0 and v < 60 for q, v in got) == 3 and [v for q, v in got if q == 100] == [101] and len(got) == 4


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, url string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    points = spark.createDataFrame([], "vec_id long, vector array<double>")
    for made in (near_duplicates.link_near_duplicates(docs), repeats.remove_repeats(docs), bpe.encode(docs), mixing.mix_sources(docs),
                 mixing.mixed_texts(docs), secrets.find_secrets(docs), url_filter.filter_urls(pages, pages.selectExpr("url AS host")),
                 chat.digest_conversations(chat.format_windows(turns)), bit_sliced.search_inner_product(points, points, 3),
                 neighbours.nearest_by_cosine(points, points.select("vec_id"), 3)):
        assert made.count() == 0
