from itertools import combinations

import pytest

from kestrel.plans import baskets

# Made-up baskets for the test: a few overlapping item sets and one repeated basket.
BASKETS = [
    ("1", ["A", "B", "C"]), ("2", ["A", "B"]), ("3", ["A", "C", "D"]), ("4", ["B", "C"]),
    ("5", ["A", "B", "C", "D"]), ("6", ["A", "B", "C"]), ("7", ["E"]), ("8", ["A", "B"]),
]


def _brute_itemsets(min_support, max_len=None):
    n = len(BASKETS)
    items = sorted({i for _, b in BASKETS for i in b})
    out = {}
    for k in range(1, len(items) + 1):
        if max_len is not None and k > max_len:
            break
        for combo in combinations(items, k):
            count = sum(set(combo) <= set(b) for _, b in BASKETS)
            if count / n >= min_support:
                out[combo] = count
    return out, n


def _frame(spark):
    return spark.createDataFrame(BASKETS, "invoice string, items array<string>")


@pytest.mark.parametrize("min_support,max_len", [(0.25, None), (0.125, None), (0.25, 2), (0.375, 3)])
def test_itemsets_match_brute_force(spark, min_support, max_len):
    got = baskets.frequent_itemsets_of(_frame(spark), min_support, max_len).collect()
    want, n = _brute_itemsets(min_support, max_len)
    assert {tuple(r["itemset"]): r["count"] for r in got} == want
    for r in got:
        assert r["n_items"] == len(r["itemset"]) and r["support"] == r["count"] / n


def test_rules_match_definitions(spark):
    sets, n = _brute_itemsets(0.25)
    rules = baskets.rules_from_itemsets(baskets.frequent_itemsets_of(_frame(spark), 0.25)).collect()
    want = set()
    for s in sets:
        for k in range(1, len(s)):
            for a in combinations(s, k):
                want.add((a, tuple(x for x in s if x not in a)))
    assert {(tuple(r["antecedents"]), tuple(r["consequents"])) for r in rules} == want
    for r in rules:
        a, c = tuple(r["antecedents"]), tuple(r["consequents"])
        sup, sa, sc = sets[tuple(sorted(a + c))] / n, sets[a] / n, sets[c] / n
        assert r["support"] == pytest.approx(sup)
        assert r["confidence"] == pytest.approx(sup / sa)
        assert r["lift"] == pytest.approx(sup / sa / sc)
        assert r["leverage"] == pytest.approx(sup - sa * sc)
        if sup / sa == 1:
            assert r["conviction"] is None
        else:
            assert r["conviction"] == pytest.approx((1 - sc) / (1 - sup / sa))


def test_threshold_exactly_met_is_kept(spark):
    got = baskets.frequent_itemsets_of(_frame(spark), 1 / 8).collect()
    assert ("E",) in {tuple(r["itemset"]) for r in got}


def test_length_cap_bounds_wide_baskets(spark):
    wide = spark.createDataFrame([("1", [f"i{j:02d}" for j in range(40)])], "invoice string, items array<string>")
    assert baskets.frequent_itemsets_of(wide, 0.5, max_len=2).count() == 40 + 40 * 39 // 2


def test_itemsets_are_counted_over_many_blocks_of_baskets(spark, monkeypatch):
    for name, value in {"BASKETS": 64, "BLOCKS_PER_TASK": 2, "SETS_PER_CHUNK": 5}.items():
        monkeypatch.setattr(baskets, name, value)
    # Made-up baskets for the test: number i holds the divisors of i among 2 to 12.
    held = [[f"{d:02d}" for d in range(2, 13) if i % d == 0] for i in range(1, 1001)]
    frame = spark.createDataFrame([(str(i), items) for i, items in enumerate(held)], "invoice string, items array<string>")
    want = {}
    for items in held:
        for k in range(1, len(items) + 1):
            for combo in combinations(items, k):
                want[combo] = want.get(combo, 0) + 1
    got = {tuple(r["itemset"]): r["count"] for r in baskets.frequent_itemsets_of(frame, 0.02).collect()}
    assert got == {s: n for s, n in want.items() if n >= 20} and max(map(len, got)) > 4


def test_baskets_keep_items_with_positive_total(spark):
    # Made-up invoice lines: item Y is returned within the same invoice.
    lines = spark.createDataFrame([("1", "X", 2), ("1", "Y", 1), ("1", "Y", -1), ("2", "Y", 3)],
                                  "invoice string, stock_code string, quantity long")
    got = {r["invoice"]: list(r["items"]) for r in baskets.baskets_from_lines(lines).collect()}
    assert got == {"1": ["X"], "2": ["Y"]}


def test_lines_are_moved_once_to_their_baskets(spark):
    # Made-up invoice lines for the test: invoice 1 was written in two countries, with an item repeated and one returned.
    lines = spark.createDataFrame([("x", "1", "B", 2), ("x", "1", "A", 1), ("x", "1", "B", 1), ("y", "1", "A", 1), ("y", "1", "C", 1), ("y", "1", "C", -1)],
                                  "country string, invoice string, stock_code string, quantity long")
    one, each = baskets.baskets_from_lines(lines), baskets.country_baskets(lines, "stock_code")
    for found in (one, each):
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r["invoice"], r["items"]) for r in one.collect()] == [("1", ["A", "B"])]
    assert {(r["country"], r["invoice"]): r["items"] for r in each.collect()} == {("x", "1"): ["A", "B"], ("y", "1"): ["A"]}


@pytest.mark.parametrize("min_support,max_len", [(0.25, 4), (0.125, 2), (0.375, 3), (0.125, 1)])
def test_itemsets_of_all_countries_match_mining_each(spark, min_support, max_len):
    rows = [(c, f"{c}{k}{i}", items) for c, times in (("x", 1), ("y", 20)) for k in range(times) for i, items in BASKETS]
    got = baskets.country_itemsets(spark.createDataFrame(rows, "country string, invoice string, items array<string>"), min_support, max_len).collect()
    want, n = _brute_itemsets(min_support, max_len)
    assert {(r["country"], tuple(r["itemset"])): r["count"] for r in got} == {(c, s): k * t for s, k in want.items() for c, t in (("x", 1), ("y", 20))}
    assert all(r["support"] == want[tuple(r["itemset"])] / n and r["n_items"] == len(r["itemset"]) for r in got)


def test_country_rules_are_stored_per_country(spark, mid_dir, out_dir):
    got = baskets.country_rules(spark, mid_dir, min_baskets=100, out_dir=out_dir + "/rules")
    countries = {r["country"] for r in got.select("country").distinct().collect()}
    assert countries and countries <= {"Netherlands", "Ireland"}
    assert got.where("size(antecedents) + size(consequents) > 4").count() == 0
