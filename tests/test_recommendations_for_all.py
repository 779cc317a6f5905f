"""Recommendations for all users and baskets, against plain pandas and Python."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from kestrel.functions import rating_sums
from kestrel.plans import baskets, item_based
from kestrel.sources.tables import read_table


def _recommended_by_hand(films, ratings, min_count):
    joined = ratings.merge(films[["movie_id", "title"]], on="movie_id")
    counts = films[["movie_id", "title"]].merge(ratings[["movie_id"]], on="movie_id", how="left").groupby("title").size()
    joined = joined[joined["title"].isin(counts[counts > min_count].index)]
    per_title = joined.groupby(["user_id", "title"]).agg(rating=("rating", "mean"), last=("rated_at", "max")).reset_index()
    matrix = per_title.pivot(index="user_id", columns="title", values="rating")
    corr = matrix.corr(min_periods=2)
    rows = []
    for user, own in per_title.groupby("user_id"):
        liked = own.sort_values(["rating", "last", "title"], ascending=[False, False, True])["title"].iloc[0]
        others = corr[liked].drop(own["title"]).dropna()
        best = sorted(others.items(), key=lambda x: (-round(x[1], 10), x[0]))[:10]
        rows += [(user, i, t, liked, c) for i, (t, c) in enumerate(best, 1)]
    return pd.DataFrame(rows, columns=["user_id", "rank", "title", "liked_title", "corr"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_user_gets_the_titles_closest_to_their_favourite(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(item_based, "RATINGS_PER_TASK", 1500)
    data_dir = f"{data_root}/{folder}"
    films, ratings = (read_table(spark, data_dir, t).toPandas() for t in ("films", "film_ratings"))
    want = _recommended_by_hand(films, ratings, 20)
    got = item_based.user_recommend(spark, data_dir, min_count=20).toPandas().sort_values(["user_id", "rank"]).reset_index(drop=True)
    assert len(want) and got.drop(columns="corr").astype(object).equals(want.drop(columns="corr").astype(object))
    assert np.allclose(got["corr"], want["corr"], atol=1e-12)


def test_correlations_across_blocks_of_titles(spark):
    rng = np.random.default_rng(1)
    titles = np.array([0, 1, 2, rating_sums.TITLES, rating_sums.TITLES + 1, 3 * rating_sums.TITLES + 5])
    rows = [(u, int(t), float(rng.integers(1, 11)) / 2 if t != 2 else 3.0) for u in range(60) for t in titles if rng.random() < 0.7]
    got = item_based.title_correlations(spark.createDataFrame(rows, "user_id long, title_id long, rating double")).toPandas()
    want = pd.DataFrame(rows, columns=["u", "t", "r"]).pivot(index="u", columns="t", values="r").corr(min_periods=2)
    assert len(got) == 5 * 4                                               # title 2 has constant ratings
    assert np.allclose(got["corr"], [want.loc[a, b] for a, b in zip(got["a"], got["b"])])


def test_genre_maps_equal_the_profile(spark, mid_dir, out_dir):
    got = item_based.user_genre_profile(spark, mid_dir, out_dir + "/maps").toPandas()
    films, ratings = (read_table(spark, mid_dir, t).toPandas() for t in ("films", "film_ratings"))
    films["genre"] = films["genres"].map(lambda g: sorted(set(g.split("|")) - {""}))
    want = ratings.merge(films, on="movie_id").explode("genre").dropna(subset="genre").groupby(["user_id", "genre"])["rating"].agg(["size", "mean"])
    got = got.set_index(["user_id", "genre"]).loc[want.index]
    assert len(got) == len(want) and (got["n_ratings"] == want["size"]).all() and np.allclose(got["mean_rating"], want["mean"])
    maps = {r.user_id: r.mean_ratings for r in spark.read.parquet(out_dir + "/maps").collect()}
    assert {(u, g): m for u, gs in maps.items() for g, m in gs.items()} == got["mean_rating"].to_dict()


def _suggested_by_hand(held, rules, n):
    best = {}
    for r in rules:
        if r["country"] == held["country"] and set(r["antecedents"]) <= set(held["items"]):
            for code in set(r["consequents"]) - set(held["items"]):
                best[code] = max(best.get(code, 0), r["lift"])
    order = sorted(best, key=lambda c: (-round(best[c], 10), c))[:n]
    return [(held["country"], held["invoice"], i, c, best[c]) for i, c in enumerate(order, 1)]


def test_baskets_get_what_the_applying_rules_suggest(spark, mid_dir):
    lines = baskets.valid_sales(read_table(spark, mid_dir, "invoice_lines"))
    held = baskets.country_baskets(lines, "stock_code").cache()
    rules = baskets.country_rules(spark, mid_dir, min_support=0.04)
    known = rules.collect()
    want = [row for b in held.collect() for row in _suggested_by_hand(b, known, 5)]
    got = baskets.suggest_by_rules(held, rules).collect()
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_rules_that_do_not_apply_are_dropped_where_they_are_found(spark):
    # Made-up basket and rules: x is in no rule, and the second rule lacks b.
    held = spark.createDataFrame([("A", "1", ["a", "c", "x"])], "country string, invoice string, items array<string>")
    rules = spark.createDataFrame([("A", ["a"], ["c", "d"], 2.0), ("A", ["a"], ["e"], 3.0), ("A", ["a", "b"], ["d"], 9.0)],
                                  "country string, antecedents array<string>, consequents array<string>, lift double")
    found = baskets.applying_rules(held, rules)
    (row,) = found.collect()
    assert sorted(row["items"]) == ["a", "c"] and row["antecedents"] == ["a"]
    assert [(s["recommended_code"], s["lift"]) for s in row["suggested"]] == [("e", 3.0), ("c", 2.0), ("d", 2.0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1        # none that moves them to their baskets


def _hits_by_hand(held, rules, n):
    hits = 0
    for code in held["items"]:
        rest = {"country": held["country"], "invoice": held["invoice"], "items": [c for c in held["items"] if c != code]}
        hits += code in [row[3] for row in _suggested_by_hand(rest, rules, n)]
    return held["country"], held["invoice"], len(held["items"]), hits


@pytest.mark.parametrize("n", [1, 3])
def test_items_left_out_of_baskets_are_suggested_again(spark, n):
    # Made-up rules among ten codes, with few different lifts, so that many suggestions tie.
    rng = np.random.default_rng(n)
    draw = lambda k: sorted(rng.choice(list("abcdefghij"), k, replace=False).tolist())
    rules = []
    for country in "AB":
        for _ in range(60):
            codes = rng.permutation(draw(int(rng.integers(2, 5)))).tolist()
            cut = int(rng.integers(1, len(codes)))
            rules.append((country, sorted(codes[:cut]), sorted(codes[cut:]), float(rng.integers(1, 12)) / 3))
    held = [(c, str(i), draw(int(rng.integers(2, 7)))) for c in "ABC" for i in range(40)]
    known = spark.createDataFrame(rules, "country string, antecedents array<string>, consequents array<string>, lift double")
    shopped = spark.createDataFrame(held, "country string, invoice string, items array<string>")
    want = [_hits_by_hand(b, known.collect(), n) for b in shopped.collect()]
    got = baskets.left_out_hits(shopped, known, n).collect()
    assert sum(w[3] for w in want) > 10 and sorted(map(tuple, got)) == sorted(want)


def test_only_the_best_suggestions_of_each_rule_are_ranked_for_left_out_items(spark):
    # Made-up basket and rules: without b, the code e comes before it and only f and g after.
    held = spark.createDataFrame([("A", "1", ["a", "b"])], "country string, invoice string, items array<string>")
    rules = spark.createDataFrame([("A", ["a"], ["e"], 3.0), ("A", ["a"], ["b", "f", "g"], 2.0)],
                                  "country string, antecedents array<string>, consequents array<string>, lift double")
    for n, hits in [(1, 0), (2, 1)]:
        got = baskets.left_out_hits(held, rules, n)
        assert [tuple(r) for r in got.collect()] == [("A", "1", 2, hits)]
        assert "slice(" in got._jdf.queryExecution().optimizedPlan().toString()


def test_later_lines_leave_the_backtest_rules_alone(spark, mid_dir):
    cutoff = "2023-09-16 00:00:00"
    lines = baskets.valid_sales(read_table(spark, mid_dir, "invoice_lines"))
    earlier = baskets.country_baskets(lines.where(f"invoice_date < '{cutoff}'"), "stock_code")
    rules = baskets.rules_from_itemsets(baskets.country_itemsets(
        earlier.join(earlier.groupBy("country").count().where("count >= 100"), "country").drop("count"), 0.04, 4), ["country"]).collect()
    held = [b for b in baskets.country_baskets(lines.where(f"invoice_date >= '{cutoff}'"), "stock_code").collect() if len(b["items"]) > 1]
    got = baskets.basket_backtest(spark, mid_dir, cutoff, min_support=0.04).collect()
    assert held and sorted(map(tuple, got)) == sorted(_hits_by_hand(b, rules, 5) for b in held)


def test_readable_baskets_keep_names_apart(spark):
    # Made-up lines: one name with and without a trailing blank, and a product given back.
    lines = spark.createDataFrame([("A", "1", "mug", 2), ("A", "1", "mug ", 1), ("A", "1", "pen", 1), ("A", "1", "pen", -1), ("B", "1", "mug", 1)],
                                  "country string, invoice string, description string, quantity long")
    got = {(r.country, r.invoice): r["items"] for r in baskets.country_baskets(lines, "description").collect()}
    assert got == {("A", "1"): ["mug", "mug "], ("B", "1"): ["mug"]}


def test_users_with_few_ratings_need_no_matrices(monkeypatch):
    # Made-up ratings for the test: 3,000 users with up to 20 titles out of two blocks.
    rng = np.random.default_rng(3)
    made_up = pd.DataFrame({"user_id": rng.integers(0, 3000, 60_000), "title_id": rng.integers(0, 2 * rating_sums.TITLES, 60_000)}).drop_duplicates()
    made_up = made_up.assign(low=0, high=1, rating=rng.integers(1, 11, len(made_up)) / 2)
    rows = pa.Table.from_pandas(made_up, preserve_index=False)
    with monkeypatch.context() as patch:
        patch.setattr(rating_sums, "PAIRS", 0)
        multiplied = rating_sums.pair_sums(rows)
    monkeypatch.setattr(rating_sums, "_multiplied", None)
    assert rating_sums.pair_sums(rows).equals(multiplied) and multiplied.num_rows > 100_000
