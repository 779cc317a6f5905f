"""Reports, ratings and rule lists against pandas, on regular and odd tables."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from kestrel.plans import baskets, lifetime, ranking, reports, retail, rfm
from kestrel.sources.tables import RAW_TABLES, read_table
from tests.helpers import assert_frames_close


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    loaded: dict[str, pd.DataFrame] = {}

    def load(name):
        if name not in loaded:
            loaded[name] = read_table(spark, data_dir, name).toPandas()
        return loaded[name]
    return data_dir, load


def test_column_profiles(spark, tables):
    data_dir, load = tables
    got = {(r.table_name, r.column_name): (r.null_count, r.has_nulls) for r in reports.null_profile(spark, data_dir).collect()}
    assert got == {(t, c): (n, n > 0) for t in RAW_TABLES for c, n in load(t).isna().sum().items()}
    lines = load("invoice_lines")
    names = {"count": "count", "mean": "mean", "std": "std", "min": "min", "5%": "p05", "10%": "p10", "25%": "p25", "50%": "p50",
             "75%": "p75", "90%": "p90", "95%": "p95", "99%": "p99", "max": "max"}
    want = lines[["quantity", "price", "customer_id"]].astype(float).describe(percentiles=[.05, .1, .25, .5, .75, .9, .95, .99])
    want = want.rename(index=names).T.rename_axis("column_name").reset_index()
    assert_frames_close(reports.describe(spark, data_dir).toPandas(), want, ["column_name"])
    columns = ["purchase_count", "rating", "comment_count", *[f"stars_{i}" for i in range(5, 0, -1)]]
    want = load("courses")[columns].astype(float).agg(["mean", "min", "max", "sum"]).T.rename_axis("column_name").reset_index()
    assert_frames_close(reports.numeric_summary(spark, data_dir).toPandas(), want, ["column_name"])


def test_filled_reviews(spark, tables):
    data_dir, load = tables
    reviews, courses = load("course_reviews"), load("courses")
    names = courses["instructor_name"].value_counts()
    common = min(names.index[names == names.max()])
    want = reviews[["review_id", "course_id"]].assign(progress_filled=reviews["progress"].fillna(reviews["progress"].median()))
    want["instructor_filled"] = want["course_id"].map(courses.set_index("course_id")["instructor_name"].fillna(common))
    got = reports.fill_statistic(spark, data_dir).toPandas()
    assert_frames_close(got, want, ["review_id", "progress_filled"])


def test_conversion_by_device_and_metric_band(spark, tables):
    data_dir, load = tables
    rows = load("ab_observations")
    band = pd.cut(rows["metric"], [0, 10, 50, 200, np.inf], labels=["b1", "b2", "b3", "b4"])
    cells = rows.assign(cell=rows["segment"] + "_" + band.astype(object)).dropna(subset="cell").groupby(["experiment", "cell"])["converted"].mean()
    got = reports.pivot_multi(spark, data_dir).toPandas().set_index("experiment").stack()
    assert len(got) == len(cells) and np.allclose(got.loc[cells.index], cells)


def test_words_of_descriptions(spark, tables):
    data_dir, load = tables
    want = Counter(w for d in load("invoice_lines")["description"].dropna() for w in re.sub("[,.]", " ", d).upper().split())
    assert {r.word: r.n for r in reports.description_word_counts(spark, data_dir).collect()} == want


def test_estimates_keep_their_bounds(spark, tables):
    data_dir, load = tables
    lines = load("invoice_lines")
    exact = lines.assign(month=lines["invoice_date"].dt.strftime("%Y-%m-01")).groupby(["month", "country"])["customer_id"].nunique()
    got = {(str(r.month), r.country): r.approx_customers for r in reports.approx_distinct_customers(spark, data_dir).collect()}
    assert sorted(got) == sorted(exact.index)
    off = np.array([abs(got[k] - n) / max(n, 1) for k, n in exact.items()])
    assert off.max() <= 0.15 and (off <= 0.05).mean() >= 0.95
    codes, n = lines["stock_code"].value_counts(), len(lines)
    found = {r.stock_code: r.est_lines for r in reports.approx_top_items(spark, data_dir).collect()}
    assert set(codes.index[codes >= 0.01 * n]) <= set(found) <= set(codes.index[codes >= 0.009 * n])
    assert all(abs(codes[c] - e) <= 0.001 * n for c, e in found.items())
    sales = retail.valid_sales(read_table(spark, data_dir, "invoice_lines")).toPandas()
    for r in retail.approx_thresholds(spark, data_dir).collect():
        x = np.sort(sales[r.column_name].astype(float))
        for p, q in ((0.01, r.q01), (0.99, r.q99)):
            low, high = np.searchsorted(x, q, "left") + 1, np.searchsorted(x, q, "right")
            assert low <= high and low - 0.001 * len(x) <= p * len(x) <= high + 0.001 * len(x)
        assert np.isclose(r.up_limit, r.q99 + 1.5 * (r.q99 - r.q01)) and np.isclose(r.low_limit, r.q01 - 1.5 * (r.q99 - r.q01))


def test_vector_statistics(spark, mid_dir):
    vectors = {r.vec_id: r.embedding for r in read_table(spark, mid_dir, "embeddings").collect()}
    for r in reports.embedding_stats(spark, mid_dir).collect():
        x = np.array(vectors[r.vec_id], dtype=float)
        assert (r.dims, r.n_positive, list(r.head)) == (len(x), (x > 0).sum(), vectors[r.vec_id][:3])
        assert np.allclose([r.l2_norm, r.min_value, r.max_value, r.scaled_sum], [np.sqrt((x * x).sum()), x.min(), x.max(), 2 * x.sum()], atol=1e-5)


def test_course_ratings_and_leaderboard(spark, tables):
    data_dir, load = tables
    reviews, courses = load("course_reviews"), load("courses").set_index("course_id")
    days = (pd.Timestamp("2023-12-11") - pd.to_datetime(reviews["reviewed_at"])).dt.days

    def banded(x, edges, weights):
        means = reviews["rating"].groupby([reviews["course_id"], pd.cut(x, [-np.inf, *edges, np.inf], labels=False)]).mean().unstack()
        return (means.reindex(columns=range(4)) * weights).sum(axis=1, skipna=False) / 100
    want = pd.DataFrame({"time_weighted_rating": banded(days, [30, 90, 180], [28, 26, 24, 22]),
                         "user_weighted_rating": banded(reviews["progress"], [10, 45, 75], [22, 24, 26, 28])})
    want = want.reindex(reviews["course_id"].unique()).rename_axis("course_id")
    want["course_rating"], want["course_name"] = want.mean(axis=1, skipna=False), courses["course_name"].reindex(want.index)
    assert_frames_close(ranking.blended_rating(spark, data_dir).toPandas(), want.reset_index(), ["course_id"])

    stars, k = courses[[f"stars_{i}" for i in range(1, 6)]].to_numpy(float), np.arange(1, 6)
    n = stars.sum(axis=1)
    share = (stars + 1) / (n + 5)[:, None]
    bar = np.where(n == 0, 0, share @ k - 1.959963984540054 * np.sqrt((share @ k**2 - (share @ k) ** 2) / (n + 6)))
    scaled = lambda x: 1 + 4 * (x - x.min()) / (x.max() - x.min())
    weighted = 0.32 * scaled(courses["comment_count"]) + 0.26 * scaled(courses["purchase_count"]) + 0.42 * courses["rating"]
    scores = pd.DataFrame({"bar_score": bar, "weighted_sorting_score": weighted, "hybrid_sorting_score": 0.6 * bar + 0.4 * weighted}).reset_index()
    assert_frames_close(ranking.hybrid_sort_score(spark, data_dir).toPandas(), scores, ["course_id"])
    best = scores.assign(category=scores["course_id"].map(courses["category"])).dropna()
    best = best.sort_values(["hybrid_sorting_score", "course_id"], ascending=[False, True]).groupby("category").head(20)
    best["rank"] = best.groupby("category").cumcount() + 1
    got = ranking.course_leaderboard(spark, data_dir).toPandas()
    assert {(r.category, r.rank, r.course_id) for r in got.itertuples()} == {(r.category, r.rank, r.course_id) for r in best.itertuples()}


def test_crosstab_counts_customers_of_both_segmentations(spark, tables):
    data_dir, _ = tables
    first = rfm.rfm_segments(spark, data_dir).toPandas().set_index("customer_id")["segment"]
    second = lifetime.cltv_historical(spark, data_dir).toPandas().set_index("customer_id")["segment"].dropna()
    want = Counter((first[c], s) for c, s in second.items() if c in first)
    assert {(r.rfm_segment, r.cltv_segment): r.n_customers for r in lifetime.segment_cltv_crosstab(spark, data_dir).collect()} == want


def test_rule_lists(spark, mid_dir):
    rules = baskets.association_rules(spark, mid_dir, min_support=0.02).toPandas()
    rules["a"], rules["c"] = rules["antecedents"].map(",".join), rules["consequents"].map(",".join)
    strong = rules[(rules["support"] > 0.021) & (rules["confidence"] > 0.1) & (rules["lift"] > 1.2)]
    strong = strong.sort_values(["confidence", "lift", "a", "c"], ascending=[False, False, True, True])
    got = baskets.strong_rules(spark, mid_dir, min_support=0.02, min_sup=0.021, min_lift=1.2).toPandas().sort_values("rank")
    assert len(strong) and list(zip(got["antecedents"].map(",".join), got["consequents"].map(",".join))) == list(zip(strong["a"], strong["c"]))
    each = rules.explode("antecedents").sort_values(["lift", "confidence", "a", "c"], ascending=[False, False, True, True]).groupby("antecedents").head(2)
    want = {(r.antecedents, min(r.consequents), round(r.lift, 9)) for r in each.itertuples()}
    got = baskets.rule_recommend(spark, mid_dir, min_support=0.02, rec_count=2).collect()
    assert {(r.stock_code, r.recommended_code, round(r.lift, 9)) for r in got} == want
