import numpy as np
import pandas as pd

from kestrel.plans import rfm, retail
from kestrel.operators.ordering import exact_percentiles, quantile_bins, with_position
from tests.helpers import assert_frames_close, duck


def test_rfm_metrics_matches_sql(spark, mid_dir):
    got = rfm.rfm_metrics(spark, mid_dir).toPandas()
    want = duck(mid_dir, rfm.RFM_METRICS_SQL)
    assert_frames_close(got, want, ["customer_id"])


def test_rfm_scores_follow_pandas_quantiles(spark, mid_dir):
    got = rfm.rfm_scores(spark, mid_dir).toPandas().sort_values("customer_id").reset_index(drop=True)
    r = pd.qcut(got["recency"].rank(method="dense"), 5, labels=False)  # only used for shape
    assert len(r) == len(got)
    edges = np.percentile(got["recency"], [20, 40, 60, 80])
    want_r = 6 - (1 + (got["recency"].to_numpy()[:, None] > edges[None, :]).sum(axis=1))
    assert (got["recency_score"].to_numpy() == want_r).all()
    edges_m = np.percentile(got["monetary"], [20, 40, 60, 80])
    want_m = 1 + (got["monetary"].to_numpy()[:, None] > edges_m[None, :]).sum(axis=1)
    assert (got["monetary_score"].to_numpy() == want_m).all()
    pos = got.sort_values(["frequency", "customer_id"]).assign(pos=np.arange(1, len(got) + 1))
    edges_f = np.percentile(pos["pos"], [20, 40, 60, 80])
    pos["want_f"] = 1 + (pos["pos"].to_numpy()[:, None] > edges_f[None, :]).sum(axis=1)
    merged = got.merge(pos[["customer_id", "want_f"]], on="customer_id")
    assert (merged["frequency_score"] == merged["want_f"]).all()
    assert (got["rfm_score"] == got["recency_score"].astype(str) + got["frequency_score"].astype(str)).all()


def test_segment_of_every_score_cell(spark):
    # one line per recency score from 1 to 5, one name per frequency score from 1 to 5
    want = [["hibernating", "hibernating", "at_risk", "at_risk", "cant_loose"],
            ["hibernating", "hibernating", "at_risk", "at_risk", "cant_loose"],
            ["about_to_sleep", "about_to_sleep", "need_attention", "loyal_customers", "loyal_customers"],
            ["promising", "potential_loyalists", "potential_loyalists", "loyal_customers", "loyal_customers"],
            ["new_customers", "potential_loyalists", "potential_loyalists", "champions", "champions"]]
    cells = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)], "r int, f int")
    for row in cells.select("r", "f", rfm.segment_of(cells.r, cells.f).alias("s")).collect():
        assert row.s == want[row.r - 1][row.f - 1]


def test_segment_members_are_exported(spark, small_dir, out_dir):
    got = rfm.segment_members(spark, small_dir, ["champions", "no_such_segment"], csv_dir=out_dir + "/m")
    back = spark.read.csv(out_dir + "/m/segment=champions", header=True)
    assert sorted(int(r.customer_id) for r in back.collect()) == sorted(r.customer_id for r in got.collect())
    assert spark.read.csv(out_dir + "/m/segment=no_such_segment", header=True).count() == 0


def test_score_cells_hold_every_customer_once(spark, small_dir):
    cells = [f"{r}{f}" for r in range(1, 6) for f in range(1, 6)]
    scores = rfm.rfm_scores(spark, small_dir).toPandas()
    got = rfm.score_cell_members(spark, small_dir, cells).toPandas()
    assert sorted(got.customer_id) == sorted(scores.customer_id)
    best = rfm.score_cell_members(spark, small_dir, ["55", "55", "99"]).toPandas()
    assert sorted(best.customer_id) == sorted(scores[scores.rfm_score == "55"].customer_id)


def test_segments_and_profile_laws(spark, mid_dir, out_dir):
    seg = rfm.rfm_segments(spark, mid_dir, csv_dir=out_dir + "/seg").toPandas()
    assert seg["segment"].notna().all()
    prof = rfm.segment_profile(spark, mid_dir).toPandas()
    assert prof["n_customers"].sum() == len(seg)
    assert np.isclose(prof["monetary_sum"].sum(), seg["monetary"].sum())
    assert prof["recency_sum"].sum() == seg["recency"].sum()


def test_segment_members_writes_one_file_per_segment(spark, mid_dir, out_dir):
    wanted = ["champions", "no_such_segment"]
    got = rfm.segment_members(spark, mid_dir, wanted, csv_dir=out_dir).toPandas()
    seg = rfm.rfm_segments(spark, mid_dir).toPandas()
    assert set(got["customer_id"]) == set(seg.loc[seg.segment == "champions", "customer_id"])
    back = spark.read.option("header", True).csv(out_dir + "/segment=champions").count()
    assert back == len(got)
    empty = spark.read.option("header", True).csv(out_dir + "/segment=no_such_segment")
    assert empty.count() == 0 and empty.columns == ["customer_id"]


def test_positions_are_global_and_stable(spark):
    df = spark.range(2000).selectExpr("id % 7 AS g", "id DIV 3 AS v", "id").repartition(5)
    got = with_position(df, ["v", "id"], ["g"], name="pos").toPandas()
    want = got.sort_values(["g", "v", "id"]).groupby("g").cumcount() + 1
    assert (got.sort_values(["g", "v", "id"])["pos"].to_numpy() == want.to_numpy()).all()


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.lognormal(3, 1, 3000), 2)
    df = spark.createDataFrame(pd.DataFrame({"g": rng.integers(0, 3, 3000), "x": vals}))
    got = exact_percentiles(df, "x", [0.01, 0.5, 0.99], ["g"], ["a", "b", "c"]).toPandas().set_index("g")
    for g, part in pd.DataFrame({"g": df.toPandas()["g"], "x": vals}).groupby("g"):
        want = np.percentile(part["x"], [1, 50, 99])
        assert np.allclose(got.loc[g, ["a", "b", "c"]].to_numpy(dtype=float), want)


def test_quantile_bins_on_edges(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "x long")
    got = [r.b for r in quantile_bins(df, "x", 5, "b").orderBy("x").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_outlier_thresholds_match_sql(spark, mid_dir):
    got = retail.outlier_thresholds(spark, mid_dir).toPandas()
    want = duck(mid_dir, retail.OUTLIER_THRESHOLDS_SQL)
    assert_frames_close(got, want, ["column_name"])


def _segments_by_hand(lines, as_of):
    seen = lines[(lines["invoice_date"] < as_of)].assign(amount=lines["quantity"] * lines["price"])
    own = seen.groupby("customer_id").agg(last=("invoice_date", "max"), frequency=("invoice", "nunique"), monetary=("amount", "sum"))
    own = own[own["monetary"] > 1e-9].reset_index()
    own["days"] = (as_of - own["last"]).dt.days
    n = len(own)
    edge = lambda values, k: sorted(values)[k * (n - 1) // 5]
    recency = 5 - sum((own["days"] > edge(own["days"], k)).astype(int) for k in range(1, 5))
    place = own.sort_values(["frequency", "customer_id"]).reset_index()["index"].argsort()
    frequency = 1 + sum((5 * place > k * (n - 1)).astype(int) for k in range(1, 5))
    return {c: (r, f) for c, r, f in zip(own["customer_id"], recency, frequency)}


def test_monthly_segments_see_only_earlier_lines(spark, mid_dir, out_dir):
    changes = rfm.segment_changes(spark, mid_dir, "2022-01-01", "2022-09-01", out_dir + "/history").collect()
    history = spark.read.parquet(out_dir + "/history").toPandas()
    lines = retail.drop_cancelled(retail.drop_incomplete(rfm.read_table(spark, mid_dir, "invoice_lines"))).toPandas()
    for month in ("2022-01-01", "2022-04-01", "2022-09-01"):
        got = history[history["as_of"].astype(str) == month]
        assert dict(zip(got["customer_id"], zip(got["recency_score"], got["frequency_score"]))) == _segments_by_hand(lines, pd.Timestamp(month))
    current = {}
    for r in sorted(changes, key=lambda r: r["as_of"]):
        assert current.get(r.customer_id) == r.from_segment != r.to_segment
        current[r.customer_id] = r.to_segment
    last = history[history["as_of"].astype(str) == "2022-09-01"]
    assert {c: s for c, s in current.items() if s} == dict(zip(last["customer_id"], last["segment"]))


def test_ranking_pages_make_up_the_ranking(spark, small_dir):
    everyone = rfm.rfm_metrics(spark, small_dir).toPandas()
    everyone = everyone.assign(cents=everyone["monetary"].round(2)).sort_values(["cents", "customer_id"], ascending=[False, True])
    got = [r.customer_id for a, b in ((0, 7), (7, -4), (-4, None))
           for r in sorted(rfm.customer_ranking_page(spark, small_dir, a, b).collect(), key=lambda r: r.position)]
    assert got == everyone["customer_id"].tolist()
