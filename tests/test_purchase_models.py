"""The purchase and spend models against their published formulas."""

from math import lgamma, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions import clv_models
from kestrel.plans import purchase_models as models
from kestrel.plans import retail
from kestrel.sources.tables import read_table

gamma_log = np.vectorize(lgamma)


@pytest.fixture(scope="module")
def customers(spark, mid_dir):
    return models.lifetime_summary(spark, mid_dir).toPandas().set_index("customer_id")


def test_summary_follows_the_cleaned_lines(spark, mid_dir, customers):
    lines = retail.valid_sales(read_table(spark, mid_dir, "invoice_lines")).toPandas()
    for c in ("quantity", "price"):
        low, high = np.quantile(lines[c], [0.01, 0.99])
        lines[c] = lines[c].astype(float).clip(low - 1.5 * (high - low), high + 1.5 * (high - low))
    prepared = retail.retail_prep(spark, mid_dir).toPandas()
    assert len(prepared) == len(lines) and np.isclose(prepared["total_price"].sum(), (lines["quantity"] * lines["price"]).sum())
    lines["amount"] = lines["quantity"] * lines["price"]
    own = lines.groupby("customer_id").agg(first=("invoice_date", "min"), last=("invoice_date", "max"), frequency=("invoice", "nunique"), total=("amount", "sum"))
    own = own[own["frequency"] > 1].loc[customers.index]
    assert len(own) == len(customers) and (own["frequency"] == customers["frequency"]).all()
    assert np.allclose(customers["recency"], (own["last"] - own["first"]).dt.days / 7)
    assert np.allclose(customers["T"], (np.datetime64("2023-12-11") - own["first"]).dt.days / 7)
    assert np.allclose(customers["monetary"], own["total"] / own["frequency"])


def test_known_values(spark):
    one = spark.createDataFrame([(4, 20.0, 30.0, 20.0)], "frequency long, recency double, T double, monetary double")
    got = one.select(models.expected_purchases_col(12.0, models.BGNBD_DEFAULTS), models.expected_profit_col(models.GG_DEFAULTS)).first()
    assert np.allclose(got, (0.881618, 19), atol=1e-6)
    assert np.isclose(clv_models.gamma_gamma_loglik([3, 4, 15], np.array([4.0]), np.array([20.0]))[0], -3.836038, atol=1e-6)


def purchase_loss(p, x, t_x, t):
    r, alpha, a, b = p
    known = gamma_log(r + x) - lgamma(r) + r * log(alpha) + lgamma(a + b) + gamma_log(b + x) - lgamma(b) - gamma_log(a + b + x)
    alive, gone = -(r + x) * np.log(alpha + t), log(a) - np.log(b + x - 1) - (r + x) * np.log(alpha + t_x)
    return -(known + np.logaddexp(alive, gone)).mean() + 0.001 * sum(v * v for v in p)


def spend_loss(p, x, m):
    p, q, v = p
    value = (gamma_log(p * x + q) - gamma_log(p * x) - lgamma(q) + q * log(v) + (p * x - 1) * np.log(m) + p * x * np.log(x)
             - (p * x + q) * np.log(x * m + v))
    return -value.mean() + 0.01 * (p * p + q * q + v * v)


def test_fits_are_minima_of_the_published_likelihoods(spark, mid_dir, customers):
    x, top = customers["frequency"].to_numpy(float), customers["T"].max()
    bought, spent = models.bgnbd_fit(spark, mid_dir).first(), models.gamma_gamma_fit(spark, mid_dir).first()
    for loss, args, best, reached in (
            (purchase_loss, (x, customers["recency"] / top, customers["T"] / top), [bought.r, bought.alpha / top, bought.a, bought.b], bought.loss),
            (spend_loss, (x, customers["monetary"]), [spent.p, spent.q, spent.v], spent.loss)):
        assert np.isclose(loss(best, *args), reached, rtol=1e-8)
        for i in range(len(best)):
            for factor in (0.98, 1.02):
                assert loss([v * factor if i == j else v for j, v in enumerate(best)], *args) > reached
    assert bought.n_customers == spent.n_customers == len(customers) and bought.converged


def test_forecasts_profit_and_value_belong_together(spark, mid_dir, customers):
    each = models.expected_purchases(spark, mid_dir).toPandas().set_index("customer_id").loc[customers.index]
    total = {r.horizon_weeks: r.expected_purchases for r in models.purchase_forecast(spark, mid_dir).collect()}
    assert np.allclose([total[1], total[4], total[12]], each.sum())
    profit = models.expected_profit(spark, mid_dir).toPandas().set_index("customer_id").loc[customers.index]["expected_average_profit"]
    x, m = customers["frequency"], customers["monetary"]
    assert np.allclose(profit, 3 * (15 + x * m) / (3 * x + 3))
    summary = models.lifetime_summary(spark, mid_dir)
    weeks = summary.select("customer_id", *[models.expected_purchases_col(4.345 * i, models.BGNBD_DEFAULTS).alias(str(i)) for i in (1, 2, 3)])
    weeks = weeks.toPandas().set_index("customer_id").loc[customers.index]
    value = profit * (weeks["1"] / 1.01 + (weeks["2"] - weeks["1"]) / 1.01**2 + (weeks["3"] - weeks["2"]) / 1.01**3)
    got = models.discounted_clv(spark, mid_dir).toPandas().set_index("customer_id").loc[customers.index]["clv"]
    assert np.allclose(got, value)


def test_calibration_counts_and_probabilities(spark, mid_dir, customers):
    got = models.purchase_calibration(spark, mid_dir, max_k=400).toPandas().set_index("k")
    assert got["observed"].to_dict() == {k: int((customers["frequency"] == k).sum()) for k in range(401)}
    assert np.isclose(got["expected"].sum(), len(customers), rtol=1e-3)
    assert np.isclose(got["expected"][0], ((8 / (8 + customers["T"])) ** 1.5).sum())


def test_predicted_value_is_cut_at_quartiles(spark, mid_dir, out_dir, customers):
    got = models.cltv_predicted(spark, mid_dir, csv_dir=out_dir + "/csv").toPandas()
    edges = np.quantile(got["clv"], [0.25, 0.5, 0.75])
    assert len(got) == len(customers) == spark.read.csv(out_dir + "/csv", header=True).count()
    assert (got["segment"] == np.array(["D", "C", "B", "A"])[(got["clv"].to_numpy()[:, None] > edges).sum(axis=1)]).all()


def test_backtest_never_sees_later_lines(spark, mid_dir, out_dir):
    cutoff, lines = "2023-06-01 00:00:00", read_table(spark, mid_dir, "invoice_lines")
    got = models.purchase_backtest(spark, mid_dir, cutoff, 8).toPandas().set_index("customer_id")
    later = retail.valid_sales(lines).where(F.col("invoice_date").between(cutoff, "2023-07-26 23:59:59.999999")).toPandas()
    actual = later.groupby("customer_id")["invoice"].nunique()
    assert (got["actual_purchases"] == actual.reindex(got.index).fillna(0)).all() and got["actual_purchases"].sum() > 0
    lines.where(F.col("invoice_date") < cutoff).write.parquet(out_dir + "/invoice_lines.parquet")
    alone = models.purchase_backtest(spark, out_dir, cutoff, 8).toPandas().set_index("customer_id").loc[got.index]
    assert (alone["frequency"] == got["frequency"]).all() and np.allclose(alone["expected_purchases"], got["expected_purchases"], rtol=1e-6)
    assert (alone["actual_purchases"] == 0).all()
