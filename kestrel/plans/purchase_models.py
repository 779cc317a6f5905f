"""Predicted customer lifetime value: the customer summary, BG/NBD and gamma-gamma
fits by penalised maximum likelihood, purchase forecasts, calibration and the
discounted value per customer.

The fits are distributed: customers are folded to distinct (x, t_x, T) or
(x, m) rows with a weight, written once to the shared folder, and every
optimiser step is one Spark job that returns only the weighted log-likelihood
sums at a handful of parameter points.  The driver's Newton steps act on those
few numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import clv_models as M
from kestrel.functions.columns import elapsed_days, ts_literal
from kestrel.operators.ordering import materialize, quantile_bins
from kestrel.plans.retail import prepared_lines, valid_sales
from kestrel.session import run_dir
from kestrel.sources.io import write_csv
from kestrel.sources.tables import read_table

DEFAULT_AS_OF = "2023-12-11 00:00:00"
BGNBD_DEFAULTS = {"r": 1.5, "alpha": 8.0, "a": 0.8, "b": 2.5}
GG_DEFAULTS = {"p": 3.0, "q": 4.0, "v": 15.0}
WEEKS_PER_MONTH = 4.345
QUARTILE_LABELS = ["D", "C", "B", "A"]


# Customer summary --------------------------------------------------------------

def summary_from_lines(lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per repeat customer: recency and age T in weeks, invoices, mean spend per invoice."""
    prep = prepared_lines(lines)
    per_invoice = (prep.groupBy("customer_id", "invoice")
                       .agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"),
                            F.sum(F.col("total_price").cast("decimal(30,10)")).alias("amount")))
    per_customer = (per_invoice.groupBy("customer_id")
                               .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                    F.count(F.lit(1)).alias("frequency"),
                                    F.sum("amount").cast("double").alias("total")))
    return (per_customer.where(F.col("frequency") > 1)
            .select("customer_id",
                    (elapsed_days(F.col("first"), F.col("last")) / 7.0).alias("recency"),
                    (elapsed_days(F.col("first"), ts_literal(as_of)) / 7.0).alias("T"),
                    "frequency",
                    (F.col("total") / F.col("frequency")).alias("monetary")))


def lifetime_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-customer summary for the purchase models (repeat customers only)."""
    return summary_from_lines(read_table(spark, data_dir, "invoice_lines"), as_of)


# Distributed penalised maximum likelihood ---------------------------------------

def _weighted_loglik_sums(data: DataFrame, columns: list[str], points: np.ndarray, model: str) -> tuple[np.ndarray, float]:
    """Sum of weight x log-likelihood over all rows at each parameter point (one Spark job)."""
    pts = [list(map(float, p)) for p in points]
    loglik = M.bgnbd_loglik if model == "bgnbd" else M.gamma_gamma_loglik

    def partial(batches):
        acc = np.zeros(len(pts))
        wsum = 0.0
        for pdf in batches:
            arrays = [pdf[c].to_numpy(dtype="float64") for c in columns]
            w = pdf["w"].to_numpy(dtype="float64")
            wsum += float(w.sum())
            for j, p in enumerate(pts):
                acc[j] += float(np.dot(w, loglik(p, *arrays)))
        yield pd.DataFrame({"j": np.arange(len(pts), dtype="int32"), "s": acc, "w": np.full(len(pts), wsum)})

    rows = (data.mapInPandas(partial, "j int, s double, w double")
                .groupBy("j").agg(F.sum("s").alias("s"), F.sum("w").alias("w")).collect())
    sums = np.zeros(len(pts))
    total = 0.0
    for row in rows:
        sums[row["j"]] = row["s"]
        total = row["w"]
    return sums, total


@dataclass
class FitResult:
    params: np.ndarray
    loss: float
    converged: bool
    iterations: int


def _stencil(theta: np.ndarray, h: float) -> list[np.ndarray]:
    d = len(theta)
    pts = [theta.copy()]
    for i in range(d):
        for s in (1, -1):
            p = theta.copy()
            p[i] += s * h
            pts.append(p)
    for i in range(d):
        for j in range(i + 1, d):
            for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
                p = theta.copy()
                p[i] += si * h
                p[j] += sj * h
                pts.append(p)
    return pts


def _newton_minimise(loss_at, theta0, max_iter: int = 60, h: float = 1e-4) -> FitResult:
    """Damped Newton on log-parameters with finite-difference derivatives.

    ``loss_at`` maps a list of log-parameter vectors to their losses in one
    distributed pass; each iteration needs one pass for the derivative stencil
    and one for the line search.
    """
    theta = np.asarray(theta0, dtype="float64")
    d = len(theta)
    converged = False
    f0 = None
    it = 0
    for it in range(1, max_iter + 1):
        f = loss_at(_stencil(theta, h))
        f0 = f[0]
        g = np.array([(f[1 + 2 * i] - f[2 + 2 * i]) / (2 * h) for i in range(d)])
        hess = np.zeros((d, d))
        for i in range(d):
            hess[i, i] = (f[1 + 2 * i] - 2 * f0 + f[2 + 2 * i]) / (h * h)
        idx = 1 + 2 * d
        for i in range(d):
            for j in range(i + 1, d):
                fpp, fpm, fmp, fmm = f[idx:idx + 4]
                idx += 4
                hess[i, j] = hess[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
        if np.max(np.abs(g)) < 1e-9:
            converged = True
            break
        lam = 0.0
        scale = max(1e-8, float(np.max(np.abs(np.diag(hess)))))
        for _ in range(60):
            try:
                np.linalg.cholesky(hess + lam * np.eye(d))
                break
            except np.linalg.LinAlgError:
                lam = max(2 * lam, 1e-6 * scale)
        step = -np.linalg.solve(hess + lam * np.eye(d), g)
        norm = np.linalg.norm(step)
        if norm > 3.0:
            step *= 3.0 / norm
        ts = [1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 0.001]
        cands = [theta + t * step for t in ts]
        fc = loss_at(cands)
        best = int(np.nanargmin(fc))
        if not fc[best] < f0:
            converged = np.max(np.abs(g)) < 1e-6
            break
        theta = cands[best]
        if abs(f0 - fc[best]) <= 1e-15 * max(1.0, abs(f0)) and np.linalg.norm(ts[best] * step) < 1e-10:
            f0 = fc[best]
            converged = True
            break
        f0 = fc[best]
    on_boundary = bool(np.any(np.abs(theta) > 15))
    return FitResult(np.exp(theta), float(f0), converged and not on_boundary, it)


def _fit(data: DataFrame, columns: list[str], model: str, penalizer: float, theta0) -> FitResult:
    def loss_at(points):
        params = np.exp(np.asarray(points))
        sums, total = _weighted_loglik_sums(data, columns, params, model)
        return -sums / total + penalizer * (params ** 2).sum(axis=1)
    return _newton_minimise(loss_at, theta0)


def fit_bgnbd(summary: DataFrame, penalizer: float = 0.001) -> tuple[dict, FitResult, int]:
    """Fit r, alpha, a, b on (frequency, recency, T); times are divided by the largest T while fitting."""
    max_t = summary.agg(F.max("T")).first()[0]
    folded = materialize(summary.groupBy("frequency", "recency", "T").agg(F.count(F.lit(1)).alias("w"))
                         .select(F.col("frequency").cast("double").alias("x"),
                                 (F.col("recency") / max_t).alias("t_x"), (F.col("T") / max_t).alias("big_t"), "w"))
    n = folded.agg(F.sum("w")).first()[0]
    res = _fit(folded, ["x", "t_x", "big_t"], "bgnbd", penalizer, np.log([1.0, 1.0, 1.0, 1.0]))
    r, alpha, a, b = res.params
    return {"r": r, "alpha": alpha * max_t, "a": a, "b": b}, res, int(n)


def fit_gamma_gamma(summary: DataFrame, penalizer: float = 0.01) -> tuple[dict, FitResult, int]:
    """Fit p, q, v on (frequency, monetary) of repeat customers."""
    folded = materialize(summary.groupBy("frequency", "monetary").agg(F.count(F.lit(1)).alias("w"))
                         .select(F.col("frequency").cast("double").alias("x"), F.col("monetary").alias("m"), "w"))
    n = folded.agg(F.sum("w")).first()[0]
    res = _fit(folded, ["x", "m"], "gg", penalizer, np.log([1.0, 1.0, 1.0]))
    p, q, v = res.params
    return {"p": p, "q": q, "v": v}, res, int(n)


def bgnbd_fit(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, penalizer: float = 0.001) -> DataFrame:
    """BG/NBD parameters r, alpha, a, b by penalised maximum likelihood, with the loss reached."""
    summary = materialize(lifetime_summary(spark, data_dir, as_of))
    params, res, n = fit_bgnbd(summary, penalizer)
    return spark.createDataFrame(
        [(float(params["r"]), float(params["alpha"]), float(params["a"]), float(params["b"]), n, res.loss,
          bool(res.converged))],
        "r double, alpha double, a double, b double, n_customers bigint, loss double, converged boolean")


def gamma_gamma_fit(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, penalizer: float = 0.01) -> DataFrame:
    """Gamma-gamma parameters p, q, v by penalised maximum likelihood, with the loss reached."""
    summary = materialize(lifetime_summary(spark, data_dir, as_of))
    params, res, n = fit_gamma_gamma(summary, penalizer)
    return spark.createDataFrame(
        [(float(params["p"]), float(params["q"]), float(params["v"]), n, res.loss)],
        "p double, q double, v double, n_customers bigint, loss double")


# Scoring with given parameters -----------------------------------------------------

def _lit(v: float) -> F.Column:
    return F.lit(float(v))


def expected_purchases_col(t, bg: dict) -> F.Column:
    return M.expected_purchases_udf(t if isinstance(t, F.Column) else _lit(t), F.col("frequency").cast("double"),
                                    F.col("recency"), F.col("T"), _lit(bg["r"]), _lit(bg["alpha"]),
                                    _lit(bg["a"]), _lit(bg["b"]))


def expected_profit_col(gg: dict) -> F.Column:
    x, m = F.col("frequency").cast("double"), F.col("monetary")
    return _lit(gg["p"]) * (_lit(gg["v"]) + x * m) / (_lit(gg["p"]) * x + _lit(gg["q"]) - 1)


def clv_col(bg: dict, gg: dict, months: int = 3, discount_rate: float = 0.01) -> F.Column:
    """Sum over months i of E[M] (E(4.345 i) - E(4.345 (i - 1))) / (1 + d)^i."""
    profit = expected_profit_col(gg)
    total = F.lit(0.0)
    prev = F.lit(0.0)
    for i in range(1, months + 1):
        cur = expected_purchases_col(WEEKS_PER_MONTH * i, bg)
        total = total + profit * (cur - prev) / (1 + discount_rate) ** i
        prev = cur
    return total


def _with_params(params: dict | None, defaults: dict) -> dict:
    out = dict(defaults)
    out.update(params or {})
    return out


def expected_purchases(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       params: dict | None = None) -> DataFrame:
    """Expected purchases of each customer in the next 1, 4 and 12 weeks."""
    bg = _with_params(params, BGNBD_DEFAULTS)
    s = lifetime_summary(spark, data_dir, as_of)
    return s.select("customer_id", expected_purchases_col(1.0, bg).alias("expected_purc_1_week"),
                    expected_purchases_col(4.0, bg).alias("expected_purc_1_month"),
                    expected_purchases_col(12.0, bg).alias("expected_purc_3_month"))


def purchase_forecast(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                      params: dict | None = None, horizons=(1, 4, 12)) -> DataFrame:
    """Expected purchases of the whole customer base over each horizon (weeks)."""
    bg = _with_params(params, BGNBD_DEFAULTS)
    s = lifetime_summary(spark, data_dir, as_of)
    h = spark.createDataFrame([(int(x),) for x in horizons], "horizon_weeks int")
    # The horizon list is a handful of values given by the caller.
    per = s.crossJoin(F.broadcast(h)).withColumn(
        "_e", expected_purchases_col(F.col("horizon_weeks").cast("double"), bg))
    return per.groupBy("horizon_weeks").agg(F.sum("_e").alias("expected_purchases"))


def purchase_calibration(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         params: dict | None = None, max_k: int = 6) -> DataFrame:
    """Observed against model-expected customers for each purchase count 0..max_k."""
    bg = _with_params(params, BGNBD_DEFAULTS)
    s = lifetime_summary(spark, data_dir, as_of).select("frequency", "T")
    ks = spark.range(0, max_k + 1).select(F.col("id").cast("int").alias("k"))
    per = s.crossJoin(F.broadcast(ks)).select(
        "k", (F.col("frequency") == F.col("k")).cast("long").alias("_obs"),
        M.count_probability_udf(F.col("k").cast("double"), F.col("T"), _lit(bg["r"]), _lit(bg["alpha"]),
                                _lit(bg["a"]), _lit(bg["b"])).alias("_p"))
    return per.groupBy("k").agg(F.sum("_obs").alias("observed"), F.sum("_p").alias("expected"))


def expected_profit(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                    params: dict | None = None) -> DataFrame:
    """Expected average spend per purchase of each customer."""
    gg = _with_params(params, GG_DEFAULTS)
    return lifetime_summary(spark, data_dir, as_of).select(
        "customer_id", expected_profit_col(gg).alias("expected_average_profit"))


def discounted_clv(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, bgnbd: dict | None = None,
                   gamma_gamma: dict | None = None, months: int = 3, discount_rate: float = 0.01) -> DataFrame:
    """Discounted customer lifetime value over the coming months."""
    bg = _with_params(bgnbd, BGNBD_DEFAULTS)
    gg = _with_params(gamma_gamma, GG_DEFAULTS)
    return lifetime_summary(spark, data_dir, as_of).select(
        "customer_id", clv_col(bg, gg, months, discount_rate).alias("clv"))


def cltv_predicted(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, month: int = 3,
                   csv_dir: str | None = None) -> DataFrame:
    """Fit both models on the customer summary and score every customer; the result is
    written as CSV with a header and returned."""
    summary = materialize(lifetime_summary(spark, data_dir, as_of))
    bg, _, _ = fit_bgnbd(summary, 0.001)
    gg, _, _ = fit_gamma_gamma(summary, 0.01)
    scored = summary.select(
        "customer_id", "recency", "T", "frequency", "monetary",
        expected_purchases_col(1.0, bg).alias("expected_purc_1_week"),
        expected_purchases_col(4.0, bg).alias("expected_purc_1_month"),
        expected_purchases_col(12.0, bg).alias("expected_purc_3_month"),
        expected_profit_col(gg).alias("expected_average_profit"),
        clv_col(bg, gg, month, 0.01).alias("clv"))
    scored = materialize(scored)
    binned = quantile_bins(scored, "clv", 4, "_bin")
    label = F.element_at(F.array(*[F.lit(x) for x in QUARTILE_LABELS]), F.col("_bin"))
    out = binned.withColumn("segment", F.when(F.col("_bin").isNull(), None).otherwise(label)).drop("_bin")
    path = csv_dir or run_dir(spark, "cltv_predicted")
    write_csv(out, path)
    return out


def purchase_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2023-09-16 00:00:00", weeks: int = 12) -> DataFrame:
    """Expected and actual purchases of every customer in the weeks after a cut-off.

    The model is fitted to the lines before the cut-off only.  Customers who have no
    summary by then, because they bought at most once, are left out.
    """
    lines = read_table(spark, data_dir, "invoice_lines")
    known = materialize(summary_from_lines(lines.where(F.col("invoice_date") < ts_literal(cutoff)), cutoff))
    params = BGNBD_DEFAULTS if known.isEmpty() else fit_bgnbd(known)[0]
    end = F.timestamp_add("WEEK", F.lit(weeks), ts_literal(cutoff))
    later = (valid_sales(lines).where((F.col("invoice_date") >= ts_literal(cutoff)) & (F.col("invoice_date") < end))
             .select("customer_id", "invoice").distinct().groupBy("customer_id").agg(F.count("*").alias("actual_purchases")))
    return known.join(later, "customer_id", "left").select(
        "customer_id", "frequency", expected_purchases_col(float(weeks), params).alias("expected_purchases"),
        F.coalesce("actual_purchases", F.lit(0).cast("long")).alias("actual_purchases"))
