"""Historical customer lifetime value: per-customer totals, repeat and churn rates,
value = average order value x purchase frequency / churn x profit margin, and
quartile segments D (lowest) to A."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import line_amount, sum_money
from kestrel.operators.ordering import materialize, quantile_bins
from kestrel.plans.retail import drop_cancelled, drop_incomplete, keep_positive
from kestrel.plans.rfm import DEFAULT_AS_OF, rfm_segments_from_lines
from kestrel.sources.io import write_csv
from kestrel.sources.tables import read_table

QUARTILE_LABELS = ["D", "C", "B", "A"]


def totals_lines(lines: DataFrame) -> DataFrame:
    """Non-cancelled lines with positive quantity and no missing value."""
    return drop_incomplete(keep_positive(drop_cancelled(lines), quantity=True, price=False))


def customer_totals_from_lines(lines: DataFrame) -> DataFrame:
    clean = totals_lines(lines)
    per_invoice = (clean.groupBy("customer_id", "invoice")
                        .agg(F.sum("quantity").alias("units"),
                             F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("amount")))
    per_customer = (per_invoice.groupBy("customer_id")
                               .agg(F.count(F.lit(1)).alias("total_transaction"),
                                    F.sum("units").cast("long").alias("total_unit"),
                                    sum_money(F.col("amount")).alias("total_price")))
    n = per_customer.agg(F.count(F.lit(1)).alias("_n"))
    return (per_customer.crossJoin(F.broadcast(n))
            .withColumn("avg_order_value", F.try_divide(F.col("total_price"), F.col("total_transaction")))
            .withColumn("purchase_frequency", F.col("total_transaction") / F.col("_n"))
            .drop("_n"))


def repeat_churn_from_totals(totals: DataFrame) -> DataFrame:
    return (totals.agg(F.count(F.lit(1)).alias("n_customers"),
                       F.count_if(F.col("total_transaction") > 1).alias("repeat_customers"))
                  .withColumn("repeat_rate", F.try_divide(F.col("repeat_customers"), F.col("n_customers")))
                  .withColumn("churn_rate", 1 - F.col("repeat_rate")))


def cltv_from_totals(totals: DataFrame, profit: float = 0.10) -> DataFrame:
    totals = materialize(totals)
    churn = repeat_churn_from_totals(totals).select("churn_rate")
    scored = (totals.crossJoin(F.broadcast(churn))
              .withColumn("profit_margin", F.col("total_price") * F.lit(profit))
              .withColumn("customer_value", F.col("avg_order_value") * F.col("purchase_frequency"))
              .withColumn("cltv", F.when(F.col("churn_rate") == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("customer_value") / F.col("churn_rate") * F.col("profit_margin")))
              .drop("churn_rate"))
    binned = quantile_bins(scored, "cltv", 4, "_bin")
    label = F.element_at(F.array(*[F.lit(x) for x in QUARTILE_LABELS]), F.col("_bin"))
    return (binned.withColumn("segment", F.when(F.col("_bin").isNull(), None).otherwise(label))
                  .drop("_bin")
                  .select("customer_id", "total_transaction", "total_unit", "total_price", "avg_order_value",
                          "purchase_frequency", "profit_margin", "customer_value", "cltv", "segment"))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer transactions, units, spend, average order value and purchase frequency."""
    return customer_totals_from_lines(read_table(spark, data_dir, "invoice_lines"))


def repeat_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rate and churn rate of the whole customer base."""
    return repeat_churn_from_totals(customer_totals(spark, data_dir))


def cltv_historical(spark: SparkSession, data_dir: str, profit: float = 0.10,
                    csv_dir: str | None = None) -> DataFrame:
    """Historical lifetime value per customer with quartile segments D to A."""
    out = cltv_from_totals(customer_totals(spark, data_dir), profit)
    if csv_dir:
        write_csv(out, csv_dir)
    return out


def segment_cltv_crosstab(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          profit: float = 0.10) -> DataFrame:
    """How RFM segments and lifetime-value segments overlap: customers per pair."""
    lines = read_table(spark, data_dir, "invoice_lines")
    rfm = rfm_segments_from_lines(lines, as_of).select("customer_id", F.col("segment").alias("rfm_segment"))
    cltv = (cltv_from_totals(customer_totals_from_lines(lines), profit)
            .where(F.col("segment").isNotNull())
            .select("customer_id", F.col("segment").alias("cltv_segment")))
    return (rfm.join(cltv, "customer_id")
               .groupBy("rfm_segment", "cltv_segment").agg(F.count(F.lit(1)).alias("n_customers")))


_TOTALS_CTE = """
c AS (
  SELECT * FROM invoice_lines
  WHERE strpos(invoice, 'C') = 0 AND quantity > 0
    AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL AND ingested_at IS NOT NULL),
t AS (
  SELECT customer_id, count(DISTINCT invoice) AS total_transaction, CAST(sum(quantity) AS BIGINT) AS total_unit,
         CAST(sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS total_price
  FROM c GROUP BY customer_id)
"""

CUSTOMER_TOTALS_SQL = "WITH " + _TOTALS_CTE + """
SELECT customer_id, total_transaction, total_unit, total_price,
       total_price / total_transaction AS avg_order_value,
       total_transaction / (SELECT count(*) FROM t) AS purchase_frequency
FROM t
"""

REPEAT_CHURN_SQL = "WITH " + _TOTALS_CTE + """
SELECT count(*) AS n_customers, count(*) FILTER (WHERE total_transaction > 1) AS repeat_customers,
       (count(*) FILTER (WHERE total_transaction > 1)) / count(*) AS repeat_rate,
       1 - (count(*) FILTER (WHERE total_transaction > 1)) / count(*) AS churn_rate
FROM t
"""

CLTV_HISTORICAL_SQL = "WITH " + _TOTALS_CTE + """,
n AS (SELECT count(*) AS n, 1 - (count(*) FILTER (WHERE total_transaction > 1)) / count(*) AS churn FROM t),
v AS (
  SELECT customer_id, total_transaction, total_unit, total_price,
         total_price / total_transaction AS avg_order_value,
         total_transaction / n.n AS purchase_frequency,
         total_price * 0.10 AS profit_margin,
         (total_price / total_transaction) * (total_transaction / n.n) AS customer_value,
         CASE WHEN n.churn = 0 THEN NULL
              ELSE (total_price / total_transaction) * (total_transaction / n.n) / n.churn * (total_price * 0.10) END AS cltv
  FROM t, n),
e AS (SELECT quantile_cont(cltv, 0.25) AS e1, quantile_cont(cltv, 0.5) AS e2, quantile_cont(cltv, 0.75) AS e3 FROM v)
SELECT v.*, CASE WHEN cltv IS NULL THEN NULL
                 ELSE ['D', 'C', 'B', 'A'][1 + (e1 < cltv)::INT + (e2 < cltv)::INT + (e3 < cltv)::INT] END AS segment
FROM v, e
"""
