"""Cleaning of raw invoice lines shared by the customer and basket jobs.

The jobs clean differently on purpose, so each step is its own function:
drop incomplete lines, drop cancellations, keep positive quantity and price,
and clamp quantity and price to outlier limits from the 1st and 99th percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import not_contains
from kestrel.operators.selection import percentiles_of
from kestrel.sources.tables import read_table

LIMIT_COLUMNS = ("quantity", "price")


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Drop a line when any of its columns is null."""
    return lines.dropna(how="any")


def drop_cancelled(lines: DataFrame) -> DataFrame:
    """Drop lines whose invoice number contains 'C' anywhere (case-sensitive)."""
    return lines.where(not_contains(F.col("invoice"), "C"))


def keep_positive(lines: DataFrame, quantity: bool = True, price: bool = True) -> DataFrame:
    cond = F.lit(True)
    if quantity:
        cond = cond & (F.col("quantity") > 0)
    if price:
        cond = cond & (F.col("price") > 0)
    return lines.where(cond)


def valid_sales(lines: DataFrame) -> DataFrame:
    """Complete, non-cancelled lines with positive quantity and price."""
    return keep_positive(drop_cancelled(drop_incomplete(lines)))


def limits_table(lines: DataFrame, columns=LIMIT_COLUMNS, exact: bool = True,
                 accuracy: int = 10000) -> DataFrame:
    """Per column: q01, q99 and the limits q01 - 1.5d and q99 + 1.5d with d = q99 - q01.

    ``exact`` finds interpolated order statistics by counting; otherwise a mergeable
    sketch (``percentile_approx``) answers in one pass.
    """
    if exact:
        found = percentiles_of(lines, columns, [0.01, 0.99])
        out = lines.sparkSession.createDataFrame([(c, *found[c]) for c in columns], "column_name string, q01 double, q99 double")
    else:
        q = [F.percentile_approx(F.col(c).cast("double"), [0.01, 0.99], accuracy) for c in columns]
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_q{i}")[0].alias("q01"), F.col(f"_q{i}")[1].alias("q99"))
                         for i, c in enumerate(columns)])
        out = lines.agg(*[x.alias(f"_q{i}") for i, x in enumerate(q)]).select(F.inline(rows))
    d = F.col("q99") - F.col("q01")
    return out.select("column_name", "q01", "q99",
                      (F.col("q01") - 1.5 * d).alias("low_limit"),
                      (F.col("q99") + 1.5 * d).alias("up_limit"))


def clamp_to_limits(lines: DataFrame, limits: DataFrame, columns=LIMIT_COLUMNS) -> DataFrame:
    """Clamp each column to its limits, without rounding; nulls stay null.

    The limits table has one row per column, so it is pivoted to a single row
    and broadcast: its size does not grow with the data.
    """
    one_row = limits.agg(*[F.max(F.when(F.col("column_name") == c, F.col(k))).alias(f"_{c}_{k}")
                           for c in columns for k in ("low_limit", "up_limit")])
    joined = lines.crossJoin(F.broadcast(one_row))
    for c in columns:
        lo, hi = F.col(f"_{c}_low_limit"), F.col(f"_{c}_up_limit")
        x = F.col(c).cast("double")
        joined = joined.withColumn(c, F.when(x < lo, lo).when(x > hi, hi).otherwise(x))
    return joined.drop(*[f"_{c}_{k}" for c in columns for k in ("low_limit", "up_limit")])


def prepared_lines(lines: DataFrame) -> DataFrame:
    """Lines for lifetime-value and basket jobs: valid sales, clamped, with total_price."""
    sales = valid_sales(lines)
    clamped = clamp_to_limits(sales, limits_table(sales))
    return clamped.withColumn("total_price", F.col("quantity") * F.col("price"))


def retail_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean retail lines: drop incomplete and cancelled lines, keep positive quantity and
    price, clamp both to outlier limits, and add total_price."""
    return prepared_lines(read_table(spark, data_dir, "invoice_lines"))


def outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier limits for quantity and price from exact 1st and 99th percentiles of valid sales."""
    return limits_table(valid_sales(read_table(spark, data_dir, "invoice_lines")))


def approx_thresholds(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Outlier limits from approximate percentiles: one pass, fixed-size sketches.

    With ``accuracy`` 10000 the rank error is at most n/10000, well inside 0.001 n.
    """
    return limits_table(valid_sales(read_table(spark, data_dir, "invoice_lines")), exact=False,
                        accuracy=accuracy)


OUTLIER_THRESHOLDS_SQL = """
WITH s AS (
  SELECT * FROM invoice_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL AND ingested_at IS NOT NULL
    AND strpos(invoice, 'C') = 0 AND quantity > 0 AND price > 0),
q AS (
  SELECT 'quantity' AS column_name,
         quantile_cont(CAST(quantity AS DOUBLE), 0.01) AS q01, quantile_cont(CAST(quantity AS DOUBLE), 0.99) AS q99 FROM s
  UNION ALL
  SELECT 'price', quantile_cont(price, 0.01), quantile_cont(price, 0.99) FROM s)
SELECT column_name, q01, q99, q01 - 1.5 * (q99 - q01) AS low_limit, q99 + 1.5 * (q99 - q01) AS up_limit FROM q
"""
