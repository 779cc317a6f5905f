"""How customers behave after their first purchase: monthly retention and follow-up products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import line_amount
from kestrel.operators.ordering import materialize, with_position
from kestrel.plans.lifetime import totals_lines
from kestrel.plans.retail import valid_sales
from kestrel.sources.tables import read_table


def retention_by_cohort(lines: DataFrame) -> DataFrame:
    """Customers and revenue of every first-purchase month in each month from then on.

    Lines are folded per customer and month before customers meet their first month, and
    what is left after that is bounded by the calendar.
    """
    monthly = (totals_lines(lines).groupBy("customer_id", F.trunc("invoice_date", "month").alias("month"))
               .agg(F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("amount")))
    joined = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    seen = materialize(joined.groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("amount").alias("amount")))
    last = seen.agg(F.max("month").alias("last"))
    months = F.explode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("month")
    cohorts = (seen.where("month = cohort").select("cohort", F.col("active").alias("cohort_size")).crossJoin(F.broadcast(last))
               .select("cohort", "cohort_size", months))
    active = F.coalesce("active", F.lit(0))
    return cohorts.join(seen, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_size", active.alias("active_customers"),
        (active / F.col("cohort_size")).alias("retention"), F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("revenue"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month come back in every later month, and what they spend."""
    return retention_by_cohort(read_table(spark, data_dir, "invoice_lines"))


def products_bought_later(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Ordered pairs of products that at least ``min_support`` of the customers bought one after the other.

    A customer's first purchase of one product and last purchase of the other decide, so a
    customer has one row per product however often they buy.  Only products that enough
    customers bought can be in a pair.  Pairs are counted where they are found, so what is
    shuffled is bounded by the square of those products, not by the customers.
    """
    spans = materialize(lines.groupBy("customer_id", "stock_code").agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")))
    n = spans.select("customer_id").distinct().count()
    enough = lambda count: F.col(count) / F.lit(float(n or 1)) >= float(min_support)
    common = spans.groupBy("stock_code").agg(F.count("*").alias("holders")).where(enough("holders"))
    common = materialize(with_position(common, ["stock_code"], name="code"))
    held = materialize(spans.join(common.select("stock_code", "code"), "stock_code").select("customer_id", "code", "first", "last"))
    before = held.select("customer_id", F.col("code").alias("a"), "first")
    after = held.select("customer_id", F.col("code").alias("b"), "last")
    pairs = (before.join(after, "customer_id").where(F.col("first") < F.col("last"))
             .groupBy("a", "b").agg(F.count("*").alias("n_customers")).where(enough("n_customers")))
    a = common.select(F.col("code").alias("a"), F.col("stock_code").alias("first_code"), F.col("holders").alias("first_holders"))
    b = common.select(F.col("code").alias("b"), F.col("stock_code").alias("next_code"), F.col("holders").alias("next_holders"))
    confidence = F.col("n_customers") / F.col("first_holders")
    return pairs.join(a, "a").join(b, "b").select(
        "first_code", "next_code", "n_customers", (F.col("n_customers") / F.lit(float(n or 1))).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("next_holders") / F.lit(float(n or 1)))).alias("lift"))


def followup_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Which products customers buy in a later order after a given product, for follow-up offers."""
    return products_bought_later(valid_sales(read_table(spark, data_dir, "invoice_lines")), min_support)
