"""Which purchase each returned unit cancels, oldest purchase first.

Units wait in a queue per customer and product: purchases add to its end, returns take
from its front.  No queue is kept.  Running totals tell which unit numbers a purchase
added and which a return took, and a purchase and a return share the units that both name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import contains_literal
from kestrel.sources.tables import read_table


def match_returns(lines: DataFrame) -> DataFrame:
    """One row per return and purchase that share units, and one per return for its units without a purchase.

    Lines are summed per customer, product, invoice and time first.  All steps share one
    shuffle by customer and product, and every window only looks back, so a long history
    streams through its task instead of being held there.
    """
    group = ["customer_id", "stock_code"]
    sums = (lines.where("customer_id IS NOT NULL").groupBy(*group, "invoice", "invoice_date").agg(F.sum("quantity").alias("units"))
            .withColumn("returned", contains_literal(F.col("invoice"), "C").cast("int"))
            .where(F.when(F.col("returned") == 1, F.col("units") < 0).otherwise(F.col("units") > 0)))
    history = Window.partitionBy(*group).orderBy("invoice_date", "returned", "invoice")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asked = F.when(F.col("returned") == 1, -F.col("units")).otherwise(0)
    bought = F.when(F.col("returned") == 0, F.col("units")).otherwise(0)
    totals = sums.withColumns({"asked": F.sum(asked).over(so_far), "bought": F.sum(bought).over(so_far)})
    # returns asked for more than was there by as much as they were ever ahead of the purchases
    totals = totals.withColumn("missed", F.greatest(F.lit(0), F.max(F.col("asked") - F.col("bought")).over(so_far)))
    totals = totals.withColumn("unmatched", F.col("missed") - F.lag("missed", 1, 0).over(history))
    took = (F.col("returned") == 1) & (-F.col("units") > F.col("unmatched"))
    event = F.struct("invoice", "invoice_date")
    ends = totals.withColumn("last_unit", F.when(F.col("returned") == 1, F.col("asked") - F.col("missed")).otherwise(F.col("bought")))
    # from the last unit down: the purchase and the return passed latest are those that name the unit
    down = Window.partitionBy(*group).orderBy(F.desc("last_unit"), "returned", "invoice_date", "invoice")
    passed = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = ends.select(
        *group, event.alias("event"), "unmatched",
        F.last(F.when(F.col("returned") == 0, event), ignorenulls=True).over(passed).alias("purchase"),
        F.last(F.when(took, event), ignorenulls=True).over(passed).alias("taker"),
        (F.col("last_unit") - F.lead("last_unit", 1, 0).over(down)).alias("units"))
    matches = F.array(
        F.struct(F.col("taker").alias("by"), F.col("purchase").alias("of"), F.when(F.col("taker").isNotNull(), F.col("units")).alias("quantity")),
        F.struct(F.col("event").alias("by"), F.lit(None).cast("struct<invoice:string,invoice_date:timestamp_ntz>").alias("of"),
                 F.col("unmatched").alias("quantity")))
    return (shared.select(*group, F.inline(matches)).where("quantity > 0")
            .select(*group, F.col("by.invoice").alias("return_invoice"), F.col("by.invoice_date").alias("returned_at"),
                    F.col("of.invoice").alias("purchase_invoice"), F.col("of.invoice_date").alias("purchased_at"), "quantity"))


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned unit with the purchase it cancels, so that sales can be counted net of returns."""
    return match_returns(read_table(spark, data_dir, "invoice_lines"))
