"""RFM segmentation: recency, frequency and monetary value per customer, quintile
scores and the ten named segments used for campaign targeting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import elapsed_days, line_amount, sum_money, ts_literal
from kestrel.operators.ordering import bin_by_edges, materialize, quantile_bins, value_counts_cumulative, with_position
from kestrel.operators.selection import page_of_ranking
from kestrel.plans.retail import drop_cancelled, drop_incomplete
from kestrel.session import run_dir
from kestrel.sources.io import path_exists, store_table, write_csv
from kestrel.sources.tables import read_table

DEFAULT_AS_OF = "2023-12-11 00:00:00"
QUINTILES = [0.2, 0.4, 0.6, 0.8]


def rfm_metrics_from_lines(lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: days since the latest invoice, distinct invoices, total spend (> 0 only).

    Lines are folded per (customer, invoice) first, so the customer-level shuffle
    carries one row per invoice, and map-side partial aggregation shrinks it further.
    """
    clean = drop_cancelled(drop_incomplete(lines))
    per_invoice = (clean.groupBy("customer_id", "invoice")
                        .agg(F.max("invoice_date").alias("last_date"),
                             F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("amount")))
    per_customer = (per_invoice.groupBy("customer_id")
                               .agg(F.max("last_date").alias("last_date"),
                                    F.count(F.lit(1)).alias("frequency"),
                                    sum_money(F.col("amount")).alias("monetary")))
    return (per_customer.where(F.col("monetary") > 0)
                        .select("customer_id",
                                elapsed_days(F.col("last_date"), ts_literal(as_of)).alias("recency"),
                                "frequency", "monetary"))


def rfm_scores_from_metrics(metrics: DataFrame) -> DataFrame:
    """Quintile scores: recency reversed (5 = most recent), frequency by position, monetary by value."""
    metrics = materialize(metrics)
    # Recency is a day count: its distinct values are bounded by the history length.
    scored = quantile_bins(metrics, "recency", 5, "_r_bin", few_values=True)
    scored = quantile_bins(scored, "monetary", 5, "monetary_score")
    # Frequency is scored on positions 1..n in (frequency, customer_id) order; the
    # interpolated quintile edges of 1..n are 1 + p(n - 1), so only n is needed.
    positioned = with_position(scored, ["frequency", "customer_id"], name="_f_pos")
    n = positioned.agg(F.count(F.lit(1)).alias("_n"))
    positioned = positioned.crossJoin(F.broadcast(n))
    edges = [1 + p * (F.col("_n") - 1) for p in QUINTILES]
    out = (positioned
           .withColumn("recency_score", (6 - F.col("_r_bin")).cast("int"))
           .withColumn("frequency_score", bin_by_edges(F.col("_f_pos"), edges).cast("int"))
           .withColumn("monetary_score", F.col("monetary_score").cast("int"))
           .withColumn("rfm_score", F.concat(F.col("recency_score").cast("string"),
                                             F.col("frequency_score").cast("string"))))
    return out.select("customer_id", "recency", "frequency", "monetary",
                      "recency_score", "frequency_score", "monetary_score", "rfm_score")


def segment_of(recency: Column, frequency: Column) -> Column:
    """Segment name of a customer with these two quintile scores (5 is best)."""
    lapsed = F.when(frequency <= 2, "hibernating").when(frequency <= 4, "at_risk").otherwise("cant_loose")
    cooling = F.when(frequency <= 2, "about_to_sleep").when(frequency == 3, "need_attention").otherwise("loyal_customers")
    first_buy = F.when(recency == 5, "new_customers").otherwise("promising")
    regular = F.when(recency == 5, "champions").otherwise("loyal_customers")
    active = F.when(frequency == 1, first_buy).when(frequency <= 3, "potential_loyalists").otherwise(regular)
    return F.when(recency <= 2, lapsed).when(recency == 3, cooling).when(recency >= 4, active)


def rfm_segments_from_lines(lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    scores = rfm_scores_from_metrics(rfm_metrics_from_lines(lines, as_of))
    return scores.withColumn("segment", segment_of(F.col("recency_score"), F.col("frequency_score")))


def monthly_metrics(lines: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Recency, frequency and monetary value of each customer at every month start from ``first_month`` to ``last_month``.

    Each month start, ``as_of``, sees only the lines before it.  One pass sums the lines
    per customer and month; a running total then holds from the month after a purchase
    to the month of the next one.
    """
    first, last = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    clean = drop_cancelled(drop_incomplete(lines)).where(F.col("invoice_date") < last.cast("timestamp_ntz"))
    per_invoice = (clean.groupBy("customer_id", "invoice", F.trunc("invoice_date", "month").alias("month"))
                   .agg(F.max("invoice_date").alias("last_date"), F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("amount")))
    begun = F.min("month").over(Window.partitionBy("customer_id", "invoice")) == F.col("month")     # an invoice counts once
    monthly = (per_invoice.withColumn("begun", begun.cast("long")).groupBy("customer_id", "month")
               .agg(F.max("last_date").alias("last_date"), F.sum("begun").alias("invoices"), F.sum("amount").alias("amount")))
    so_far = Window.partitionBy("customer_id").orderBy("month")
    states = monthly.select(
        "customer_id", F.max("last_date").over(so_far).alias("last_date"), F.sum("invoices").over(so_far).alias("frequency"),
        F.sum("amount").over(so_far).cast("double").alias("monetary"), F.greatest(F.add_months("month", 1), first).alias("since"),
        F.coalesce(F.lead("month").over(so_far), last).alias("until"))
    dates = F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("as_of")
    return (states.where((F.col("since") <= F.col("until")) & (F.col("monetary") > 0))
            .select(dates, "customer_id", "last_date", "frequency", "monetary")
            .withColumn("recency", elapsed_days(F.col("last_date"), F.col("as_of").cast("timestamp_ntz")))
            .select("as_of", "customer_id", "recency", "frequency", "monetary"))


def monthly_segments(metrics: DataFrame) -> DataFrame:
    """Add the segment that every customer of ``monthly_metrics`` has among those of the same month start.

    A quintile edge lies at rank 1 + k(n - 1)/5.  As no value lies between two neighbours,
    comparing ranks in whole numbers places each value, without computing the edge.
    """
    metrics = materialize(metrics)
    sizes = metrics.groupBy("as_of").agg(F.count("*").alias("n"))
    days = value_counts_cumulative(metrics, "recency", ["as_of"]).select("as_of", "recency", (F.col("cum") - F.col("n")).alias("fewer_days"))
    placed = with_position(metrics, ["frequency", "customer_id"], ["as_of"], "place")
    # both tables are bounded by the calendar
    placed = placed.join(F.broadcast(sizes), "as_of").join(F.broadcast(days), ["as_of", "recency"])
    edges_below = lambda rank, whole: sum((F.when(F.expr(f"{k} * (n - 1) {whole} < {rank}"), 1).otherwise(0) for k in range(1, 5)), F.lit(0))
    scores = placed.withColumn("recency_score", 5 - edges_below("fewer_days", "div 5")).withColumn(
        "frequency_score", 1 + edges_below("5 * (place - 1)", ""))
    return scores.select("as_of", "customer_id", "recency", "frequency", "monetary", "recency_score", "frequency_score",
                         segment_of(F.col("recency_score"), F.col("frequency_score")).alias("segment"))


def segment_changes(spark: SparkSession, data_dir: str, first_month: str = "2022-01-01", last_month: str = "2023-12-01",
                    out_dir: str | None = None) -> DataFrame:
    """Customers whose segment differs from the one at the month start before, for every month start.

    A customer without a segment has null there; at the first month start all are new.  All
    months' segments are stored in ``out_dir`` (by default a new folder below the session's
    shared one), partitioned by ``as_of``.
    """
    lines = read_table(spark, data_dir, "invoice_lines")
    history = store_table(monthly_segments(monthly_metrics(lines, first_month, last_month)), out_dir or run_dir(spark, "segment_history"),
                          partition_by=["as_of"])
    now = history.select("as_of", "customer_id", F.col("segment").alias("to_segment"))
    before = (history.where(F.col("as_of") < F.lit(last_month).cast("date"))
              .select(F.add_months("as_of", 1).alias("as_of"), "customer_id", F.col("segment").alias("from_segment")))
    return (now.join(before, ["as_of", "customer_id"], "full").where(~F.col("from_segment").eqNullSafe(F.col("to_segment")))
            .select("as_of", "customer_id", "from_segment", "to_segment"))


def rfm_metrics(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value of each customer from raw invoice lines."""
    return rfm_metrics_from_lines(read_table(spark, data_dir, "invoice_lines"), as_of)


def rfm_scores(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Quintile R, F and M scores per customer and the combined two-digit R/F code."""
    return rfm_scores_from_metrics(rfm_metrics(spark, data_dir, as_of))


def rfm_segments(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                 csv_dir: str | None = None) -> DataFrame:
    """Every customer's RFM segment; optionally exported as CSV with a header."""
    out = rfm_segments_from_lines(read_table(spark, data_dir, "invoice_lines"), as_of)
    if csv_dir:
        write_csv(out, csv_dir)
        return spark.read.csv(csv_dir, header=True, schema=out.schema)
    return out


def segment_profile(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Size and count/mean/sum of recency, frequency and monetary value per segment."""
    seg = rfm_segments(spark, data_dir, as_of)
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("recency").alias("recency_mean"), F.sum("recency").alias("recency_sum"),
        F.avg("frequency").alias("frequency_mean"), F.sum("frequency").alias("frequency_sum"),
        F.avg("monetary").alias("monetary_mean"),
        sum_money(F.col("monetary").cast("decimal(38,6)")).alias("monetary_sum"))


def segment_members(spark: SparkSession, data_dir: str, segments: Sequence[str] = ("new_customers",),
                    as_of: str = DEFAULT_AS_OF, csv_dir: str | None = None) -> DataFrame:
    """Customer ids of the chosen segments, also written as one CSV file per segment.

    The files go to ``csv_dir``, by default a new folder below the session's shared one.  The export is a single partitioned write (one folder per listed segment);
    a listed segment without customers still gets an empty file with its header.
    """
    wanted = list(segments)
    members = (rfm_segments(spark, data_dir, as_of)
               .where(F.col("segment").isin(wanted))
               .select("segment", "customer_id"))
    members = materialize(members)
    csv_dir = csv_dir or run_dir(spark, "segment_members")
    (members.repartition("segment").write.mode("overwrite").partitionBy("segment")
            .option("header", True).csv(csv_dir))
    for seg in wanted:
        folder = f"{csv_dir}/segment={seg}"
        if not path_exists(spark, folder):
            write_csv(spark.createDataFrame([], "customer_id bigint"), folder, single_file=True)
    return members


def score_cell_members(spark: SparkSession, data_dir: str, cells: Sequence[str] = ("55",),
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The customers in the given cells of the recency-frequency grid, such as '55' for the best, with their metrics."""
    scores = rfm_scores(spark, data_dir, as_of)
    return (scores.where(F.col("rfm_score").isin(list(cells)))
            .select("rfm_score", "customer_id", "recency", "frequency", "monetary"))


def customer_ranking_page(spark: SparkSession, data_dir: str, start: int = 20, stop: int | None = 40,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One page of the customers ranked by total spend, to the cent, ties by id.

    Positions count from 0.  Negative ones count from the end, so start -5 without a stop is
    the last five.
    """
    ranked = rfm_metrics(spark, data_dir, as_of).select("customer_id", "monetary", F.round("monetary", 2).alias("spend"))
    return page_of_ranking(ranked, "spend", "customer_id", start, stop).select("position", "customer_id", "monetary")


RFM_METRICS_SQL = """
WITH c AS (
  SELECT * FROM invoice_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL AND ingested_at IS NOT NULL
    AND strpos(invoice, 'C') = 0),
g AS (
  SELECT customer_id, max(invoice_date) AS last_date, count(DISTINCT invoice) AS frequency,
         CAST(sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS monetary
  FROM c GROUP BY customer_id)
SELECT customer_id,
       CAST(floor((epoch_us(TIMESTAMP '2023-12-11 00:00:00') - epoch_us(last_date)) / 86400000000.0) AS BIGINT) AS recency,
       frequency, monetary
FROM g WHERE monetary > 0
"""
