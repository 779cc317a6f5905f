"""Streaming jobs over invoice lines and experiment observations.

Every job reads a landing folder of parquet files as a stream (oldest files
first, ``files_per_batch`` files per micro-batch) and keeps its progress in a
checkpoint below the shared folder, so it can be stopped at any point and
restarted without losing or repeating a line.

* ``start_invoice_ingest``: validation splits each batch; invalid lines are
  appended to a quarantine table (a file sink, committed once per batch) and
  valid lines pass a per-line streaming aggregation that lets only the first
  copy through, with the earliest ``ingested_at`` of its batch (later batches
  only bring later copies when lines land in ``ingested_at`` order).
* ``start_rfm``: a streaming aggregation per (customer, invoice) in update
  mode; each batch upserts the changed invoices and then the customers they
  belong to, both tables partitioned by a hash bucket of the customer.
* ``start_daily_sales``: without a watermark, so that no line is too late, an
  aggregation per (day, country, invoice) feeds
  month-partitioned tables of invoices and of (day, country) totals; a batch
  rewrites only the months it touches.
* ``start_experiment_counts``: observations are de-duplicated on ``obs_id``
  across batches and counted per arm; the arm table is upserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kestrel.functions.columns import elapsed_days, line_amount, not_contains, ts_literal
from kestrel.plans.ingest import rejection_reason
from kestrel.plans.retail import drop_cancelled, drop_incomplete
from kestrel.plans.rfm import DEFAULT_AS_OF
from kestrel.sources.tables import AB_OBSERVATIONS, INVOICE_LINES
from kestrel.streaming.upsert import MergedTable

LINE_KEY = [f.name for f in INVOICE_LINES.fields if f.name != "ingested_at"]


def file_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream the parquet files below ``source`` (a folder or glob), oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                 .option("latestFirst", "false").parquet(source))


def _start(writer, checkpoint: str, trigger: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


# -- invoice ingest -----------------------------------------------------------

def start_invoice_ingest(spark: SparkSession, source: str, out_dir: str, files_per_batch: int = 1,
                         trigger: str = "availableNow") -> list[StreamingQuery]:
    """Start the quarantine and clean-table queries; returns both handles.

    The clean query aggregates per line (all columns but ``ingested_at``) in
    the state store: the earliest ``ingested_at`` and the timestamps of the
    first and latest micro-batch that held the line (``current_timestamp`` is
    fixed per micro-batch, also when a batch is replayed).  A line is new in a
    batch exactly when both timestamps are this batch's; only those lines are
    written, into the batch's own partition, so a replayed batch overwrites
    its own output instead of adding to it.
    """
    lines = file_stream(spark, source, INVOICE_LINES, files_per_batch).withColumn("reason", rejection_reason())
    bad = lines.where(F.col("reason").isNotNull())
    good = (lines.where(F.col("reason").isNull()).drop("reason")
                 .withColumn("_batch_ts", F.current_timestamp()))
    per_line = good.groupBy(*LINE_KEY).agg(
        F.min("ingested_at").alias("ingested_at"),
        F.min("_batch_ts").alias("_first_batch"),
        F.max("_batch_ts").alias("_this_batch"))
    clean_path = f"{out_dir}/clean"

    def append_new(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_batch") == F.col("_this_batch")).select(*INVOICE_LINES.fieldNames())
        new.write.mode("overwrite").parquet(f"{clean_path}/_batch={batch_id}")

    q_bad = _start(bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine").outputMode("append"),
                   f"{out_dir}/_checkpoints/quarantine", trigger)
    q_good = _start(per_line.writeStream.outputMode("update").foreachBatch(append_new),
                    f"{out_dir}/_checkpoints/clean", trigger)
    return [q_bad, q_good]


def ingest_clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean lines written so far, one partition per micro-batch."""
    return spark.read.schema(INVOICE_LINES).parquet(f"{out_dir}/clean").select(*INVOICE_LINES.fieldNames())


def ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")


# -- RFM ------------------------------------------------------------------------

def start_rfm(spark: SparkSession, source: str, out_dir: str, as_of: str = DEFAULT_AS_OF,
              files_per_batch: int = 1, n_buckets: int = 16, trigger: str = "availableNow") -> StreamingQuery:
    """Keep per-customer recency, frequency and monetary value current as lines arrive."""
    lines = drop_cancelled(drop_incomplete(file_stream(spark, source, INVOICE_LINES, files_per_batch)))
    per_invoice = lines.groupBy("customer_id", "invoice").agg(
        F.max("invoice_date").alias("last_date"),
        F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("amount"))
    invoice_table, customer_table = (MergedTable(spark, f"{out_dir}/{t}", "_bucket") for t in ("invoices", "customers"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("_bucket", F.pmod(F.xxhash64("customer_id"), F.lit(n_buckets)).cast("int"))
        invoice_table.upsert(changed, ["customer_id", "invoice"])
        touched = changed.select("_bucket", "customer_id").distinct()
        invoices = invoice_table.read(changed.schema)
        customers = (invoices.join(touched, ["_bucket", "customer_id"], "left_semi")
                             .groupBy("_bucket", "customer_id")
                             .agg(F.max("last_date").alias("last_date"),
                                  F.count(F.lit(1)).alias("frequency"),
                                  F.sum("amount").cast("double").alias("monetary"))
                             .withColumn("recency", elapsed_days(F.col("last_date"), ts_literal(as_of))))
        customer_table.upsert(customers, ["customer_id"])

    writer = per_invoice.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, f"{out_dir}/_checkpoints/rfm", trigger)


def rfm_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current customer table: customers with positive spend."""
    customers = MergedTable(spark, f"{out_dir}/customers", "_bucket").read()
    return customers.where(F.col("monetary") > 0).select("customer_id", "recency", "frequency", "monetary")


# -- daily sales ------------------------------------------------------------------

def start_daily_sales(spark: SparkSession, source: str, out_dir: str,
                      files_per_batch: int = 1, trigger: str = "availableNow") -> StreamingQuery:
    """Daily revenue, invoices and lines per country, counting every line however late it arrives.

    Sums per invoice stay in the state store, since any invoice may still get a line.
    """
    lines = file_stream(spark, source, INVOICE_LINES, files_per_batch).where(not_contains(F.col("invoice"), "C"))
    per_invoice = (lines.groupBy(F.to_date("invoice_date").alias("day"), "country", "invoice")
                        .agg(F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("revenue"),
                             F.count(F.lit(1)).alias("n_lines")))
    invoice_table, day_table = (MergedTable(spark, f"{out_dir}/{t}", "month") for t in ("invoices", "days"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(F.trunc("day", "month").alias("month"), "day", "country", "invoice",
                               "revenue", "n_lines")
        invoice_table.upsert(changed, ["day", "country", "invoice"])
        touched = changed.select("month", "day").distinct()
        invoices = invoice_table.read(changed.schema)
        totals = (invoices.join(F.broadcast(touched), ["month", "day"], "left_semi")
                          .groupBy("month", "day", "country")
                          .agg(F.sum("revenue").cast("double").alias("revenue"),
                               F.count(F.lit(1)).alias("n_invoices"),
                               F.sum("n_lines").alias("n_lines")))
        day_table.upsert(totals, ["day", "country"])

    writer = per_invoice.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, f"{out_dir}/_checkpoints/daily_sales", trigger)


def daily_sales_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return MergedTable(spark, f"{out_dir}/days", "month").read().select("day", "country", "revenue", "n_invoices", "n_lines")


# -- experiment counts --------------------------------------------------------------

def start_experiment_counts(spark: SparkSession, source: str, out_dir: str, files_per_batch: int = 1,
                            trigger: str = "availableNow") -> StreamingQuery:
    """Running per-arm counts, counting every ``obs_id`` once across batches and restarts."""
    obs = (file_stream(spark, source, AB_OBSERVATIONS, files_per_batch)
           .where(F.col("variant").isNotNull()).dropDuplicates(["obs_id"]))
    arms = obs.groupBy("experiment", "variant").agg(
        F.count(F.lit(1)).alias("n"), F.sum("converted").alias("conversions"),
        F.count("metric").alias("metric_n"), F.sum("metric").alias("metric_sum"))
    arm_table = MergedTable(spark, f"{out_dir}/arms", "experiment")

    def merge(batch: DataFrame, batch_id: int) -> None:
        arm_table.upsert(batch, ["variant"])

    writer = arms.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, f"{out_dir}/_checkpoints/experiment_counts", trigger)


def experiment_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    arms = MergedTable(spark, f"{out_dir}/arms", "experiment").read()
    return arms.select("experiment", "variant", "n", "conversions", "metric_n", "metric_sum",
                       F.when(F.col("metric_n") > 0, F.col("metric_sum") / F.col("metric_n"))
                        .alias("metric_mean"))
