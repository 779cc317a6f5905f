"""Loading raw invoice lines: validation with a quarantine, and a CSV round trip.

Lines are read under the declared schema (never inferred).  Each line gets the
reason of its first failed rule, or null when it passes; valid lines go to the
clean table unchanged and the others, with their reason, to a quarantine table.
The split is a projection and two filters over one scan, so it runs as two
narrow write jobs with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_dir
from kestrel.sources.io import read_csv, store_table, write_csv
from kestrel.sources.tables import INVOICE_LINES, read_table

# An invoice number: an optional C (cancellation) or A (adjustment) and digits.
INVOICE_PATTERN = r"^[CA]?[0-9]+$"


def rejection_reason() -> Column:
    """Why a line fails validation (first failed rule), or null for a valid line."""
    return (F.when(F.col("invoice").isNull() | ~F.col("invoice").rlike(INVOICE_PATTERN), F.lit("bad invoice"))
             .when(F.col("stock_code").isNull() | (F.length(F.trim("stock_code")) == 0), F.lit("empty stock_code"))
             .when(F.col("quantity").isNull(), F.lit("missing quantity"))
             .when(F.col("price").isNull(), F.lit("missing price"))
             .when(F.col("invoice_date").isNull(), F.lit("missing invoice_date"))
             .when(F.col("country").isNull(), F.lit("missing country")))


def split_valid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines as read, invalid lines with a ``reason`` column)."""
    tagged = lines.withColumn("reason", rejection_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    return valid, tagged.where(F.col("reason").isNotNull())


def ingest_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write quarantine and clean tables below ``out_dir``; return the stored clean table."""
    valid, invalid = split_valid(lines)
    store_table(invalid, f"{out_dir}/quarantine")
    return store_table(valid, f"{out_dir}/clean")


def retail_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw invoice lines, quarantine failures, and return the clean table."""
    return ingest_lines(read_table(spark, data_dir, "invoice_lines"), out_dir or run_dir(spark, "retail_ingest"))


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table written by ``ingest_lines``."""
    return spark.read.parquet(f"{out_dir}/quarantine")


def csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the invoice lines as CSV with a header and read them back under the declared schema."""
    path = out_dir or run_dir(spark, "csv_roundtrip")
    write_csv(read_table(spark, data_dir, "invoice_lines"), path)
    return read_csv(spark, path, INVOICE_LINES)
