"""Descriptive reports over the raw tables: profiles, frequency tables, cross-tabs,
per-country sales summaries and small column transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import line_amount, not_contains, sum_money
from kestrel.operators import profile
from kestrel.operators.ordering import exact_percentiles, with_position
from kestrel.sources.tables import RAW_TABLES, read_table

SEGMENTS = ["mobile", "desktop", "tablet"]
# Runs of white space: ASCII blanks plus the Unicode space and separator characters.
WHITESPACE = (r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")
METRIC_BANDS = [("b1", 0.0, 10.0), ("b2", 10.0, 50.0), ("b3", 50.0, 200.0), ("b4", 200.0, None)]


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "invoice_lines")


def _sales(spark, data_dir):
    """Invoice lines that are not cancellations, with exact line revenue."""
    return (_lines(spark, data_dir).where(not_contains(F.col("invoice"), "C"))
            .withColumn("_amount", line_amount(F.col("quantity"), F.col("price"))))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the invoice lines with its type, the row count and non-null count."""
    return profile.table_profile(_lines(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value count of every column of every raw table."""
    parts = [profile.null_profile(read_table(spark, data_dir, t), t) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and percentiles of quantity, price and customer_id."""
    return profile.describe(_lines(spark, data_dir), ["quantity", "price", "customer_id"])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min, max and sum of each numeric column of the course catalogue."""
    courses = read_table(spark, data_dir, "courses")
    return profile.numeric_summary(courses, profile.numeric_columns(courses, exclude=["course_id"]))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per country, their share, and the rank by count (ties by country)."""
    counts = (_lines(spark, data_dir).where(F.col("country").isNotNull())
              .groupBy("country").agg(F.count(F.lit(1)).alias("n_lines")))
    total = counts.agg(F.sum("n_lines").alias("_total"))
    # Countries are a small, bounded domain, so one ordered window over them is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("n_lines").desc(), F.col("country")))
    return (counts.crossJoin(F.broadcast(total))
            .select("country", "n_lines", (F.col("n_lines") / F.col("_total")).alias("share"),
                    rank.cast("int").alias("rank")))


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct values in every column of the invoice lines."""
    return profile.count_distinct(_lines(spark, data_dir))


def zscore_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course purchase and comment counts as z-scores (sample standard deviation)."""
    courses = read_table(spark, data_dir, "courses")
    cols = ["purchase_count", "comment_count"]
    stats = courses.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols])
    out = courses.crossJoin(F.broadcast(stats))
    return out.select("course_id", *[
        F.when(F.col(f"_s_{c}") == 0, None).otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(f"{c}_z")
        for c in cols])


def fill_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with missing progress set to the median and missing instructors to the most frequent name."""
    reviews = read_table(spark, data_dir, "course_reviews")
    courses = read_table(spark, data_dir, "courses")
    # Progress is a percentage with one decimal: a bounded set of values.
    median = exact_percentiles(reviews, "progress", [0.5], names=["_median"], few_values=True)
    mode = (courses.where(F.col("instructor_name").isNotNull()).groupBy("instructor_name")
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("instructor_name").alias("name"))).alias("_best"))
            .select(F.col("_best.name").alias("_mode")))
    instructors = courses.select("course_id", "instructor_name").withColumn("_known", F.lit(True))
    return (reviews.select("review_id", "course_id", "progress")
            .crossJoin(F.broadcast(median)).crossJoin(F.broadcast(mode))
            .join(instructors, "course_id", "left")
            .select("review_id", "course_id",
                    F.coalesce(F.col("progress"), F.col("_median")).alias("progress_filled"),
                    F.when(F.col("_known"), F.coalesce(F.col("instructor_name"), F.col("_mode")))
                     .alias("instructor_filled")))


def pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean metric per experiment (rows) and device segment (columns)."""
    obs = read_table(spark, data_dir, "ab_observations").where(F.col("metric").isNotNull())
    return obs.groupBy("experiment").pivot("segment", SEGMENTS).agg(F.avg("metric"))


def metric_band(metric) -> F.Column:
    """Right-closed bands of the metric: (0, 10], (10, 50], (50, 200], (200, inf)."""
    expr = F.lit(None).cast("string")
    for name, lo, hi in reversed(METRIC_BANDS):
        cond = metric > lo if hi is None else (metric > lo) & (metric <= hi)
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def pivot_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate per experiment, cross-tabulated on segment x metric band."""
    obs = (read_table(spark, data_dir, "ab_observations")
           .withColumn("_band", metric_band(F.col("metric")))
           .where(F.col("_band").isNotNull())
           .withColumn("_cell", F.concat_ws("_", F.col("segment"), F.col("_band"))))
    cells = [f"{s}_{b}" for s in SEGMENTS for b, _, _ in METRIC_BANDS]
    return obs.groupBy("experiment").pivot("_cell", cells).agg(F.avg(F.col("converted").cast("double")))


def alternate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers numbered in id order and split into alternating groups A and B."""
    ids = _lines(spark, data_dir).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    pos = with_position(ids, ["customer_id"], name="position")
    return pos.select("customer_id", "position",
                      F.when(F.col("position") % 2 == 1, "A").otherwise("B").alias("group"))


def description_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased words of product descriptions (commas and periods split words), counted."""
    words = (_lines(spark, data_dir).where(F.col("description").isNotNull())
             .select(F.explode(F.split(F.upper(F.translate("description", ",.", "  ")), WHITESPACE))
                     .alias("word"))
             .where(F.col("word") != ""))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def group_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: lines, mean, median, sample std and variance of line revenue."""
    sales = _sales(spark, data_dir).withColumn("revenue", F.col("quantity") * F.col("price"))
    moments = sales.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg("revenue").alias("revenue_mean"),
        F.stddev_samp("revenue").alias("revenue_std"), F.var_samp("revenue").alias("revenue_var"))
    median = exact_percentiles(sales.select("country", "revenue"), "revenue", [0.5], ["country"], ["revenue_median"])
    return moments.join(median, "country", "left").select(
        "country", "n_lines", "revenue_mean", "revenue_median", "revenue_std", "revenue_var")


def top_products_per_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per country, the k stock codes with the highest revenue (ties by code)."""
    rev = (_sales(spark, data_dir).groupBy("country", "stock_code")
           .agg(sum_money(F.col("_amount")).alias("revenue")))
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("stock_code"))
    return (rev.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
               .select("country", "rank", "stock_code", "revenue"))


def monthly_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and country: revenue, distinct invoices, distinct customers and lines."""
    sales = _sales(spark, data_dir).withColumn("month", F.trunc(F.to_date("invoice_date"), "month"))
    return sales.groupBy("month", "country").agg(
        sum_money(F.col("_amount")).alias("revenue"), F.count_distinct("invoice").alias("n_invoices"),
        F.count_distinct("customer_id").alias("n_customers"), F.count(F.lit(1)).alias("n_lines"))


def approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month and country from HyperLogLog++ sketches."""
    lines = _lines(spark, data_dir).withColumn("month", F.trunc(F.to_date("invoice_date"), "month"))
    return lines.groupBy("month", "country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"))


def approx_top_items(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Stock codes holding at least ``threshold`` of all lines, with their line counts.

    One aggregation pass: codes are counted with map-side combining, and the
    total is the sum of those counts, so the lines are scanned once.
    """
    counts = _lines(spark, data_dir).groupBy("stock_code").agg(F.count(F.lit(1)).alias("est_lines"))
    total = counts.agg(F.sum("est_lines").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("est_lines") >= F.lit(threshold) * F.col("_total"))
            .select("stock_code", "est_lines"))


def item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock code's first recorded description (by invoice date, arrival, then text)."""
    lines = _lines(spark, data_dir)
    order = F.when(F.col("description").isNotNull(),
                   F.struct("invoice_date", "ingested_at", "description"))
    return lines.groupBy("stock_code").agg(F.min_by("description", order).alias("description"))


def embedding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: size, L2 norm, extremes, first three elements, positives and doubled sum."""
    emb = read_table(spark, data_dir, "embeddings")
    x = F.col("embedding")
    has = F.coalesce(F.size(x) > 0, F.lit(False))

    def stat(e):
        return F.when(has, e)

    return emb.select(
        "vec_id",
        F.size(x).cast("int").alias("dims"),
        stat(F.sqrt(F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double")))).alias("l2_norm"),
        stat(F.array_min(x).cast("double")).alias("min_value"),
        stat(F.array_max(x).cast("double")).alias("max_value"),
        stat(F.slice(x, 1, 3)).alias("head"),
        stat(F.size(F.filter(x, lambda v: v > 0))).cast("int").alias("n_positive"),
        stat(F.aggregate(F.transform(x, lambda v: v.cast("double") * 2), F.lit(0.0), lambda a, v: a + v)).alias("scaled_sum"),
    )


TABLE_PROFILE_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, data_type, row_count, non_null_count FROM (
  SELECT 'invoice' AS column_name, 1 AS ordinal_position, 'string' AS data_type, count(*) AS row_count, count(invoice) AS non_null_count FROM invoice_lines
  UNION ALL SELECT 'stock_code', 2, 'string', count(*), count(stock_code) FROM invoice_lines
  UNION ALL SELECT 'description', 3, 'string', count(*), count(description) FROM invoice_lines
  UNION ALL SELECT 'quantity', 4, 'bigint', count(*), count(quantity) FROM invoice_lines
  UNION ALL SELECT 'invoice_date', 5, 'timestamp_ntz', count(*), count(invoice_date) FROM invoice_lines
  UNION ALL SELECT 'price', 6, 'double', count(*), count(price) FROM invoice_lines
  UNION ALL SELECT 'customer_id', 7, 'bigint', count(*), count(customer_id) FROM invoice_lines
  UNION ALL SELECT 'country', 8, 'string', count(*), count(country) FROM invoice_lines
  UNION ALL SELECT 'ingested_at', 9, 'timestamp_ntz', count(*), count(ingested_at) FROM invoice_lines)
"""

VALUE_COUNTS_SQL = """
SELECT country, count(*) AS n_lines, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank
FROM invoice_lines WHERE country IS NOT NULL GROUP BY country
"""

COUNT_DISTINCT_SQL = """
SELECT * FROM (VALUES
  ('invoice', (SELECT count(DISTINCT invoice) FROM invoice_lines)),
  ('stock_code', (SELECT count(DISTINCT stock_code) FROM invoice_lines)),
  ('description', (SELECT count(DISTINCT description) FROM invoice_lines)),
  ('quantity', (SELECT count(DISTINCT quantity) FROM invoice_lines)),
  ('invoice_date', (SELECT count(DISTINCT invoice_date) FROM invoice_lines)),
  ('price', (SELECT count(DISTINCT price) FROM invoice_lines)),
  ('customer_id', (SELECT count(DISTINCT customer_id) FROM invoice_lines)),
  ('country', (SELECT count(DISTINCT country) FROM invoice_lines)),
  ('ingested_at', (SELECT count(DISTINCT ingested_at) FROM invoice_lines))) AS t(column_name, n_distinct)
"""

ZSCORE_SCALE_SQL = """
SELECT course_id,
       CASE WHEN s1 = 0 THEN NULL ELSE (purchase_count - m1) / s1 END AS purchase_count_z,
       CASE WHEN s2 = 0 THEN NULL ELSE (comment_count - m2) / s2 END AS comment_count_z
FROM courses, (SELECT avg(purchase_count) m1, stddev_samp(purchase_count) s1,
                      avg(comment_count) m2, stddev_samp(comment_count) s2 FROM courses)
"""

PIVOT_TABLE_SQL = """
SELECT experiment,
       avg(metric) FILTER (WHERE segment = 'mobile') AS mobile,
       avg(metric) FILTER (WHERE segment = 'desktop') AS desktop,
       avg(metric) FILTER (WHERE segment = 'tablet') AS tablet
FROM ab_observations WHERE metric IS NOT NULL GROUP BY experiment
"""

GROUP_SPREAD_SQL = """
SELECT country, count(*) AS n_lines, avg(quantity * price) AS revenue_mean,
       quantile_cont(quantity * price, 0.5) AS revenue_median,
       stddev_samp(quantity * price) AS revenue_std, var_samp(quantity * price) AS revenue_var
FROM invoice_lines WHERE strpos(invoice, 'C') = 0 GROUP BY country
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = """
SELECT country, CAST(rank AS INTEGER) AS rank, stock_code, revenue FROM (
  SELECT country, stock_code, revenue,
         row_number() OVER (PARTITION BY country ORDER BY revenue DESC, stock_code) AS rank
  FROM (SELECT country, stock_code,
               CAST(sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS revenue
        FROM invoice_lines WHERE strpos(invoice, 'C') = 0 GROUP BY country, stock_code))
WHERE rank <= 10
"""

MONTHLY_COUNTRY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, country,
       CAST(sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
       count(DISTINCT invoice) AS n_invoices, count(DISTINCT customer_id) AS n_customers, count(*) AS n_lines
FROM invoice_lines WHERE strpos(invoice, 'C') = 0 GROUP BY 1, 2
"""

ALTERNATE_SPLIT_SQL = """
SELECT customer_id, position, CASE WHEN position % 2 = 1 THEN 'A' ELSE 'B' END AS "group" FROM (
  SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS position
  FROM (SELECT DISTINCT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL))
"""

ITEM_LOOKUP_SQL = """
SELECT stock_code, arg_min(description, (invoice_date, ingested_at, description))
         FILTER (WHERE description IS NOT NULL) AS description
FROM invoice_lines GROUP BY stock_code
"""
