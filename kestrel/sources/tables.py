"""The raw tables and their declared schemas.

Jobs never infer types: every table is read with the schema declared here, so
a column that drifts in a new file fails loudly instead of changing meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

COURSES = T.StructType([
    T.StructField("course_id", T.LongType()),
    T.StructField("course_name", T.StringType()),
    T.StructField("instructor_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("purchase_count", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("stars_5", T.LongType()),
    T.StructField("stars_4", T.LongType()),
    T.StructField("stars_3", T.LongType()),
    T.StructField("stars_2", T.LongType()),
    T.StructField("stars_1", T.LongType()),
])

COURSE_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("course_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("reviewed_at", T.StringType()),
    T.StructField("progress", T.DoubleType()),
    T.StructField("questions_asked", T.DoubleType()),
    T.StructField("helpful_yes", T.LongType()),
    T.StructField("helpful_no", T.LongType()),
])

FILMS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.DoubleType()),
])

FILM_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampNTZType()),
])

AB_OBSERVATIONS = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("metric", T.DoubleType()),
    T.StructField("converted", T.LongType()),
    T.StructField("observed_at", T.TimestampNTZType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "courses": COURSES,
    "course_reviews": COURSE_REVIEWS,
    "films": FILMS,
    "film_ratings": FILM_RATINGS,
    "ab_observations": AB_OBSERVATIONS,
    "embeddings": EMBEDDINGS,
}

RAW_TABLES = ("invoice_lines", "courses", "course_reviews", "films", "film_ratings", "ab_observations")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` under its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
