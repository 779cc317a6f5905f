"""Table profiling: shape, types, missing values, distinct counts and summaries.

Each profile is one aggregate pass over the table whose single result row is
turned into one row per column with ``inline``; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.selection import percentiles_of


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, SQL type name, row count and non-null count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f.name)).alias(f"_nn{i}")
                                                  for i, f in enumerate(df.schema.fields)]
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col("_rows").alias("row_count"), F.col(f"_nn{i}").alias("non_null_count"))
                     for i, f in enumerate(df.schema.fields)])
    return df.agg(*aggs).select(F.inline(rows))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows where it is null, and whether there are any."""
    aggs = [F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(df.schema.fields)]
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                              F.col(f"_n{i}").alias("null_count"))
                     for i, f in enumerate(df.schema.fields)])
    return df.agg(*aggs).select(F.inline(rows)).withColumn("has_nulls", F.col("null_count") > 0)


def count_distinct(df: DataFrame) -> DataFrame:
    """Per column: number of distinct non-null values (exact)."""
    aggs = [F.count_distinct(F.col(f.name)).alias(f"_d{i}") for i, f in enumerate(df.schema.fields)]
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_d{i}").alias("n_distinct"))
                     for i, f in enumerate(df.schema.fields)])
    return df.agg(*aggs).select(F.inline(rows))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: mean, min, max and sum over non-null values, as doubles."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_mean{i}"), F.min(x).alias(f"_min{i}"),
                 F.max(x).alias(f"_max{i}"), F.sum(x).alias(f"_sum{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_mean{i}").alias("mean"),
                              F.col(f"_min{i}").alias("min"), F.col(f"_max{i}").alias("max"),
                              F.col(f"_sum{i}").alias("sum"))
                     for i, c in enumerate(columns)])
    return df.agg(*aggs).select(F.inline(rows))


DESCRIBE_PERCENTILES = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)
DESCRIBE_NAMES = ("p05", "p10", "p25", "p50", "p75", "p90", "p95", "p99")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample std, min, eight exact percentiles, max (doubles)."""
    doubles = [F.col(c).cast("double") for c in columns]
    found = percentiles_of(df, columns, DESCRIBE_PERCENTILES)
    moments = df.agg(*[f(x).alias(f"_{i}_{n}") for i, x in enumerate(doubles)
                       for n, f in (("count", F.count), ("mean", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max))])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), *[F.col(f"_{i}_{n}").alias(n) for n in ("count", "mean", "std", "min")],
                              *[F.lit(v).cast("double").alias(n) for n, v in zip(DESCRIBE_NAMES, found[c])], F.col(f"_{i}_max").alias("max"))
                     for i, c in enumerate(columns)])
    return moments.select(F.inline(rows))
