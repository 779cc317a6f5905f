"""CSV export and import with declared schemas, and small file-system helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Lines of a CSV file.  A text may hold line breaks, so a file cannot be split between the tasks that read it.
LINES_PER_FILE = 250_000

#: What a quoted empty field reads as at first, so that it is not taken for a null.
QUOTED_EMPTY = "\u0000empty"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, quoting and escaping text.

    Nulls are written as nothing and empty strings as "" so both survive a
    round trip.  Files are written in parallel, with up to ``LINES_PER_FILE`` lines
    each, unless ``single_file`` is set (meant for small exports such as id lists).
    """
    out = df.coalesce(1) if single_file else df
    lines = 0 if single_file else LINES_PER_FILE          # 0 sets no limit
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", lines).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` under a declared schema (no type inference)."""
    rows = (spark.read.options(**CSV_OPTIONS).option("emptyValue", QUOTED_EMPTY).option("mode", "FAILFAST")
            .schema(schema).csv(path))
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == QUOTED_EMPTY, "").otherwise(F.col(c)) for c in texts})


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a parquet table at ``path`` and return the stored table.

    Returning the stored copy (rather than the plan that produced it) cuts the
    lineage: later readers do not recompute the job, and lost executors do not
    force a rerun from the raw data.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)
