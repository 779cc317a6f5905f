"""Columns computed from Arrow batches inside Spark's tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from kestrel.session import run_dir

#: Bits of a bitmap of values; it has at most a 64th as many rows of 16 bytes.
VALUE_SLOTS = 1 << 25

Compute = Callable[[pa.RecordBatch], list]


def with_computed(df: DataFrame, added: dict[str, T.DataType], start: Callable[[], Compute],
                  keep: list[str] | None = None, rows: int = 1000) -> DataFrame:
    """Add columns that Python computes batch by batch.

    ``start`` runs once in each task and returns the function that maps a batch to the
    new columns' values.  ``keep`` names the input columns to hand on (all by default);
    one whose name is also in ``added`` is replaced.  At most ``rows`` rows are held as
    Python objects at a time.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in added]
    schema = T.StructType([*(df.schema[c] for c in kept), *(T.StructField(n, t) for n, t in added.items())])
    types = [to_arrow_type(t) for t in added.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                new = [pa.array(v, t) for v, t in zip(compute(batch), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], names=[*kept, *added])

    return df.mapInArrow(run, schema)


def likely_in(df: DataFrame, column: str, wanted: DataFrame, others: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``column`` has a value that is also in ``wanted``, and a few more; with ``others``, the remaining rows.

    The values are hashed into a bitmap of bounded size that every task gets, so the rows
    need not be shuffled to be thinned out before a join.  A bitmap that fills up only lets
    more rows through.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(VALUE_SLOTS)).alias("_slot")
    bitmap = wanted.select(slot).groupBy(F.expr("_slot div 64 AS _word")).agg(F.bit_or(F.expr("shiftleft(1L, int(_slot % 64))")).alias("_bits"))
    return (df.select("*", slot).join(F.broadcast(bitmap), F.expr("_slot div 64 = _word AND getbit(_bits, int(_slot % 64)) = 1"),
                                      "left_anti" if others else "left_semi").drop("_slot"))


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files that no table in use needs any more.

    Its cleaner goes by the JVM's garbage collection, which a job of many rounds may not
    see for half an hour while the files of all rounds pile up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class StoredTables:
    """Intermediate tables of one run: compressed, shared by all executors, and dropped when told.

    Unlike a checkpoint, a stored table tells the optimizer its size, so joins with a small
    one are broadcast.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.made = spark, run_dir(spark, job), 0

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.made}"
        self.made += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_between(self, first: int, end: int) -> None:
        """Delete the tables that were stored as number ``first`` up to ``end``."""
        jvm = self.spark.sparkContext._jvm
        for i in range(first, end):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{i}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
