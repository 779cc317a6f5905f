"""Merging batches of changed rows into a partitioned parquet table.

A merge writes the partitions that it touches anew, beside the old ones: their old rows
minus the changed keys, plus the changed rows.  Only then does a small file, which lists the
folders that make up the table, appear under its final name.  A merge that stops halfway
therefore leaves the table as it was, and readers see all of a merge or nothing.

Streaming aggregations in update mode hand over each changed key with its cumulative value,
so applying the same batch twice gives the same table; a batch replayed after a failure is
harmless.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.operators.ordering import materialize


def _anti_on(old: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``old`` whose key (nulls equal to nulls) is not in ``keys_df``."""
    renamed = keys_df.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [old[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys])
    return old.join(renamed, cond, "left_anti")


class MergedTable:
    """The table below ``path``, partitioned by ``partition_col``, with one writer at a time.

    ``data`` holds the partitions of every merge, ``versions`` one list of folders for each.
    Partitions that this object wrote are deleted once two later merges have replaced them,
    so a reader has the time of a merge to finish.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        self.spark, self.path, self.partition_col = spark, path, partition_col
        self.written: set[str] = set()
        self.replaced: list[str] = []

    def _hadoop_path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _files(self):
        return self._hadoop_path("").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        files, path = self._files(), self._hadoop_path(folder)
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return sorted(n for n in names if n[0] != "." and (n[0] != "_" or "=" in n))       # as Spark tells data from notes

    def _current(self) -> tuple[int, dict[str, str]]:
        """The number of the latest version, and for each partition's folder name the merge that wrote it."""
        if not (versions := self._names("versions")):
            return 0, {}
        stream = self._files().open(self._hadoop_path(f"versions/{versions[-1]}"))
        try:
            listed = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(versions[-1]), dict(reversed(line.split("/", 1)) for line in listed.splitlines())

    def _switch(self, version: int, current: dict[str, str]) -> None:
        """Make ``current`` the table, by a rename that happens at once."""
        draft = self._hadoop_path(f"versions/.{uuid.uuid4().hex}")
        stream = self._files().create(draft)
        stream.write(bytearray("\n".join(f"{merge}/{folder}" for folder, merge in sorted(current.items())), "utf-8"))
        stream.close()
        if not self._files().rename(draft, self._hadoop_path(f"versions/{version:012d}")):
            raise RuntimeError(f"another writer has changed {self.path}")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """The rows after the latest whole merge; ``schema`` is needed while there may be none."""
        folders = [f"{self.path}/data/{merge}/{folder}" for folder, merge in self._current()[1].items()]
        if not folders and schema is not None:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", f"{self.path}/data")
        rows = (reader.schema(schema) if schema else reader).parquet(*folders)
        return rows.select(*(schema.names if schema else [c for c in rows.columns if c != "merge"]))

    def upsert(self, changes: DataFrame, keys: list[str]) -> None:
        """Replace the rows of ``changes``' keys.

        ``keys`` identify a row within its partition; equal keys in other partitions are left
        alone.  The touched partition values (at most the number of partitions) are broadcast
        to prune the old table.
        """
        changes = materialize(changes)
        touched = F.broadcast(changes.select(self.partition_col).distinct())
        old = self.read(changes.schema).join(touched, self.partition_col, "left_semi")
        merge = f"merge={uuid.uuid4().hex}"
        rows = _anti_on(old, changes, [self.partition_col, *keys]).select(*changes.columns).unionByName(changes)
        rows.write.partitionBy(self.partition_col).parquet(f"{self.path}/data/{merge}")
        version, current = self._current()
        new = {folder: merge for folder in self._names(f"data/{merge}")}
        self._switch(version + 1, current | new)
        for folder in self.replaced:
            self._files().delete(self._hadoop_path(folder), True)
        before = {f"data/{current[folder]}/{folder}" for folder in new if folder in current}
        self.replaced = sorted(before & self.written)
        self.written = (self.written - before) | {f"data/{merge}/{folder}" for folder in new}
