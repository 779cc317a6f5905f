"""Global order statistics without funnelling rows through one task.

A window ordered over a whole table (``Window.orderBy`` with no partition) sends
every row to a single task.  The helpers here range-partition on the ordering
key instead, number or sum rows inside each range, and add the totals of the
earlier ranges from a small per-range table (at most partitions x groups rows).
Positions, running sums, mid-ranks and exact percentiles all build on this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, keys: list[Column], num_ranges: int | None) -> DataFrame:
    """Range-partition on ``keys``, tag each row with its range, and checkpoint.

    The range bounds come from sampling, which can differ between two runs of
    the same plan when the input arrives from a shuffle in another order.  The
    per-range numbering and the per-range totals must see the same ranges, so
    the tagged rows are written once to the shared checkpoint folder and both
    read that copy (it also survives the loss of an executor).
    """
    shared_dir(df.sparkSession)
    tagged = (df.repartitionByRange(_num_ranges(df, num_ranges), *keys)
                .withColumn("_range", F.spark_partition_id()))
    return tagged.checkpoint(eager=True)


def _add_offsets(ranged: DataFrame, group: list[str], amount: Column, local: str, name: str) -> DataFrame:
    """Add the total ``amount`` of earlier ranges of the same group to ``local``."""
    per_range = ranged.groupBy("_range", *group).agg(F.sum(amount).alias("_range_total"))
    w = (Window.partitionBy(*group).orderBy("_range")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = per_range.withColumn("_offset", F.sum("_range_total").over(w) - F.col("_range_total"))
    return (ranged.join(offsets.drop("_range_total"), ["_range", *group])
                  .withColumn(name, F.col("_offset") + F.col(local))
                  .drop("_range", "_offset", local))


def with_position(df: DataFrame, order_by: Sequence[ColumnLike], partition_by: Sequence[str] = (),
                  name: str = "position", num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n in ascending ``order_by`` order within each ``partition_by`` group.

    ``order_by`` must make rows unique (add a key) for the numbering to be stable.
    """
    group = list(partition_by)
    keys = [F.col(g) for g in group] + [_col(c) for c in order_by]
    ranged = _ranged(df, keys, num_ranges)
    w = Window.partitionBy("_range", *group).orderBy(*[_col(c) for c in order_by])
    ranged = ranged.withColumn("_local", F.row_number().over(w).cast("long"))
    return _add_offsets(ranged, group, F.lit(1).cast("long"), "_local", name)


def with_running_total(df: DataFrame, order_by: ColumnLike, weight: ColumnLike,
                       partition_by: Sequence[str] = (), name: str = "running_total",
                       num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over rows with order key <= this row's, per group.

    Meant for rows that are already unique in (group, order key), such as value
    counts; equal keys in different rows would each see the others' weight.
    """
    group = list(partition_by)
    key = _col(order_by)
    ranged = _ranged(df, [F.col(g) for g in group] + [key], num_ranges)
    w = (Window.partitionBy("_range", *group).orderBy(key)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranged = ranged.withColumn("_local", F.sum(_col(weight)).over(w))
    return _add_offsets(ranged, group, _col(weight), "_local", name)


def value_counts_cumulative(df: DataFrame, value: str, partition_by: Sequence[str] = (),
                            num_ranges: int | None = None) -> DataFrame:
    """Distinct (group, value) rows with ``n`` = copies and ``cum`` = copies with value <= it.

    Nulls are dropped.  Repeated values are folded before anything is sorted, so a
    value held by a third of all rows is a single row here.
    """
    group = list(partition_by)
    counts = (df.where(F.col(value).isNotNull())
                .groupBy(*group, value).agg(F.count(F.lit(1)).alias("n")))
    return with_running_total(counts, value, "n", group, "cum", num_ranges)


def mid_ranks(df: DataFrame, value: str, partition_by: Sequence[str] = (),
              num_ranges: int | None = None) -> DataFrame:
    """Per distinct (group, value): ``n`` copies and the mid-rank ``rank`` tied values share."""
    cum = value_counts_cumulative(df, value, partition_by, num_ranges)
    return cum.withColumn("rank", F.col("cum") - F.col("n") + (F.col("n") + 1) / 2.0)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one intermediate table feeds several branches of a job, so the
    upstream scan and shuffle run once and the branches agree row for row.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                      partition_by: Sequence[str] = (), names: Sequence[str] | None = None,
                      num_ranges: int | None = None, few_values: bool = False) -> DataFrame:
    """Exact percentiles with linear interpolation (value at rank 1 + p(n - 1)).

    Returns one row per group with one double column per probability.

    ``few_values=True`` is for columns whose number of distinct values stays
    small however large the table grows (days, units, list prices): Spark's
    ``percentile`` folds value counts map-side and merges them in one task.
    Otherwise the work is spread by range: only value counts are sorted, and
    only the rows at the needed ranks are matched against a table of
    groups x probabilities, so no task holds all distinct values.
    """
    group = list(partition_by)
    names = list(names or [f"p{i}" for i in range(len(probs))])
    if few_values:
        agg = (df.where(F.col(value).isNotNull()).groupBy(*group)
                 .agg(F.percentile(F.col(value).cast("double"), [float(p) for p in probs]).alias("_q")))
        return agg.select(*group, *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
    cum = value_counts_cumulative(df, value, group, num_ranges)
    totals = cum.groupBy(*group).agg(F.sum("n").alias("_total"))
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"))
                       for i, p in enumerate(probs)])
    targets = (totals.select(*group, "_total", F.inline(wanted))
               .withColumn("h", 1 + F.col("p") * (F.col("_total") - 1))
               .withColumn("lo", F.floor("h").cast("long"))
               .withColumn("hi", F.ceil("h").cast("long"))
               .select(*group, "i", "h", "lo", F.explode(F.array_distinct(F.array("lo", "hi"))).alias("r")))
    targets = targets.select(*[F.col(g).alias(f"_t_{g}") for g in group], "i", "h", "lo", "r")
    if not group:
        targets = F.broadcast(targets)
    cond = (F.col("r") > F.col("cum") - F.col("n")) & (F.col("r") <= F.col("cum"))
    for g in group:
        cond = cond & (F.col(f"_t_{g}") == F.col(g))
    hits = targets.join(cum, cond).select(*group, "i", "h", "lo", "r", F.col(value).alias("v"))
    per_p = (hits.groupBy(*group, "i", "h", "lo")
                 .agg(F.max(F.when(F.col("r") == F.col("lo"), F.col("v"))).alias("v_lo"),
                      F.max("v").alias("v_hi"))
                 .withColumn("q", F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))))
    out = per_p.groupBy(*group).agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).cast("double").alias(nm)
                                      for i, nm in enumerate(names)])
    return out


def bin_by_edges(x: Column, edges: Sequence[Column]) -> Column:
    """1 + number of edges strictly below x (a value on an edge takes the lower bin)."""
    total = F.lit(1)
    for e in edges:
        total = total + F.when(e < x, 1).otherwise(0)
    return F.when(x.isNull(), None).otherwise(total)


def quantile_bins(df: DataFrame, value: str, n_bins: int, name: str,
                  partition_by: Sequence[str] = (), few_values: bool = False) -> DataFrame:
    """Add ``name`` = equal-frequency bin 1..n_bins of ``value``, edges by exact percentiles.

    Equal edges merge bins, as an edge-based rule does; bins do not follow ``ntile``.
    """
    group = list(partition_by)
    probs = [i / n_bins for i in range(1, n_bins)]
    edge_names = [f"_edge{i}" for i in range(len(probs))]
    edges = exact_percentiles(df, value, probs, group, edge_names, few_values=few_values)
    if group:
        joined = df.join(edges, group, "left")
    else:
        joined = df.crossJoin(F.broadcast(edges))
    return (joined.withColumn(name, bin_by_edges(F.col(value), [F.col(e) for e in edge_names]).cast("int"))
                  .drop(*edge_names))
