"""Rows and values by position, found without sorting the table.

Where a wanted position lies is narrowed down by counting; only the few rows around it
are then looked at in order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ordering import materialize, with_position, with_running_total

#: So many values around a wanted one are fetched and sorted (8 bytes each).
FEW_VALUES = 10_000
#: Accuracy of the sketches that narrow the search: each pass leaves about one value in 2,500.
ACCURACY = 10_000
#: Parts of a ranking whose rows are counted.
PARTS = 200
#: Rows that share a bucket when members are drawn by number.
BUCKET_ROWS = 5_000


@dataclass
class _Search:
    """The value of one rank: among ``inside`` values between ``low`` and ``high`` (both excluded), the ``rank``-th."""
    column: str
    rank: int
    inside: int
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def within(self):
        x = F.col(self.column).cast("double")
        return F.when((F.lit(True) if self.low is None else x > self.low) & (F.lit(True) if self.high is None else x < self.high), x)

    def narrow(self, u: float, v: float, below_u: int, upto_u: int, below_v: int, upto_v: int) -> None:
        if self.rank <= below_u:
            self.high, self.inside = u, below_u
        elif self.rank <= upto_u:
            self.value = u
        elif self.rank <= below_v:
            self.low, self.high, self.rank, self.inside = u, v, self.rank - upto_u, below_v - upto_u
        elif self.rank <= upto_v:
            self.value = v
        else:
            self.low, self.rank, self.inside = v, self.rank - upto_v, self.inside - upto_v


def percentiles_of(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact percentiles of several columns, interpolated at rank 1 + p(n - 1) of the non-null values.

    Every pass over the table serves all columns: a sketch brackets each wanted value, and
    counts tell on which side of the brackets it lies.  No task holds or sorts all values,
    and a value that many rows share is found as soon as it is a bracket.  A column without
    values has None everywhere.
    """
    sizes = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    ranks = {c: [1 + p * (n - 1) for p in probs] for c, n in zip(columns, sizes)}
    searches = {(c, r): _Search(c, r, n) for c, n in zip(columns, sizes) if n
                for h in ranks[c] for r in (math.floor(h), math.ceil(h))}
    while wide := [s for s in searches.values() if s.value is None and s.inside > FEW_VALUES]:
        near = [[min(1.0, max(0.0, s.rank / s.inside + d)) for d in (-2 / ACCURACY, 2 / ACCURACY)] for s in wide]
        brackets = df.agg(*[F.percentile_approx(s.within(), p, ACCURACY).alias(f"b{i}") for i, (s, p) in enumerate(zip(wide, near))]).first()
        counts = df.agg(*[F.count_if(test).alias(f"c{i}_{j}") for i, (s, (u, v)) in enumerate(zip(wide, brackets))
                          for j, test in enumerate((s.within() < u, s.within() <= u, s.within() < v, s.within() <= v))]).first()
        for i, (s, (u, v)) in enumerate(zip(wide, brackets)):
            s.narrow(u, v, *counts[4 * i:4 * i + 4])
    if left := [s for s in searches.values() if s.value is None]:
        found = df.agg(*[F.sort_array(F.collect_list(s.within())).alias(f"v{i}") for i, s in enumerate(left)]).first()
        for s, values in zip(left, found):
            s.value = values[s.rank - 1]

    def at(column: str, h: float) -> float:
        low, high = searches[column, math.floor(h)].value, searches[column, math.ceil(h)].value
        return low + (h - math.floor(h)) * (high - low)
    return {c: [at(c, h) if n else None for h in ranks[c]] for c, n in zip(columns, sizes)}


def page_of_ranking(df: DataFrame, value: str, key: str, start: int, stop: int | None, name: str = "position") -> DataFrame:
    """The rows at positions ``start`` up to ``stop`` when ``value`` descends and, among equals, the unique ``key`` ascends.

    Positions count from 0 and are added as ``name``.  As in a Python slice, negative ones
    count from the end, None is the end, and positions beyond the ranking hold nothing.  Rows
    are counted in parts of the ranking, and only the parts that the page touches are sorted.
    """
    df = materialize(df)
    n, edges = df.agg(F.count("*"), F.percentile_approx(value, [i / PARTS for i in range(1, PARTS)], ACCURACY)).first()
    first, end, _ = slice(start, stop).indices(n)
    parted = df.withColumn("_part", F.size(F.filter(F.array(*map(F.lit, edges or [0.0])), lambda edge: edge > F.col(value))))
    counts = dict(parted.groupBy("_part").count().collect()) if first < end else {}
    before, touched, skipped = 0, [], 0
    for part in sorted(counts):
        if before + counts[part] <= first:
            skipped += counts[part]
        elif before < end:
            touched.append(part)
        before += counts[part]
    page = with_position(parted.where(F.col("_part").isin(touched)).drop("_part"), [F.col(value).desc(), F.col(key)], name=name)
    return page.withColumn(name, F.col(name) + (skipped - 1)).where((F.col(name) >= first) & (F.col(name) < end))


def members_at(population: DataFrame, picks: DataFrame, place: str) -> DataFrame:
    """Join every row of ``picks`` with the member of ``population`` whose number, from 0, is in its column ``place``.

    The order behind the numbers is arbitrary but always the same for the same rows.  Rows
    are counted in buckets by their hash, and only buckets with a wanted member are ordered.
    Equal rows are counted, not listed.
    """
    columns = population.columns
    buckets = 1 + population.count() // BUCKET_ROWS
    population = population.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    spans = with_running_total(population.groupBy("_bucket").agg(F.count("*").alias("_n")), "_bucket", "_n", name="_stop")
    spans = spans.withColumn("_start", F.col("_stop") - F.col("_n")).withColumn(
        "_stretch", F.explode(F.expr(f"sequence(_start div {BUCKET_ROWS}, (_stop - 1) div {BUCKET_ROWS})")))
    chosen = materialize(picks.withColumn("_stretch", F.expr(f"{place} div {BUCKET_ROWS}")).join(spans, "_stretch")
                         .where((F.col(place) >= F.col("_start")) & (F.col(place) < F.col("_stop")))
                         .select(*picks.columns, "_bucket", (F.col(place) - F.col("_start")).alias("_at")))
    members = population.join(chosen.select("_bucket").distinct(), "_bucket", "left_semi").groupBy("_bucket", *columns).agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy("_bucket").orderBy(*columns))
    members = members.withColumn("_upto", upto)
    return (chosen.join(members, "_bucket").where((F.col("_at") < F.col("_upto")) & (F.col("_at") >= F.col("_upto") - F.col("_n")))
            .select(*picks.columns, *columns))
