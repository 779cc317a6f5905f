"""Values and rows by position, against sorting everything."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import selection


@pytest.fixture(scope="module")
def numbers(spark):
    rng = random.Random(4)
    skewed = lambda: rng.choice([7.0, 7.0, 8.0, rng.lognormvariate(0, 4), float(rng.randrange(50))])
    rows = [(i, skewed() if i % 50 else None, rng.randrange(5), None) for i in range(4000)]
    return spark.createDataFrame(rows, "id long, x double, few int, nothing double").cache()


def test_percentiles_equal_numpy(numbers, monkeypatch):
    monkeypatch.setattr(selection, "FEW_VALUES", 20)
    monkeypatch.setattr(selection, "ACCURACY", 50)
    probs = [0, 0.01, 0.2, 0.5, 0.77, 0.99, 1]
    got = selection.percentiles_of(numbers, ["x", "few", "nothing"], probs)
    rows = numbers.toPandas()
    for column in ("x", "few"):
        assert np.allclose(got[column], np.quantile(rows[column].dropna(), probs), rtol=1e-12)
    assert got["nothing"] == [None] * len(probs)


@pytest.mark.parametrize("start,stop", [(0, 3), (20, 40), (-5, None), (3990, 9999), (5000, None), (-9999, 2), (10, -3980), (7, 7)])
def test_pages_equal_slices_of_the_whole_ranking(numbers, start, stop):
    table = numbers.select("id", F.coalesce("x", F.lit(0.0)).alias("x"))
    whole = [(i, r.id) for i, r in enumerate(sorted(table.collect(), key=lambda r: (-r.x, r.id)))]
    got = selection.page_of_ranking(table, "x", "id", start, stop)
    assert sorted((r.position, r.id) for r in got.collect()) == whole[start:stop]


def test_every_member_has_one_number(spark, monkeypatch):
    monkeypatch.setattr(selection, "BUCKET_ROWS", 7)
    rows = [(i % 60, float(i % 3)) for i in range(200)] + [(1, None)] * 30                    # many equal rows
    population = spark.createDataFrame(rows, "a long, b double")
    picks = spark.range(len(rows)).withColumnRenamed("id", "at")
    got = selection.members_at(population, picks, "at").collect()
    assert sorted(r["at"] for r in got) == list(range(len(rows))) and Counter((r.a, r.b) for r in got) == Counter(rows)
