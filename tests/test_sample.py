"""Samples of a fixed size."""

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import sample


@pytest.mark.parametrize("few", [100_000, 3])
def test_size_chance_and_partitioning(spark, monkeypatch, few):
    monkeypatch.setattr(sample, "FEW_ROWS", few)
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("h"))
    first = {r.k for r in sample.fixed_size_sample(rows, "k", 5000).collect()}
    again = {r.k for r in sample.fixed_size_sample(rows.repartition(7).orderBy(F.desc("k")), "k", 5000).collect()}
    other = {r.k for r in sample.fixed_size_sample(rows, "k", 5000, seed=1).collect()}
    assert len(first) == len(other) == 5000 and first == again
    assert abs(len(first & other) - 1250) < 150  # independent samples share a quarter
    assert abs(sum(int(k) < 10_000 for k in first) - 2500) < 200
    for n, expected in ((0, 0), (1, 1), (19_999, 19_999), (20_000, 20_000), (50_000, 20_000)):
        assert sample.fixed_size_sample(rows, "k", n).count() == expected
