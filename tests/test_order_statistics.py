"""Ranks cut by quantiles, and the drift index built on them."""

import math

import numpy as np
from pyspark.sql import functions as F

from cardrisk.operators import scores as sc
from cardrisk.operators.order import cut_points, with_piece
from cardrisk.operators.profile import exact_cut_points, exact_quantiles
from cardrisk.plans.features import FEATURES, feature_lines


def crowded(spark, n=40_000):
    """Scores of which 90 % lie below 0.0001."""
    u = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003.0
    score = F.when(F.col("id") % 10 == 0, u).otherwise(u / 10_000)
    return spark.range(n).select(F.lit("m").alias("model"), score.alias("y_prob"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(7)) == 0).cast("int").alias("y_true"))


def test_crowded_values_spread_evenly(spark):
    rows = crowded(spark)
    counts = [r["count"] for r in with_piece(rows, "y_prob", cut_points(rows, "y_prob")).groupBy("_piece").count().collect()]
    assert len(counts) >= 24 and max(counts) < 3 * 40_000 / len(counts)


def test_without_values_there_is_one_piece(spark):
    none = crowded(spark, 10).where("y_prob < 0")
    assert cut_points(none, "y_prob") == [] and sc.roc_auc(none, ["model"]).count() == 0
    rows = spark.createDataFrame([(2.0,), (float("nan"),)], "v double")
    assert [r._piece for r in with_piece(rows, "v", []).orderBy("v").collect()] == [0.0, 1.0]


def test_results_do_not_depend_on_the_cuts(spark):
    rows = crowded(spark).cache()
    local = rows.toPandas()
    found = exact_quantiles(rows, ["model"], "y_prob", {"a": 0.25, "b": 0.999}).first()
    assert np.allclose([found.a, found.b], np.quantile(local.y_prob, [0.25, 0.999]), rtol=1e-12)
    ranks = local.y_prob.rank()
    positives, negatives = local.y_true.sum(), (1 - local.y_true).sum()
    auc = (ranks[local.y_true == 1].sum() - positives * (positives + 1) / 2) / (positives * negatives)
    assert abs(sc.roc_auc(rows, ["model"]).first().roc_auc - auc) < 1e-12


def test_cut_points_with_ties_nulls_and_signs(spark):
    values = [5.0] * 50 + [-1.0] * 30 + [7.0, 8.0, 9.0] * 6 + [None, 0.0, float("inf")]
    df = spark.createDataFrame([("g", v) for v in values] + [("one", 3.0)], "k string, v double")
    found = {r.k: r.cuts for r in exact_cut_points(df, ["k"], "v", 10).collect()}
    present = sorted(v for v in values if v is not None)
    assert found["g"] == sorted({present[math.ceil(k * len(present) / 10) - 1] for k in range(1, 10)}) and found["one"] == [3.0]
