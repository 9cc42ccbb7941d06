"""Jobs over all lines shuffle as few of them as they can, with the same results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.operators.dedupe import keep_first, keep_first_of_repeats
from cardrisk.operators.profile import distinct_counts, exact_medians
from cardrisk.plans import features, quality


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_features_shuffle_the_lines_once(spark, sf0001):
    # Once by card, and the lines of the hour in which the training part ends.
    assert plan(features.behaviour_features(spark, sf0001)).count("Exchange hashpartitioning") <= 4


def test_features_parse_the_raw_files_once(spark, sf0001):
    lines, _ = features.feature_lines(spark, sf0001)
    assert lines.inputFiles() and not [f for f in lines.inputFiles() if "tx_train_file" in f or "tx_test_file" in f]


@pytest.mark.parametrize("share", [0.0, 0.37, 0.8, 1.0])
def test_splits_agree_with_positions(spark, sf0001, share):
    lines = features.parsed_lines(spark, sf0001)
    assert same_rows(features.with_splits(lines, share), features.with_positions(lines, share).drop("position"))


def test_busy_cards_have_the_same_history(spark, sf0001, monkeypatch):
    lines = features.with_splits(features.parsed_lines(spark, sf0001))
    history = lambda: features.card_history(lines).where("cc_num IS NOT NULL").select("trans_num", "split", "_h", "_d", "_prev_trans_num", "_prev_trans_time")
    whole = history()
    monkeypatch.setattr(features, "BUSY_CARD_LINES", 5)
    assert same_rows(whole, history())


def test_medians_match_numpy(spark):
    rng = np.random.default_rng(4)
    columns = {"a": rng.normal(size=5001), "b": rng.integers(0, 3, 5001).astype(float), "c": np.where(np.arange(5001) % 2, np.nan, rng.normal(size=5001))}
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*columns.values(), strict=True)]
    for n in (1, 2, 3, 4, 5000, 5001):
        df = spark.createDataFrame([(*row, None) for row in rows[:n]], "a double, b double, c double, d double")
        expected = {name: float(np.nanmedian(values[:n])) for name, values in columns.items()}
        assert exact_medians(df, ["a", "b", "c", "d"]) == pytest.approx({**expected, "d": None})


def test_only_repeated_keys_are_sorted(spark):
    rows = spark.createDataFrame([("a", 2), ("a", 1), ("b", 5), (None, 4), (None, 3), ("c", None)], "key string, n int")
    kept = keep_first_of_repeats(rows, "key", ["n"])
    assert same_rows(kept, keep_first(rows, ["key"], ["n"])) and kept.count() == 4
    assert "LeftAnti" in plan(kept)


def test_distinct_counts_copy_no_rows(spark):
    counts = distinct_counts(spark.createDataFrame([(1, "x"), (2, None), (2, "x")], "a int, b string"), ["a", "b"])
    assert {(r.column_name, r.n_unique, r.rows) for r in counts.collect()} == {("a", 2, 3), ("b", 2, 3)}
    assert "Expand" not in plan(counts)


def test_distinct_sketches_stay_within_two_percent(spark):
    n = F.col("id")
    rows = spark.range(200_000).select(
        n.alias("cc_num"), (n % 30_000).cast("string").alias("merchant"), (n % 7).cast("string").alias("city"), F.lit("NY").alias("state"),
        F.lit("1").alias("zip"), F.timestamp_seconds(n * 600).cast("timestamp_ntz").alias("trans_time"),
    )
    found = quality.approx_distinct(rows)
    for count, exact in zip(found.first(), (200_000, 30_000, 7, 33_334), strict=True):
        assert abs(count - exact) <= 0.02 * exact
    assert tuple(quality.approx_distinct(rows.limit(0)).first()) == (0, 0, 0, 0)
    assert "hll_sketch_agg" in plan(found)
