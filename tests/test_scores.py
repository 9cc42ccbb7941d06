"""Score statistics against brute-force definitions, with ties and degenerate groups."""

import random

import pytest

from cardrisk.operators import scores as sc

G = ["g"]


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def _brute_ap(rows):
    n_pos = sum(1 for y, _ in rows if y == 1)
    if n_pos == 0:
        return None
    ap, prev_recall = 0.0, 0.0
    for t in sorted({p for _, p in rows}, reverse=True):
        tp = sum(1 for y, p in rows if p >= t and y == 1)
        fp = sum(1 for y, p in rows if p >= t and y != 1)
        recall = tp / n_pos
        ap += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    return ap


@pytest.fixture(scope="module")
def groups(spark):
    rnd = random.Random(11)
    data = {
        "ties": [(int(rnd.random() < 0.2), round(rnd.random() * 40) / 40) for _ in range(300)],
        "continuous": [(int(rnd.random() < 0.05), rnd.random()) for _ in range(400)],
        "all_equal": [(int(rnd.random() < 0.3), 0.5) for _ in range(50)],
        "no_positives": [(0, rnd.random()) for _ in range(30)],
        "only_positives": [(1, rnd.random()) for _ in range(30)],
    }
    rows = [(g, y, p) for g, items in data.items() for y, p in items]
    return data, spark.createDataFrame(rows, "g string, y_true int, y_prob double")


def test_roc_auc_matches_pair_counting(groups):
    data, df = groups
    got = {r.g: r.roc_auc for r in sc.roc_auc(df, G).collect()}
    for g, rows in data.items():
        expected = _brute_auc(rows)
        assert (got[g] is None) == (expected is None), g
        if expected is not None:
            assert got[g] == pytest.approx(expected, abs=1e-12), g


def test_average_precision_is_the_step_sum(groups):
    data, df = groups
    got = {r.g: r.pr_auc for r in sc.average_precision(df, G).collect()}
    for g, rows in data.items():
        expected = _brute_ap(rows)
        assert (got[g] is None) == (expected is None), g
        if expected is not None:
            assert got[g] == pytest.approx(expected, abs=1e-12), g


def test_approx_auc_within_tolerance(groups):
    data, df = groups
    got = {r.g: r.roc_auc for r in sc.approx_roc_auc(df, G, bins=50, max_error=0.005).collect()}
    for g, rows in data.items():
        expected = _brute_auc(rows)
        if expected is None:
            assert got[g] is None
        else:
            assert abs(got[g] - expected) <= 0.005, g


def test_confusion_and_zero_division(groups):
    data, df = groups
    metrics = {r.g: r for r in sc.metrics_from_counts(sc.confusion_counts(df, G, 0.99999), G).collect()}
    # No predicted positives at a threshold above every tied score: precision is 0, not an error.
    assert metrics["all_equal"].precision == 0.0
    assert metrics["no_positives"].recall == 0.0


def test_threshold_sweep_counts_match_direct_counts(groups):
    data, df = groups
    swept = sc.threshold_sweep(df, G, steps=200).collect()
    assert len(swept) == 201 * len(data)
    rows = data["ties"]
    n_pos = sum(y for y, _ in rows)
    for r in swept:
        if r.g != "ties":
            continue
        tp = sum(1 for y, p in rows if p >= r.threshold and y == 1)
        fp = sum(1 for y, p in rows if p >= r.threshold and y != 1)
        assert r.precision == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
        assert r.recall == pytest.approx(tp / n_pos)


def test_curve_points_have_one_row_per_score_plus_end(groups):
    data, df = groups
    roc = sc.roc_points(df, G).groupBy("g").count().collect()
    for r in roc:
        assert r["count"] == len({p for _, p in data[r.g]}) + 1
