"""Statistics of (label, score) tables per group: confusion counts, curves, areas.

Exact rank statistics never sort a whole group in one task.  Scores are first
collapsed to one row per distinct value with positive/negative counts (a
partial aggregation, so repeated values cost nothing), then cumulative counts
from the top score down come from ``running_totals``, which cuts each group
into pieces of about equal size so a large group is spread over many tasks.

From those cumulative counts (tp and fp of the rule "predict positive when
score >= t"):

* ROC-AUC (Mann-Whitney, ties count one half) = sum_t pos_t (N - fp_t + neg_t / 2) / (P N)
* average precision (step sum) = sum_t pos_t / P * tp_t / (tp_t + fp_t)
* ROC points (fp_t / N, tp_t / P) and PR points (precision, recall) per distinct t.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.operators.order import cut_points, running_totals, with_piece


def predicted(score: str, threshold: float | Column) -> Column:
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.col(score) >= t


def confusion_counts(
    scores: DataFrame, groups: Sequence[str], threshold: float, label: str = "y_true", score: str = "y_prob"
) -> DataFrame:
    """tn, fp, fn, tp per group for "positive when score >= threshold"."""
    pos = F.col(label) == 1
    hit = predicted(score, threshold)
    return scores.groupBy(*groups).agg(
        F.count_if(~pos & ~hit).alias("tn"),
        F.count_if(~pos & hit).alias("fp"),
        F.count_if(pos & ~hit).alias("fn"),
        F.count_if(pos & hit).alias("tp"),
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def f1_from(precision: Column, recall: Column) -> Column:
    return F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))


def metrics_from_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """accuracy, precision, recall, f1 and base rate from tn/fp/fn/tp columns."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return counts.select(
        *groups,
        ((tp + tn) / n).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1_from(precision, recall).alias("f1"),
        ((tp + fn) / n).alias("base_rate"),
    )


def score_counts(scores: DataFrame, groups: Sequence[str], label: str = "y_true", score: str = "y_prob") -> DataFrame:
    """One row per (group, distinct score) with positive and negative counts."""
    return scores.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )


def cumulative_from_top(
    scores: DataFrame, groups: Sequence[str], label: str = "y_true", score: str = "y_prob"
) -> DataFrame:
    """Per (group, distinct score t): pos, neg, tp = positives with score >= t,
    fp = negatives with score >= t, and the group's class totals P and N."""
    counts = score_counts(scores, groups, label, score)
    # Pieces of the score range (descending) split a large group into many window partitions.
    pieces = with_piece(counts, score, cut_points(scores, score))
    cum = running_totals(pieces, groups, -F.col("_piece"), [F.col(score).desc()], ["pos", "neg"]).drop("_piece")
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return (
        cum.withColumnRenamed("cum_pos", "tp")
        .withColumnRenamed("cum_neg", "fp")
        .join(totals, list(groups))
    )


def roc_auc(scores: DataFrame, groups: Sequence[str], label: str = "y_true", score: str = "y_prob") -> DataFrame:
    """Exact ROC-AUC per group; null when a class is absent."""
    cum = cumulative_from_top(scores, groups, label, score)
    term = F.col("pos") * ((F.col("N") - F.col("fp")) + F.col("neg") / F.lit(2.0))
    return cum.groupBy(*groups).agg(
        F.sum(term).alias("_u"), F.first("P").alias("P"), F.first("N").alias("N")
    ).select(
        *groups,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_u") / (F.col("P") * F.col("N"))).alias("roc_auc"),
    )


def average_precision(
    scores: DataFrame, groups: Sequence[str], label: str = "y_true", score: str = "y_prob"
) -> DataFrame:
    """Average precision (step sum over distinct thresholds); null without positives."""
    cum = cumulative_from_top(scores, groups, label, score)
    term = F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))
    return cum.groupBy(*groups).agg(F.sum(term).alias("_s"), F.first("P").alias("P")).select(
        *groups, F.when(F.col("P") > 0, F.col("_s") / F.col("P")).alias("pr_auc")
    )


def roc_points(scores: DataFrame, groups: Sequence[str], label: str = "y_true", score: str = "y_prob") -> DataFrame:
    """Every ROC point (one per distinct score) plus the (0, 0) start with a null threshold."""
    cum = cumulative_from_top(scores, groups, label, score)
    points = cum.select(
        *groups,
        F.col(score).alias("threshold"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
    )
    start = scores.select(*groups).distinct().select(
        *groups, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return points.unionByName(start)


def pr_points(scores: DataFrame, groups: Sequence[str], label: str = "y_true", score: str = "y_prob") -> DataFrame:
    """Every precision-recall point plus the (recall 0, precision 1) end with a null threshold."""
    cum = cumulative_from_top(scores, groups, label, score)
    points = cum.select(
        *groups,
        F.col(score).alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )
    end = scores.select(*groups).distinct().select(
        *groups, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return points.unionByName(end)


def grid_index(score: Column, steps: int) -> Column:
    """Largest i in 0..steps with i/steps <= score (-1 below the grid), exact at the edges."""
    k = F.floor(score * steps).cast("int")
    k = F.when((k + 1) / F.lit(float(steps)) <= score, k + 1).otherwise(k)
    k = F.when(k / F.lit(float(steps)) > score, k - 1).otherwise(k)
    return F.least(F.greatest(k, F.lit(-1)), F.lit(steps))


def threshold_sweep(
    scores: DataFrame, groups: Sequence[str], steps: int = 200, label: str = "y_true", score: str = "y_prob"
) -> DataFrame:
    """Precision, recall, F1 at thresholds i/steps (i = 0..steps); ``best`` marks the top F1 per group.

    Each row is binned once to its grid index; counts at threshold i are the
    sums over indices >= i, taken over at most steps + 2 rows per group.
    """
    binned = scores.groupBy(*groups, grid_index(F.col(score), steps).alias("i")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    grid = (
        scores.select(*groups).distinct()
        .select(*groups, F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("i"))
    )
    totals = binned.groupBy(*groups).agg(F.sum("pos").alias("P"))
    per_grid = (
        grid.join(binned.filter(F.col("i") >= 0), [*groups, "i"], "left")
        .join(totals, list(groups))
        .fillna(0, subset=["pos", "neg"])
    )
    # steps + 1 rows per group: the window is bounded by the grid size.
    down = Window.partitionBy(*groups).orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    tp = F.sum("pos").over(down)
    fp = F.sum("neg").over(down)
    swept = per_grid.select(
        *groups,
        (F.col("i") / F.lit(float(steps))).alias("threshold"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, F.col("P")).alias("recall"),
    ).withColumn("f1", f1_from(F.col("precision"), F.col("recall")))
    best = Window.partitionBy(*groups)
    return swept.withColumn("best", F.col("f1") == F.max("f1").over(best))


def calibration_bin(score: Column, bins: int) -> Column:
    """Right-closed uniform bin of a score in [0, 1]: bin 0 = [0, 1/b], bin k = (k/b, (k+1)/b]."""
    k = F.ceil(score * bins).cast("int") - 1
    k = F.when(score <= k / F.lit(float(bins)), k - 1).otherwise(k)
    k = F.when(score > (k + 1) / F.lit(float(bins)), k + 1).otherwise(k)
    return F.least(F.greatest(k, F.lit(0)), F.lit(bins - 1))


def calibration_table(
    scores: DataFrame, groups: Sequence[str], bins: int = 10, label: str = "y_true", score: str = "y_prob"
) -> DataFrame:
    """Mean score and observed positive rate per non-empty bin."""
    return scores.groupBy(*groups, calibration_bin(F.col(score), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(score).alias("prob_pred"),
        F.avg(F.col(label).cast("double")).alias("prob_true"),
    )


def score_ties(scores: DataFrame, groups: Sequence[str], label: str = "y_true", score: str = "y_prob") -> DataFrame:
    """Rows, distinct scores, rows sharing a score, rows on tenths, positives per group."""
    counts = score_counts(scores, groups, label, score).withColumn("cnt", F.col("pos") + F.col("neg"))
    tenths = [k / 10 for k in range(11)]
    return counts.groupBy(*groups).agg(
        F.sum("cnt").alias("n"),
        F.count(F.lit(1)).alias("distinct_scores"),
        F.coalesce(F.sum(F.when(F.col("cnt") > 1, F.col("cnt"))), F.lit(0)).alias("tied_rows"),
        F.coalesce(F.sum(F.when(F.col(score).isin(*tenths), F.col("cnt"))), F.lit(0)).alias("edge_rows"),
        F.sum("pos").alias("positives"),
    )


def approx_roc_auc(
    scores: DataFrame,
    groups: Sequence[str],
    bins: int = 10_000,
    max_error: float = 0.005,
    label: str = "y_true",
    score: str = "y_prob",
) -> DataFrame:
    """ROC-AUC from fixed-width score bins, exact where binning could be off.

    One pass groups rows into at most ``bins + 1`` bins per group.  Pairs in
    different bins are ordered exactly; a positive and a negative in the same
    bin count one half, which is exact when the bin holds one score value.
    The error is at most half the share of pairs sharing a bin of several
    values; groups where that bound exceeds ``max_error`` are recomputed
    exactly, so the result is always within ``max_error``.
    """
    b = F.floor(F.col(score) * bins).cast("long")
    per_bin = scores.groupBy(*groups, b.alias("b")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
        # a bin holding a single score value has only exact ties
        (F.min(score) == F.max(score)).alias("one_value"),
    )
    cum = running_totals(per_bin, groups, -F.floor(F.col("b") / 100), [F.col("b").desc()], ["neg"])
    totals = per_bin.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    est = (
        cum.join(totals, list(groups))
        .groupBy(*groups)
        .agg(
            F.sum(F.col("pos") * ((F.col("N") - F.col("cum_neg")) + F.col("neg") / F.lit(2.0))).alias("_u"),
            F.sum(F.when(~F.col("one_value"), F.col("pos") * F.col("neg")).otherwise(F.lit(0))).alias("_mixed"),
            F.first("P").alias("P"),
            F.first("N").alias("N"),
        )
        .select(
            *groups,
            F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_u") / (F.col("P") * F.col("N"))).alias("roc_auc"),
            F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_mixed") / (2.0 * F.col("P") * F.col("N"))).alias("_bound"),
        )
    )
    coarse = est.filter(F.col("_bound").isNull() | (F.col("_bound") <= max_error)).select(*groups, "roc_auc")
    uncertain = est.filter(F.col("_bound") > max_error).select(*groups)
    refined = roc_auc(scores.join(uncertain, list(groups), "left_semi"), groups, label, score)
    return coarse.unionByName(refined)
