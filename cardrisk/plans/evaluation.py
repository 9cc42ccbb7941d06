"""Model evaluation over the scores table (train_variant, model, split, row_id, y_true, y_prob).

Every metric is computed for all (train_variant, model, split) groups in one
plan; nothing loops over models on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.operators import scores as sc
from cardrisk.session import work_dir
from cardrisk.sources.tables import read_table

GROUP = ["train_variant", "model", "split"]
MODEL = ["train_variant", "model"]
METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"]
SPLITS = ["valid", "test"]
COMPARED_THRESHOLDS = (0.2, 0.5, 0.7)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def binary_metrics_table(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    return sc.metrics_from_counts(sc.confusion_counts(scores, GROUP, threshold), GROUP)


def classification_report_table(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    counts = sc.confusion_counts(scores, GROUP, threshold)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = sc.safe_ratio(tp, tp + fp), sc.safe_ratio(tp, tp + fn)
    p0, r0 = sc.safe_ratio(tn, tn + fn), sc.safe_ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    per_class = counts.select(
        *GROUP,
        p0.alias("p0"), r0.alias("r0"), sc.f1_from(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), sc.f1_from(p1, r1).alias("f1_"), s1.alias("s1"),
    )
    n = F.col("s0") + F.col("s1")

    def weighted(a: str, b: str):
        return sc.safe_ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    rows = F.array(
        F.struct(F.lit("0").alias("label"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("label"), F.col("p1").alias("precision"), F.col("r1").alias("recall"),
                 F.col("f1_").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f0") + F.col("f1_")) / 2).alias("f1"),
                 n.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), weighted("p0", "p1").alias("precision"),
                 weighted("r0", "r1").alias("recall"), weighted("f0", "f1_").alias("f1"), n.alias("support")),
    )
    return per_class.select(*GROUP, F.explode(rows).alias("r")).select(*GROUP, "r.*")


def evaluation_wide(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per (train_variant, model) with valid_/test_ metrics."""
    per_split = (
        binary_metrics_table(scores, threshold)
        .join(sc.roc_auc(scores, GROUP), GROUP, "full")
        .join(sc.average_precision(scores, GROUP), GROUP, "full")
    )
    aggs = [
        F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{s}_{m}") for s in SPLITS for m in METRICS
    ]
    return per_split.groupBy(*MODEL).agg(*aggs)


def best_per_variant(wide: DataFrame) -> DataFrame:
    # One row per (variant, model): a small table, ranked inside each variant.
    w = Window.partitionBy("train_variant").orderBy(
        F.col("valid_pr_auc").desc_nulls_last(), F.col("valid_f1").desc_nulls_last(), F.col("model").asc()
    )
    return (
        wide.withColumn("_r", F.row_number().over(w))
        .filter("_r = 1")
        .select("train_variant", "model", "valid_pr_auc", "valid_f1", "test_pr_auc", "test_f1")
    )


def comparison_at_thresholds(scores: DataFrame, thresholds=COMPARED_THRESHOLDS) -> DataFrame:
    """Confusion counts at several thresholds in one pass, one row per (threshold, group)."""
    pos = F.col("y_true") == 1
    aggs = []
    for i, t in enumerate(thresholds):
        hit = sc.predicted("y_prob", t)
        aggs += [
            F.count_if(~pos & ~hit).alias(f"tn{i}"), F.count_if(~pos & hit).alias(f"fp{i}"),
            F.count_if(pos & ~hit).alias(f"fn{i}"), F.count_if(pos & hit).alias(f"tp{i}"),
        ]
    wide = scores.groupBy(*GROUP).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tn{i}").alias("tn"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"fn{i}").alias("fn"), F.col(f"tp{i}").alias("tp"))
        for i, t in enumerate(thresholds)
    ])
    long = wide.select(*GROUP, F.explode(rows).alias("c")).select(*GROUP, "c.*")
    metrics = sc.metrics_from_counts(long, ["threshold", *GROUP])
    return metrics.select("threshold", *GROUP, "accuracy", "precision", "recall", "f1")


def metrics_long_table(wide: DataFrame) -> DataFrame:
    cols = [f"{s}_{m}" for s in SPLITS for m in METRICS]
    long = wide.unpivot(MODEL, cols, "name", "value")
    return long.select(
        *MODEL,
        F.split_part(F.col("name"), F.lit("_"), F.lit(1)).alias("split"),
        F.regexp_replace(F.col("name"), "^(valid|test)_", "").alias("metric"),
        "value",
    )


# --- jobs ------------------------------------------------------------------------------------


def confusion_counts(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp per model and split at a threshold."""
    return sc.confusion_counts(model_scores(spark, data_dir), GROUP, threshold)


def binary_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1 and base rate per model and split."""
    return binary_metrics_table(model_scores(spark, data_dir), threshold)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1, support, with macro and weighted averages."""
    return classification_report_table(model_scores(spark, data_dir), threshold)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC per model and split."""
    return sc.roc_auc(model_scores(spark, data_dir), GROUP)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (step sum) per model and split."""
    return sc.average_precision(model_scores(spark, data_dir), GROUP)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ROC points per model and split."""
    return sc.roc_points(model_scores(spark, data_dir), GROUP)


def pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """All precision-recall points per model and split."""
    return sc.pr_points(model_scores(spark, data_dir), GROUP)


def threshold_sweep(spark: SparkSession, data_dir: str, steps: int = 200) -> DataFrame:
    """Precision, recall and F1 on an even threshold grid, best F1 marked."""
    return sc.threshold_sweep(model_scores(spark, data_dir), GROUP, steps)


def calibration_table(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability table: mean score and observed fraud rate per uniform bin."""
    return sc.calibration_table(model_scores(spark, data_dir), GROUP, bins)


def evaluate_all_models(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, output_dir: str | None = None
) -> DataFrame:
    """Wide metric table per model at a threshold, written under ``output_dir``."""
    wide = evaluation_wide(model_scores(spark, data_dir), threshold)
    path = f"{output_dir or work_dir(spark, 'metrics')}/model_comparison/threshold={threshold}"
    wide.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def best_model_per_variant(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Best model per train variant by validation PR-AUC, then F1, then name."""
    return best_per_variant(evaluation_wide(model_scores(spark, data_dir), threshold))


def threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics at thresholds 0.2, 0.5 and 0.7 side by side."""
    return comparison_at_thresholds(model_scores(spark, data_dir))


def metrics_long(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """The wide metric table as one row per model, split and metric."""
    return metrics_long_table(evaluation_wide(model_scores(spark, data_dir), threshold))


def score_ties_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scores, tied rows and rows on tenths per model and split."""
    return sc.score_ties(model_scores(spark, data_dir), GROUP)


def approx_roc_auc(spark: SparkSession, data_dir: str, bins: int = 10_000, max_error: float = 0.005) -> DataFrame:
    """ROC-AUC from binned scores, within ``max_error`` of the exact value."""
    return sc.approx_roc_auc(model_scores(spark, data_dir), GROUP, bins, max_error)


# DuckDB statements over model_scores, test oracles.
_CONFUSION_SQL = """
SELECT train_variant, model, split,
       count(*) FILTER (WHERE y_true <> 1 AND y_prob < {t}) AS tn,
       count(*) FILTER (WHERE y_true <> 1 AND y_prob >= {t}) AS fp,
       count(*) FILTER (WHERE y_true = 1 AND y_prob < {t}) AS fn,
       count(*) FILTER (WHERE y_true = 1 AND y_prob >= {t}) AS tp
FROM model_scores GROUP BY ALL
"""

CONFUSION_COUNTS_SQL = _CONFUSION_SQL.format(t=0.5)

BINARY_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT train_variant, model, split,
       (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       (tp + fn) / (tp + tn + fp + fn) AS base_rate
FROM c
"""

_CUMULATIVE_SQL = """
WITH s AS (
    SELECT train_variant, model, split, y_prob,
           count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true <> 1) AS neg
    FROM model_scores GROUP BY ALL
), c AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER g AS P, sum(neg) OVER g AS N
    FROM s
    WINDOW w AS (PARTITION BY train_variant, model, split ORDER BY y_prob DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           g AS (PARTITION BY train_variant, model, split)
)
"""

ROC_AUC_SQL = _CUMULATIVE_SQL + """
SELECT train_variant, model, split,
       CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(pos * ((N - fp) + neg / 2.0)) / (max(P) * max(N)) END AS roc_auc
FROM c GROUP BY ALL
"""

AVERAGE_PRECISION_SQL = _CUMULATIVE_SQL + """
SELECT train_variant, model, split,
       CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS pr_auc
FROM c GROUP BY ALL
"""

ROC_POINTS_SQL = _CUMULATIVE_SQL + """
SELECT train_variant, model, split, y_prob AS threshold,
       CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM c
UNION ALL
SELECT DISTINCT train_variant, model, split, NULL, 0.0, 0.0 FROM model_scores
"""

PR_POINTS_SQL = _CUMULATIVE_SQL + """
SELECT train_variant, model, split, y_prob AS threshold,
       tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM c
UNION ALL
SELECT DISTINCT train_variant, model, split, NULL, 1.0, 0.0 FROM model_scores
"""

THRESHOLD_SWEEP_SQL = """
WITH g AS (SELECT DISTINCT train_variant, model, split FROM model_scores),
t AS (SELECT g.*, i / 200 AS threshold FROM g, range(0, 201) r(i)),
m AS (
    SELECT t.train_variant, t.model, t.split, t.threshold,
           count(s.y_prob) FILTER (WHERE s.y_true = 1 AND s.y_prob >= t.threshold) AS tp,
           count(s.y_prob) FILTER (WHERE s.y_true <> 1 AND s.y_prob >= t.threshold) AS fp,
           count(s.y_prob) FILTER (WHERE s.y_true = 1) AS P
    FROM t JOIN model_scores s USING (train_variant, model, split)
    GROUP BY ALL
), r AS (
    SELECT train_variant, model, split, threshold,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
           CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS recall
    FROM m
), f AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                   ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r
)
SELECT *, f1 = max(f1) OVER (PARTITION BY train_variant, model, split) AS best FROM f
"""

CALIBRATION_TABLE_SQL = """
WITH b AS (
    SELECT *, CASE WHEN y_prob <= 0.1 THEN 0 WHEN y_prob <= 0.2 THEN 1 WHEN y_prob <= 0.3 THEN 2
                   WHEN y_prob <= 0.4 THEN 3 WHEN y_prob <= 0.5 THEN 4 WHEN y_prob <= 0.6 THEN 5
                   WHEN y_prob <= 0.7 THEN 6 WHEN y_prob <= 0.8 THEN 7 WHEN y_prob <= 0.9 THEN 8
                   ELSE 9 END AS bin
    FROM model_scores
)
SELECT train_variant, model, split, bin, count(*) AS n, avg(y_prob) AS prob_pred, avg(y_true) AS prob_true
FROM b GROUP BY ALL
"""

SCORE_TIES_PROFILE_SQL = """
WITH s AS (
    SELECT train_variant, model, split, y_prob, count(*) AS cnt, count(*) FILTER (WHERE y_true = 1) AS pos
    FROM model_scores GROUP BY ALL
)
SELECT train_variant, model, split, sum(cnt) AS n, count(*) AS distinct_scores,
       coalesce(sum(cnt) FILTER (WHERE cnt > 1), 0) AS tied_rows,
       coalesce(sum(cnt) FILTER (WHERE y_prob IN (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)), 0)
           AS edge_rows,
       sum(pos) AS positives
FROM s GROUP BY ALL
"""

THRESHOLD_COMPARISON_SQL = """
WITH t AS (SELECT * FROM (VALUES (0.2), (0.5), (0.7)) v(threshold)),
c AS (
    SELECT t.threshold, train_variant, model, split,
           count(*) FILTER (WHERE y_true <> 1 AND y_prob < t.threshold) AS tn,
           count(*) FILTER (WHERE y_true <> 1 AND y_prob >= t.threshold) AS fp,
           count(*) FILTER (WHERE y_true = 1 AND y_prob < t.threshold) AS fn,
           count(*) FILTER (WHERE y_true = 1 AND y_prob >= t.threshold) AS tp
    FROM model_scores, t GROUP BY ALL
)
SELECT threshold::DOUBLE AS threshold, train_variant, model, split,
       (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ({CONFUSION_COUNTS_SQL})),
k AS (
    SELECT *, CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
              CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
              tn + fp AS s0, tp + fn AS s1
    FROM c
), f AS (
    SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
              CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM k
)
SELECT train_variant, model, split, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT train_variant, model, split, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT train_variant, model, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT train_variant, model, split, 'weighted avg',
       CASE WHEN s0 + s1 = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / (s0 + s1) END,
       CASE WHEN s0 + s1 = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / (s0 + s1) END,
       CASE WHEN s0 + s1 = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / (s0 + s1) END, s0 + s1 FROM f
"""

_PER_SPLIT_SQL = f"""
WITH b AS (SELECT * FROM ({BINARY_METRICS_SQL})),
a AS (SELECT * FROM ({ROC_AUC_SQL})),
p AS (SELECT * FROM ({AVERAGE_PRECISION_SQL})),
m AS (SELECT b.*, a.roc_auc, p.pr_auc FROM b JOIN a USING (train_variant, model, split) JOIN p USING (train_variant, model, split))
"""

EVALUATE_ALL_MODELS_SQL = _PER_SPLIT_SQL + "SELECT train_variant, model, " + ", ".join(
    f"max({m}) FILTER (WHERE split = '{s}') AS {s}_{m}" for s in SPLITS for m in METRICS
) + " FROM m GROUP BY ALL"

BEST_MODEL_PER_VARIANT_SQL = f"""
WITH w AS (SELECT * FROM ({EVALUATE_ALL_MODELS_SQL}))
SELECT train_variant, model, valid_pr_auc, valid_f1, test_pr_auc, test_f1 FROM (
    SELECT *, row_number() OVER (PARTITION BY train_variant
                                 ORDER BY valid_pr_auc DESC NULLS LAST, valid_f1 DESC NULLS LAST, model) AS r
    FROM w) WHERE r = 1
"""

METRICS_LONG_SQL = _PER_SPLIT_SQL + "\n UNION ALL ".join(
    f"SELECT train_variant, model, '{s}' AS split, '{m}' AS metric, max({m}) FILTER (WHERE split = '{s}') AS value FROM m GROUP BY ALL"
    for s in SPLITS for m in METRICS
)
