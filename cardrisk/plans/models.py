"""Classifier training, storage and scoring with Spark ML pipelines.

Every stored model is one ``PipelineModel``:

* a ``SQLTransformer`` that fills nulls with the training medians and
  standardises each of the 20 features with the training mean and
  population deviation (constants baked into its SQL statement),
* a ``VectorAssembler`` building the scaled feature vector,
* for the naive Bayes and neural models a ``PCA`` rotation onto the
  training data's singular directions,
* the classifier.

So a stored pipeline maps raw feature columns to a fraud probability, and
scoring a period, a what-if request or the whole fact table is a single
distributed ``transform``.  Four classifiers are trained on two variants of
the training rows: as they are ('imbalanced') and oversampled to a 1:1 class
ratio ('balanced_smote').
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.feature import PCA, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import amount_log, haversine_km, weekend_flag
from cardrisk.operators import scores as sc
from cardrisk.plans.dashboard import period_transactions
from cardrisk.plans.features import (
    FEATURES,
    add_base_features,
    behaviour_columns,
    card_history,
    feature_lines,
)
from cardrisk.plans.neural import Step, fit_in_steps
from cardrisk.plans.preprocess import ScalerModel, fit_scaler, stored_matrix
from cardrisk.plans.resampling import oversample
from cardrisk.plans.stored import FACT_TABLE, STAGING_TABLE, Warehouse, star_of, stored_staging
from cardrisk.plans.views import fraud_by_customer_from_fact
from cardrisk.plans.warehouse import fact_transactions_build
from cardrisk.session import materialize, work_dir
from cardrisk.sources.raw import SCORING_REQUIRED_COLUMNS, TEST_FILE, TRAIN_FILE, check_required_columns
from cardrisk.sources.tables import read_table, results_dir

MODELS = ["LogisticRegression", "DecisionTree", "Bayesian_GaussianNB", "ANN_MLP"]
VARIANTS = ["imbalanced", "balanced_smote"]
SCALED = "scaled"
ROTATED = "rotated"
#: Models that are trained side by side.
FITTED_AT_ONCE = 4
#: Settings of the trained models; ``hidden`` lists the sizes of the hidden layers.
USUAL_SETTINGS = {
    "LogisticRegression": {"regParam": 0.0},
    "DecisionTree": {"maxDepth": 12, "minInstancesPerNode": 20},
    "ANN_MLP": {"hidden": "64-32"},
}


def scaler_stage(scaler: ScalerModel) -> SQLTransformer:
    """Null filling and standardisation as one SQL statement with the fitted constants."""
    parts = []
    for i, (f, med, mean, std) in enumerate(zip(scaler.features, scaler.medians, scaler.means, scaler.stds)):
        filled = f"coalesce(CAST(`{f}` AS DOUBLE), CAST({float(med) if med is not None else 'NULL'} AS DOUBLE))"
        if std:
            expr = f"({filled} - {float(mean)!r}) / {float(std)!r}"
        else:
            expr = f"CASE WHEN {filled} IS NULL THEN NULL ELSE 0.0D END"
        parts.append(f"{expr} AS `_s{i}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def head_stages(scaler: ScalerModel) -> list:
    return [
        scaler_stage(scaler),
        VectorAssembler(inputCols=[f"_s{i}" for i in range(len(scaler.features))], outputCol=SCALED, handleInvalid="keep"),
    ]


def classifier(model: str, weighted: bool, settings: dict | None = None, seed: int = 7):
    """An untrained Spark ML classifier with the given settings in place of the usual ones."""
    weight = {"weightCol": "weight"} if weighted else {}
    chosen = {**USUAL_SETTINGS.get(model, {}), **(settings or {})}
    if model == "LogisticRegression":
        return LogisticRegression(featuresCol=SCALED, labelCol="label", maxIter=300, **chosen, **weight)
    if model == "DecisionTree":
        return DecisionTreeClassifier(featuresCol=SCALED, labelCol="label", seed=seed, **chosen, **weight)
    if model == "Bayesian_GaussianNB":
        return NaiveBayes(featuresCol=ROTATED, labelCol="label", modelType="gaussian")
    raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")


def fit_classifier(
    model: str, rows: DataFrame, valid: DataFrame, weighted: bool, settings: dict | None = None
) -> tuple[list, list[Step]]:
    """Fitted stages after the scaling, and the course of the training for the neural model.

    ``rows`` and ``valid`` hold the scaled vector and the label; only the neural model looks at
    ``valid``, to know when to stop.
    """
    if model in ("LogisticRegression", "DecisionTree"):
        return [classifier(model, weighted, settings).fit(rows)], []
    width = len(rows.select(SCALED).first()[0])
    rotate = PCA(k=width, inputCol=SCALED, outputCol=ROTATED).fit(rows)
    if model != "ANN_MLP":
        return [rotate, classifier(model, weighted, settings).fit(rotate.transform(rows))], []
    hidden = {**USUAL_SETTINGS[model], **(settings or {})}["hidden"]
    layers = [width, *map(int, hidden.split("-")), 2]
    turned, watched = (rotate.transform(part).select(ROTATED, "label") for part in (rows, valid))
    watched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        network, course = fit_in_steps(turned, watched, layers, ROTATED, "label")
    finally:
        watched.unpersist()
    return [rotate, network], course


def fraud_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("pred_prob", vector_to_array("probability")[1])


@dataclass
class TrainingSet:
    """Feature matrix, fitted scaler and merchant statistics of one data folder."""

    matrix: DataFrame
    scaler: ScalerModel
    root: str

    def variant_rows(self, variant: str) -> DataFrame:
        train = self.matrix.filter((F.col("split") == "train") & F.col("is_fraud").isin(0, 1))
        scaled = self.scaler.transform(train)
        if variant == "balanced_smote":
            scaled = materialize(oversample(scaled), "smote-train")
        rows = scaled.select(array_to_vector("features").alias(SCALED), F.col("is_fraud").cast("double").alias("label"))
        if variant == "balanced_smote":
            counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
            n = sum(counts.values())
            weights = F.when(F.col("label") == 1.0, F.lit(n / (2.0 * counts.get(1.0, 1)))).otherwise(
                F.lit(n / (2.0 * counts.get(0.0, 1)))
            )
            rows = rows.withColumn("weight", weights)
        return rows

    def valid_rows(self) -> DataFrame:
        """Labelled validation rows as the classifiers see them."""
        valid = self.matrix.filter((F.col("split") == "valid") & F.col("is_fraud").isin(0, 1))
        return self.scaler.transform(valid).select(array_to_vector("features").alias(SCALED), F.col("is_fraud").cast("double").alias("label"))

    def model_path(self, variant: str, model: str) -> str:
        return f"{self.root}/models/{variant}__{model}"


def training_set(spark: SparkSession, data_dir: str, root: str | None = None) -> TrainingSet:
    root = root or work_dir(spark, "models")
    features, stats = feature_lines(spark, data_dir)
    matrix = stored_matrix(features)
    scaler = fit_scaler(matrix.filter(F.col("split") == "train"))
    stats.write.mode("overwrite").parquet(f"{root}/merchant_stats")
    scaler.save(spark, f"{root}/scaler")
    return TrainingSet(matrix, scaler, root)


def stored_models(spark: SparkSession, data_dir: str, variant: str, models: list[str]) -> str:
    """Folder of the stored pipelines and statistics; trains only if one of them is missing."""
    root = results_dir(spark, "models", data_dir, [TRAIN_FILE, TEST_FILE])
    try:
        spark.read.parquet(f"{root}/merchant_stats")
        for model in models:
            load_pipeline(root, variant, model)
    except (AnalysisException, Py4JJavaError):
        fit_all(spark, data_dir, root, [variant], models)
    return root


def fit_pipeline(
    ts: TrainingSet, variant: str, model: str, rows: DataFrame | None = None, settings: dict | None = None, store: bool = True
) -> tuple[PipelineModel, list[Step]]:
    """Fit one (variant, model) pipeline and store it under variant__model.

    Returns it with the course of its training, which is empty for all but the neural model.
    """
    own = rows is None
    if own:
        rows = materialize(ts.variant_rows(variant), f"train-{variant}").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tail, course = fit_classifier(model, rows, ts.valid_rows(), variant == "balanced_smote", settings)
    finally:
        if own:
            rows.unpersist()
    full = PipelineModel(stages=[*head_stages(ts.scaler), *tail])
    if store:
        full.write().overwrite().save(ts.model_path(variant, model))
    return full, course


def score_splits(ts: TrainingSet, fitted: dict[tuple[str, str], PipelineModel]) -> DataFrame:
    """Scores table (train_variant, model, split, row_id, y_true, y_prob) on valid and test rows."""
    rows = ts.matrix.filter(F.col("split").isin("valid", "test") & F.col("is_fraud").isin(0, 1))
    parts = []
    for (variant, model), pipeline in fitted.items():
        scored = fraud_probability(pipeline.transform(rows))
        parts.append(scored.select(
            F.lit(variant).alias("train_variant"), F.lit(model).alias("model"), "split", "row_id",
            F.col("is_fraud").cast("int").alias("y_true"), F.col("pred_prob").alias("y_prob"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_all(spark: SparkSession, data_dir: str, root: str | None = None,
            variants=VARIANTS, models=MODELS) -> tuple[TrainingSet, dict[tuple[str, str], PipelineModel]]:
    ts = training_set(spark, data_dir, root)
    fitted = {}
    for v in variants:
        # One training table per variant (oversampling runs once), shared by its models and kept in
        # executor memory while the iterative optimisers pass over it. A few models are fitted at
        # once, as each leaves executors idle between its passes.
        rows = materialize(ts.variant_rows(v), f"train-{v}").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with ThreadPoolExecutor(max_workers=FITTED_AT_ONCE) as pool:
                found = pool.map(lambda m: fit_pipeline(ts, v, m, rows)[0], models)
                fitted.update({(v, m): pipeline for m, pipeline in zip(models, found, strict=True)})
        finally:
            rows.unpersist()
    return ts, fitted


def load_pipeline(root: str, variant: str, model: str) -> PipelineModel:
    return PipelineModel.load(f"{root}/models/{variant}__{model}")


def scoring_features(rows: DataFrame, merchant_stats: DataFrame) -> DataFrame:
    """Model features of a batch of staging rows (the batch is one split for card history)."""
    batch = rows.withColumn("split", F.lit("score")).withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    return behaviour_columns(add_base_features(card_history(batch)), merchant_stats)


def score_rows(rows: DataFrame, root: str, variant: str, model: str, threshold: float) -> DataFrame:
    stats = rows.sparkSession.read.parquet(f"{root}/merchant_stats")
    features = scoring_features(rows, stats)
    scored = fraud_probability(load_pipeline(root, variant, model).transform(features))
    return scored.select(
        "trans_num", "trans_time", "amt", "pred_prob",
        (F.col("pred_prob") >= F.lit(threshold)).cast("int").alias("pred_label"),
    )


# --- jobs ------------------------------------------------------------------------------------


def train_model_matrix(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train 4 classifiers x 2 variants, store them, write the scores, report quality at 0.5."""
    ts, fitted = fit_all(spark, data_dir, output_dir)
    scores = score_splits(ts, fitted)
    scores.write.mode("overwrite").parquet(f"{ts.root}/scores")
    stored = spark.read.parquet(f"{ts.root}/scores")
    group = ["train_variant", "model", "split"]
    metrics = (
        sc.metrics_from_counts(sc.confusion_counts(stored, group, 0.5), group)
        .join(sc.roc_auc(stored, group), group)
        .join(sc.average_precision(stored, group), group)
    )
    wide = metrics.groupBy("train_variant", "model").agg(*[
        F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{s}_{name}")
        for s in ("valid", "test") for m, name in (("pr_auc", "pr_auc"), ("roc_auc", "roc_auc"), ("f1", "f1"))
    ])
    return wide.select(
        "train_variant", "model", "valid_pr_auc", "valid_roc_auc", "valid_f1", "test_pr_auc", "test_roc_auc", "test_f1"
    )


def model_artifact_store(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save every fitted pipeline, reload it and check the reloaded one scores identically."""
    ts, fitted = fit_all(spark, data_dir, output_dir)
    probe = ts.matrix.filter(F.col("split") == "valid")

    def check(variant: str, model: str) -> tuple:
        path = ts.model_path(variant, model)
        reloaded = PipelineModel.load(path)
        # Both score a row where it lies, so the scores needn't be joined.
        scored = fraud_probability(fitted[variant, model].transform(probe)).select(*probe.columns, F.col("pred_prob").alias("fitted_prob"))
        diff = fraud_probability(reloaded.transform(scored)).agg(F.max(F.abs(F.col("fitted_prob") - F.col("pred_prob")))).first()[0]
        stages = " -> ".join(type(s).__name__ for s in reloaded.stages)
        return f"{variant}__{model}", variant, model, path, stages, len(reloaded.stages), float(diff or 0.0)

    with ThreadPoolExecutor(max_workers=FITTED_AT_ONCE) as pool:
        rows = list(pool.map(lambda key: check(*key), fitted))
    schema = "artifact_name string, train_variant string, model string, path string, steps string, n_stages int, max_abs_diff double"
    return spark.createDataFrame(rows, schema)


def batch_score_period(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int | None = None,
    model: str = "LogisticRegression", variant: str = "imbalanced", threshold: float = 0.5,
    model_root: str | None = None,
) -> DataFrame:
    """Score the staged transactions of a year (or month) with a stored pipeline."""
    for name in (TRAIN_FILE, TEST_FILE):
        check_required_columns(read_table(spark, data_dir, name), SCORING_REQUIRED_COLUMNS, name)
    root = model_root or stored_models(spark, data_dir, variant, [model])
    rows = period_transactions(stored_staging(spark, data_dir), year, month)
    return score_rows(rows, root, variant, model, threshold)


def prediction_counts(scored: DataFrame, month: int | None) -> DataFrame:
    """Predicted fraud and normal per day of month (month given) or per month, zero-filled."""
    spark = scored.sparkSession
    bucket = F.dayofmonth("trans_time") if month is not None else F.month("trans_time")
    last = 31 if month is not None else 12
    counts = scored.groupBy(bucket.alias("bucket")).agg(
        F.count_if(F.col("pred_label") == 0).alias("normal"), F.count_if(F.col("pred_label") == 1).alias("fraud")
    )
    domain = spark.range(1, last + 1).select(F.col("id").cast("int").alias("bucket"))
    return domain.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("normal", F.lit(0)).alias("normal"), F.coalesce("fraud", F.lit(0)).alias("fraud")
    )


def prediction_counts_by_day(spark: SparkSession, data_dir: str, year: int = 2024, month: int | None = None) -> DataFrame:
    """Zero-filled predicted fraud / normal counts per day (month given) or per month."""
    return prediction_counts(batch_score_period(spark, data_dir, year, month), month)


def top_scored_transactions(spark: SparkSession, data_dir: str, year: int = 2024, month: int | None = None, top: int = 500) -> DataFrame:
    """The highest-probability transactions of a scored period (a top-k report)."""
    scored = batch_score_period(spark, data_dir, year, month)
    return scored.orderBy(F.col("pred_prob").desc(), F.col("trans_num").asc()).limit(top)


WHAT_IF_INPUTS = [
    "amt", "trans_count_hourly", "hour", "merchant_avg_amount", "merchant_fraud_rate", "merchant_trans_count",
    "age", "trans_count_daily", "dayofweek", "time_since_last_transaction_min", "month", "city_pop",
    "lat", "long", "merch_lat", "merch_long",
]


def what_if_features(cases: DataFrame) -> DataFrame:
    return cases.select(
        "case_id", "requested_model", "threshold", *WHAT_IF_INPUTS,
        amount_log("amt").alias("amt_log"),
        F.coalesce(weekend_flag("dayofweek").cast("int"), F.lit(0)).alias("is_weekend"),
        haversine_km("lat", "long", "merch_lat", "merch_long").alias("distance_km"),
    ).withColumn("amt_x_distance", F.col("amt") * F.col("distance_km"))


def score_what_if(cases: DataFrame, root: str, variant: str = "imbalanced", models=MODELS) -> DataFrame:
    feats = what_if_features(cases)
    parts = []
    for model in models:
        wanted = feats.filter((F.col("requested_model") == "All Models") | (F.col("requested_model") == model))
        scored = fraud_probability(load_pipeline(root, variant, model).transform(wanted))
        parts.append(scored.select(
            "case_id", F.lit(model).alias("model"), "amt_log", "is_weekend", "distance_km", "amt_x_distance",
            F.col("pred_prob").alias("fraud_prob"), "threshold",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "case_id", "model", "amt_log", F.col("is_weekend").cast("int").alias("is_weekend"), "distance_km",
        "amt_x_distance", "fraud_prob",
        (F.col("fraud_prob") >= F.col("threshold")).cast("int").alias("label"),
        F.greatest(F.col("fraud_prob"), 1 - F.col("fraud_prob")).alias("confidence"),
    )


def what_if_scoring(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Score each what-if request with the requested model, or all four models."""
    root = model_root or stored_models(spark, data_dir, "imbalanced", MODELS)
    return score_what_if(read_table(spark, data_dir, "what_if_cases"), root)


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss and validation ROC-AUC of the neural model after each step of its training."""
    _, course = fit_pipeline(training_set(spark, data_dir), "imbalanced", "ANN_MLP")
    return spark.createDataFrame([(s.iteration, s.loss, s.score) for s in course], "iteration int, loss double, valid_roc_auc double")


#: What the search compares for each model; the first one is the usual setting.
SEARCHED_SETTINGS = {
    "LogisticRegression": [{"regParam": 0.0}, {"regParam": 0.001}, {"regParam": 0.01}],
    "DecisionTree": [{"maxDepth": 12, "minInstancesPerNode": 20}, {"maxDepth": 6, "minInstancesPerNode": 20}, {"maxDepth": 12, "minInstancesPerNode": 100}],
    "ANN_MLP": [{"hidden": "64-32"}, {"hidden": "32"}],
}


def setting_text(settings: dict) -> str:
    return ", ".join(f"{name}={value}" for name, value in sorted(settings.items()))


def hyperparameter_search(
    spark: SparkSession, data_dir: str, searched: dict[str, list[dict]] = SEARCHED_SETTINGS, output_dir: str | None = None
) -> DataFrame:
    """Fit every setting on the training rows, judge it on the validation rows, store each model's best.

    All settings share one training table kept in executor memory, and a few are fitted at once.
    """
    ts = training_set(spark, data_dir, output_dir)
    tried = [(model, setting_text(settings), settings) for model, found in searched.items() for settings in found]
    rows = materialize(ts.variant_rows("imbalanced"), "train-search").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=FITTED_AT_ONCE) as pool:
            fits = list(pool.map(lambda t: fit_pipeline(ts, "imbalanced", t[0], rows, t[2], store=False)[0], tried))
    finally:
        rows.unpersist()
    valid = ts.matrix.filter((F.col("split") == "valid") & F.col("is_fraud").isin(0, 1))
    scored = materialize(reduce(DataFrame.unionByName, [
        fraud_probability(fitted.transform(valid)).select(
            F.lit(model).alias("model"), F.lit(text).alias("setting"), F.col("is_fraud").alias("y_true"), F.col("pred_prob").alias("y_prob")
        ) for (model, text, _), fitted in zip(tried, fits, strict=True)
    ]), "search-scores")
    group = ["model", "setting"]
    metrics = sc.metrics_from_counts(sc.confusion_counts(scored, group, 0.5), group).join(sc.average_precision(scored, group), group)
    quality = {(r.model, r.setting): (r.pr_auc or 0.0, r.f1) for r in metrics.collect()}
    best = {}
    for (model, text, _), fitted in zip(tried, fits, strict=True):
        pr_auc, f1 = quality.get((model, text), (0.0, 0.0))
        best[model] = min(best.get(model, ((1.0,),)), ((-pr_auc, -f1, text), fitted), key=lambda found: found[0])
    for model, (_, fitted) in best.items():
        fitted.write().overwrite().save(f"{ts.root}/chosen/{model}")
    rows = [(model, text, *quality.get((model, text), (0.0, 0.0)), best[model][0][2] == text) for model, text, _ in tried]
    return spark.createDataFrame(rows, "model string, setting string, valid_pr_auc double, valid_f1 double, chosen boolean")


def fraud_probability_backfill(
    spark: SparkSession, data_dir: str, model: str = "LogisticRegression", variant: str = "imbalanced",
    warehouse=None,
) -> DataFrame:
    """Fill the fact's fraud probability with a stored model's score (4 decimals) and
    rebuild the customer view on the updated fact."""
    warehouse = warehouse or Warehouse.standard(spark, data_dir)
    if FACT_TABLE not in warehouse.current():
        fact_transactions_build(spark, data_dir, warehouse)
    root = stored_models(spark, data_dir, variant, [model])
    with warehouse.change() as new:
        staged = new.read(STAGING_TABLE).drop("created_date")
        scores = score_rows(staged, root, variant, model, 0.5).select("trans_num", "pred_prob")
        fact = new.read(FACT_TABLE)
        updated = fact.join(scores, "trans_num", "left").withColumn(
            "fraud_probability", F.coalesce(F.round("pred_prob", 4), F.col("fraud_probability"))
        )
        new.write(FACT_TABLE, updated.select(*fact.columns))
    fraud_by_customer_from_fact(star_of(warehouse.current())).createOrReplaceTempView("vw_fraud_by_customer")
    return warehouse.read(FACT_TABLE).select("trans_num", "fraud_probability")
