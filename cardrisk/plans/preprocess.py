"""Preprocessing fitted on the training split: median imputation, standard scaling,
class weights and a truncated SVD of the scaled features.

Fitting reduces the training rows to a few numbers per feature (like any
Spark ML estimator); applying them is a narrow projection with those numbers
as constants, so transforming any split is a single map-only pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators.profile import exact_medians
from cardrisk.plans.features import FEATURES, feature_lines, model_matrix
from cardrisk.session import materialize, work_dir


@dataclass
class ScalerModel:
    """Fitted per-feature median (fill value), mean and population deviation."""

    features: list[str]
    medians: list[float | None]
    means: list[float | None]
    stds: list[float | None]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(self.features, self.medians, self.means, self.stds))
        return spark.createDataFrame(rows, "feature string, median double, mean double, std double")

    def save(self, spark: SparkSession, path: str) -> None:
        self.as_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScalerModel":
        rows = {r["feature"]: r for r in spark.read.parquet(path).collect()}
        feats = [f for f in FEATURES if f in rows] + [f for f in rows if f not in FEATURES]
        return cls(feats, [rows[f]["median"] for f in feats], [rows[f]["mean"] for f in feats], [rows[f]["std"] for f in feats])

    def filled(self, df: DataFrame) -> list[Column]:
        return [F.coalesce(F.col(f).cast("double"), F.lit(m)) for f, m in zip(self.features, self.medians)]

    def scaled(self, df: DataFrame) -> Column:
        """Array column: (filled - mean) / std per feature, 0 where std is 0."""
        out = []
        for x, mean, std in zip(self.filled(df), self.means, self.stds):
            if not std:
                out.append(F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0)))
            else:
                out.append((x - F.lit(mean)) / F.lit(std))
        return F.array(*out)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select("split", self.scaled(df).alias("features"), "is_fraud")


def fit_scaler(train: DataFrame, features: list[str] = FEATURES) -> ScalerModel:
    """Exact medians (nulls ignored), then mean and population deviation after filling."""
    medians = exact_medians(train, features)
    filled = [F.coalesce(F.col(f).cast("double"), F.lit(medians.get(f))) for f in features]
    stats = train.agg(
        *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(filled)],
        *[F.stddev_pop(x).alias(f"s_{i}") for i, x in enumerate(filled)],
    ).first()
    return ScalerModel(
        list(features),
        [medians.get(f) for f in features],
        [stats[f"m_{i}"] for i in range(len(features))],
        [stats[f"s_{i}"] for i in range(len(features))],
    )


def class_weights(train: DataFrame) -> DataFrame:
    """rows and weight n / (2 * rows) per label value 0 and 1."""
    labelled = train.filter(F.col("is_fraud").isNotNull())
    n = labelled.agg(F.count(F.lit(1))).scalar()
    return (
        labelled.filter(F.col("is_fraud").isin(0, 1))
        .groupBy("is_fraud").agg(F.count(F.lit(1)).alias("rows"))
        .select("is_fraud", "rows", (n / (2.0 * F.col("rows"))).alias("weight"))
    )


def gram_matrix(scaled: DataFrame, width: int) -> np.ndarray:
    """X^T X of the feature arrays, summed on the executors (width x width numbers)."""
    x = F.col("features")
    sums = [F.sum(x[i] * x[j]).alias(f"g_{i}_{j}") for i in range(width) for j in range(i, width)]
    row = scaled.agg(*sums).first()
    g = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
    return g


def svd_directions(scaled: DataFrame, width: int, k: int) -> np.ndarray:
    """Top-k right singular vectors of the (rows x width) feature matrix."""
    if not 1 <= k <= width:
        raise ValueError(f"k must be between 1 and {width}, got {k}")
    values, vectors = np.linalg.eigh(gram_matrix(scaled, width))
    order = np.argsort(values)[::-1][:k]
    return vectors[:, order]


def project(scaled: DataFrame, directions: np.ndarray) -> Column:
    x = F.col("features")
    width, k = directions.shape
    comps = []
    for c in range(k):
        terms = [x[i] * F.lit(float(directions[i, c])) for i in range(width)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        comps.append(total)
    return F.array(*comps)


# --- jobs ------------------------------------------------------------------------------------


def stored_matrix(features: DataFrame) -> DataFrame:
    """The model matrix of ``features``, written once to the work folder and read back."""
    # row_id is fixed once the table is written: the same line has the same id for every model.
    return materialize(model_matrix(features).withColumn("row_id", F.monotonically_increasing_id()), "feature-matrix")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model matrix of every line."""
    return stored_matrix(feature_lines(spark, data_dir)[0])


def impute_and_scale(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fill nulls with train medians and standardise with train mean and deviation (stored)."""
    matrix = feature_matrix(spark, data_dir)
    model = fit_scaler(matrix.filter(F.col("split") == "train"))
    model.save(spark, f"{output_dir or work_dir(spark, 'model')}/scaler")
    return model.transform(matrix)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights n / (2 * n_class) of the training rows."""
    return class_weights(feature_matrix(spark, data_dir).filter(F.col("split") == "train"))


def svd_reduce(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Scaled training features projected on their top-k singular directions."""
    matrix = feature_matrix(spark, data_dir)
    train = matrix.filter(F.col("split") == "train")
    scaled = fit_scaler(train).transform(train)
    directions = svd_directions(scaled, len(FEATURES), k)
    return scaled.select(project(scaled, directions).alias("components"), "is_fraud")
