"""The stored-model report: one row per artifact and its hyper-parameters as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.sources.tables import read_table


def flatten_report(report: DataFrame) -> DataFrame:
    """Variant and model from ``variant__model.pkl`` names, pipeline steps joined by arrows."""
    stem = F.regexp_replace(F.col("artifact_name"), r"\.pkl$", "")
    has_sep = F.instr(stem, "__") > 0
    before = F.regexp_extract(stem, r"^(.*?)__", 1)
    after = F.regexp_extract(stem, r"^.*?__(.*)$", 1)
    return report.select(
        "artifact_name",
        F.when(has_sep, before).alias("train_variant"),
        F.when(has_sep, after).otherwise(stem).alias("model"),
        "load_status",
        "clf_class",
        F.array_join("pipeline_steps", " -> ").alias("steps"),
        F.coalesce(F.size("clf_params"), F.lit(0)).cast("int").alias("n_params"),
    )


def parameter_rows(report: DataFrame) -> DataFrame:
    """One row per hyper-parameter entry, ordered by artifact then parameter name."""
    return (
        report.select("artifact_name", F.explode("clf_params").alias("p"))
        .select("artifact_name", F.col("p.name").alias("param"), F.col("p.value").alias("value"))
        .orderBy("artifact_name", "param")
    )


def artifact_report_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored artifact with variant, model, status, class, steps and parameter count."""
    return flatten_report(read_table(spark, data_dir, "model_artifacts"))


def artifact_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hyper-parameter of every artifact as sorted name-value rows."""
    return parameter_rows(read_table(spark, data_dir, "model_artifacts"))


ARTIFACT_REPORT_FLATTEN_SQL = """
WITH a AS (SELECT *, regexp_replace(artifact_name, '\\.pkl$', '') AS stem FROM model_artifacts)
SELECT artifact_name,
       CASE WHEN strpos(stem, '__') > 0 THEN stem[1:strpos(stem, '__') - 1] END AS train_variant,
       CASE WHEN strpos(stem, '__') > 0 THEN stem[strpos(stem, '__') + 2:] ELSE stem END AS model,
       load_status, clf_class, array_to_string(pipeline_steps, ' -> ') AS steps,
       CAST(coalesce(len(clf_params), 0) AS INTEGER) AS n_params
FROM a
"""

ARTIFACT_PARAMS_SQL = """
SELECT artifact_name, p.name AS param, p.value AS value
FROM (SELECT artifact_name, unnest(clf_params) AS p FROM model_artifacts)
ORDER BY artifact_name, param
"""
