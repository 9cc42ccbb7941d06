"""Model pipelines on the smallest tables: fit, store, reload, score."""

from threading import Barrier

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cardrisk.operators import scores as sc
from cardrisk.plans import models


@pytest.fixture(scope="module")
def trained(spark, sf001):
    ts, fitted = models.fit_all(spark, sf001, variants=["imbalanced"], models=["LogisticRegression", "Bayesian_GaussianNB"])
    return ts, fitted


def test_pipelines_rank_better_than_chance(trained):
    ts, fitted = trained
    scored = models.score_splits(ts, fitted)
    auc = {(r.model, r.split): r.roc_auc for r in sc.roc_auc(scored, ["model", "split"]).collect()}
    assert all(v is not None and v > 0.5 for v in auc.values()), auc


def test_stored_pipeline_reloads_with_identical_scores(spark, trained):
    ts, fitted = trained
    probe = ts.matrix.filter("split = 'valid'")
    reloaded = PipelineModel.load(ts.model_path("imbalanced", "LogisticRegression"))
    a = models.fraud_probability(fitted[("imbalanced", "LogisticRegression")].transform(probe)).select("row_id", F.col("pred_prob").alias("a"))
    b = models.fraud_probability(reloaded.transform(probe)).select("row_id", F.col("pred_prob").alias("b"))
    assert a.join(b, "row_id").filter(F.abs(F.col("a") - F.col("b")) > 1e-12).count() == 0


def test_batch_scoring_and_counts(spark, sf001, trained):
    ts, _ = trained
    scored = models.batch_score_period(spark, sf001, 2024, 3, model_root=ts.root)
    rows = scored.collect()
    assert rows and all(0.0 <= r.pred_prob <= 1.0 and r.pred_label == int(r.pred_prob >= 0.5) for r in rows)
    assert all(r.trans_time.year == 2024 and r.trans_time.month == 3 for r in rows)
    counts = models.prediction_counts(scored, 3).collect()
    assert [r.bucket for r in sorted(counts, key=lambda r: r.bucket)] == list(range(1, 32))
    assert sum(r.normal + r.fraud for r in counts) == len(rows)


def test_what_if_expands_all_models(spark, sf001, trained):
    ts, _ = trained
    cases = spark.read.parquet(f"{sf001}/what_if_cases.parquet")
    out = models.score_what_if(cases, ts.root, models=["LogisticRegression", "Bayesian_GaussianNB"])
    per_case = {r.case_id: r["count"] for r in out.groupBy("case_id").count().collect()}
    requested = {r.case_id: r.requested_model for r in cases.collect()}
    for case_id, model in requested.items():
        expected = 2 if model == "All Models" else (1 if model in ("LogisticRegression", "Bayesian_GaussianNB") else 0)
        assert per_case.get(case_id, 0) == expected
    checked = out.join(cases.select("case_id", "threshold"), "case_id")
    wrong = checked.filter(
        (F.col("confidence") < 0.5) | (F.col("label") != (F.col("fraud_prob") >= F.col("threshold")).cast("int"))
    )
    assert wrong.count() == 0


def test_models_of_a_variant_are_fitted_side_by_side(spark, trained, monkeypatch):
    together = Barrier(2)

    def fit(ts, variant, model, rows):
        together.wait(timeout=60)  # breaks if the other model waits for this one
        return model, []

    monkeypatch.setattr(models, "training_set", lambda *_: trained[0])
    monkeypatch.setattr(models, "fit_pipeline", fit)
    _, fitted = models.fit_all(spark, "", variants=["imbalanced"], models=["DecisionTree", "ANN_MLP"])
    assert fitted == {("imbalanced", m): m for m in ("DecisionTree", "ANN_MLP")}


def test_reloaded_models_are_checked_on_every_row(spark, trained, monkeypatch):
    ts, fitted = trained
    names = {"LogisticRegression": "Bayesian_GaussianNB", "Bayesian_GaussianNB": "Bayesian_GaussianNB"}
    mixed = {("imbalanced", m): fitted["imbalanced", other] for m, other in names.items()}
    monkeypatch.setattr(models, "fit_all", lambda *_: (ts, mixed))
    monkeypatch.setattr(type(ts.matrix), "join", None)  # scores of a row needn't be brought together
    found = {r.model: r.max_abs_diff for r in models.model_artifact_store(spark, "").collect()}
    assert found["Bayesian_GaussianNB"] == 0 and found["LogisticRegression"] > 0


def test_search_over_settings(spark, sf0001, tmp_path):
    searched = {"LogisticRegression": [{"regParam": 0.0}, {"regParam": 0.1}], "DecisionTree": [{"maxDepth": 3, "minInstancesPerNode": 5}, {"maxDepth": 2, "minInstancesPerNode": 5}]}
    found = models.hyperparameter_search(spark, sf0001, searched, str(tmp_path)).collect()
    assert {r.setting for r in found} == {"regParam=0.0", "regParam=0.1", "maxDepth=3, minInstancesPerNode=5", "maxDepth=2, minInstancesPerNode=5"}
    for model in searched:
        own = [r for r in found if r.model == model]
        chosen = [r for r in own if r.chosen]
        assert chosen == [min(own, key=lambda r: (-r.valid_pr_auc, -r.valid_f1, r.setting))]
        assert PipelineModel.load(f"{tmp_path}/chosen/{model}").stages


def test_every_step_of_the_neural_model_is_judged(spark, sf0001):
    rows = models.training_loss_history(spark, sf0001).orderBy("iteration").collect()
    assert rows and all(0 <= r.valid_roc_auc <= 1 and r.loss > 0 for r in rows)
    assert rows[-1].loss <= rows[0].loss and rows[-1].iteration <= 200
