"""Alerts of a stream against scoring all of its transactions at once."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardrisk.plans import models, warehouse
from cardrisk.streaming import alerts
from cardrisk.streaming.alerts import AlertStream, fraud_alert_stream

#: With threshold 0 every transaction is an alert, so all scores are compared.
MODEL, THRESHOLD = "LogisticRegression", 0.0


@pytest.fixture(scope="module")
def model_root(spark, sf0001):
    return models.stored_models(spark, sf0001, "imbalanced", [MODEL])


@pytest.fixture(scope="module")
def expected(spark, sf0001, model_root):
    rows = warehouse.staging_insert_new(spark, sf0001)
    scored = models.score_rows(rows, model_root, "imbalanced", MODEL, THRESHOLD).where("pred_label = 1")
    found = {r.trans_num: (r.trans_time, r.amt, r.pred_prob) for r in scored.collect()}
    assert len(found) == rows.count() > 100
    return found


def delivered(spark, sf0001, folder, files, order):
    """The test file cut into ``files`` arrivals, beside the training file."""
    pq.write_table(pq.read_table(f"{sf0001}/tx_train_file.parquet"), f"{folder}/tx_train_file.parquet")
    lines = spark.read.parquet(f"{sf0001}/tx_test_file.parquet")
    for n in range(files):
        part = lines.withColumn("_part", F.ntile(files).over(order) - 1).where(F.col("_part") == n).drop("_part")
        part.coalesce(1).write.mode("append").parquet(f"{folder}/tx_test_file.parquet")


def check(found, expected):
    rows = found.collect()
    assert len(rows) == len(expected)
    for r in rows:
        time, amount, prob = expected[r.trans_num]
        assert (r.trans_time, r.amt) == (time, amount) and abs(r.fraud_prob - prob) < 1e-9


def test_one_batch_and_a_second_call(spark, sf0001, model_root, expected, tmp_path):
    for _ in range(2):
        check(fraud_alert_stream(spark, sf0001, MODEL, threshold=THRESHOLD, root=str(tmp_path), model_root=model_root), expected)


@pytest.mark.parametrize("order", ["ingested_at", "xxhash64(trans_num, ingested_at)"])
def test_many_batches_with_late_lines_and_a_stop(spark, sf0001, model_root, expected, tmp_path, monkeypatch, order):
    folder = tmp_path / "drop"
    folder.mkdir()
    delivered(spark, sf0001, folder, 4, Window.orderBy(F.expr(order)))
    handle, stopped = AlertStream.handle_batch, []

    def stops_after_writing(self, lines, batch_id):
        handle(self, lines, batch_id)
        if batch_id == 1 and not stopped:
            stopped.append(batch_id)
            raise RuntimeError("stopped before the batch was committed")

    monkeypatch.setattr(alerts.AlertStream, "handle_batch", stops_after_writing)
    call = dict(threshold=THRESHOLD, root=str(tmp_path / "alerts"), model_root=model_root, max_files_per_trigger=1)
    with pytest.raises(StreamingQueryException):
        fraud_alert_stream(spark, str(folder), MODEL, **call)
    check(fraud_alert_stream(spark, str(folder), MODEL, **call), expected)
