"""Jobs without a SQL statement of their result: laws, brute force, round trips."""

import math


import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardrisk.plans import features, preprocess, profiling, quality, warehouse
from cardrisk.plans.staging import staging_frame
from cardrisk.sources.raw import MissingColumnsError, file_lines
from cardrisk.streaming import ingest
from oracle import run_sql


def test_warehouse_rerun_replaces_tables(spark, sf001):
    wh = warehouse.Warehouse.scratch(spark)
    first = {r.table_name: r.row_count for r in warehouse.warehouse_load(spark, sf001, wh).collect()}
    second = {r.table_name: r.row_count for r in warehouse.warehouse_load(spark, sf001, wh).collect()}
    assert first == second
    assert first["fraud_data"] >= first["fact_transactions"] > 0
    report = {(r.step, r.metric): r.value for r in wh.read("load_report").collect()}
    assert report[("fact", "unresolved_rows")] == first["fraud_data"] - first["fact_transactions"]


def test_insert_new_is_idempotent(spark, sf001):
    wh = warehouse.Warehouse.scratch(spark)
    added = warehouse.staging_insert_new(spark, sf001, wh)
    n_added = added.count()
    before = wh.read(warehouse.STAGING_TABLE).count()
    test_file = file_lines(spark.read.parquet(f"{sf001}/tx_test_file.parquet"), "test")
    with wh.change() as new:
        again = warehouse.insert_new_transactions(new, test_file).count()
    assert n_added > 0 and again == 0
    assert wh.read(warehouse.STAGING_TABLE).count() == before
    assert wh.read(warehouse.STAGING_TABLE).select("trans_num").distinct().count() == before


@pytest.mark.parametrize("source", ["tx_train_file", "tx_test_file"])
@pytest.mark.parametrize("written", [False, True])
def test_stream_stopped_inside_a_batch_neither_loses_nor_repeats(spark, sf0001, tmp_path, monkeypatch, source, written):
    job = ingest.StreamingStaging(spark, str(tmp_path))
    handle = ingest.StreamingStaging.handle_batch

    def stopped(self, updates, batch_id, name, earlier=()):
        if name == source and not written:
            raise RuntimeError("stopped before the write")
        handle(self, updates, batch_id, name, earlier)
        if name == source:
            raise RuntimeError("stopped after the write")

    monkeypatch.setattr(ingest.StreamingStaging, "handle_batch", stopped)
    with pytest.raises(StreamingQueryException):
        job.run(sf0001)
    monkeypatch.setattr(ingest.StreamingStaging, "handle_batch", handle)
    job.run(sf0001)
    job.run(sf0001)  # nothing is left to read
    expected = staging_frame(spark, sf0001)
    assert job.staging().exceptAll(expected).count() == 0 and expected.exceptAll(job.staging()).count() == 0
    assert job.hourly().agg(F.sum("total_transactions")).first()[0] == expected.where("trans_time IS NOT NULL").count()


def test_marts_are_written_and_replaced(spark, sf0001):
    for name in warehouse.MART_BUILDERS:
        build = getattr(warehouse, name)
        first, second = build(spark, sf0001).count(), build(spark, sf0001).count()
        table = warehouse.Warehouse.standard(spark, sf0001).read(name)
        assert first == second == table.count() > 0


def test_declared_keys_are_unique(spark, sf0001):
    rows = quality.key_uniqueness_check(spark, sf0001).collect()
    assert {r.table_name for r in rows} == {"staging", "dim_customer", "dim_merchant", "dim_location", "dim_time", "fact"}
    assert len(rows) == 11 and all(r.duplicate_keys == r.null_keys == 0 for r in rows)


def test_required_columns_fail_with_names(spark):
    df = spark.createDataFrame([(1, 2.0)], "cc_num bigint, amt double")
    with pytest.raises(MissingColumnsError) as err:
        quality.required_columns(df)
    assert "merchant" in str(err.value) and "trans_date_trans_time" in str(err.value)


def test_sample_is_reproducible_and_near_fraction(spark, sf001):
    a = profiling.sample_transactions(spark, sf001, 0.1, 7).select("trans_num")
    b = profiling.sample_transactions(spark, sf001, 0.1, 7).select("trans_num")
    n = a.count()
    total = staging_frame(spark, sf001).count()
    assert a.exceptAll(b).count() == 0
    assert abs(n - 0.1 * total) <= 3 * math.sqrt(total * 0.1 * 0.9)


def test_approximate_results_within_promised_error(spark, sf001):
    exact = run_sql(sf001, "SELECT 1")  # warm the DuckDB reader
    assert len(exact) == 1
    approx = quality.approx_distinct_counts(spark, sf001).first()
    star_counts = {r.table_name: r.row_count for r in warehouse.warehouse_load(spark, sf001).collect()}
    assert abs(approx.unique_customers - star_counts["dim_customer"]) <= 0.02 * star_counts["dim_customer"] + 1
    pct = profiling.amount_percentiles_approx(spark, sf001).collect()
    staging = staging_frame(spark, sf001).filter("is_fraud IS NOT NULL AND amt IS NOT NULL")
    for r in pct:
        vals = np.sort(np.array([x.amt for x in staging.filter(F.col("is_fraud") == r.is_fraud).select("amt").collect()]))
        assert r.n == len(vals)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            rank = np.searchsorted(vals, r[name], side="right")
            assert abs(rank - p * len(vals)) <= 0.01 * len(vals) + 1, name


def test_svd_components_keep_the_singular_values(spark, sf001):
    out = preprocess.svd_reduce(spark, sf001, k=5)
    comps = np.array([r.components for r in out.collect()])
    matrix = preprocess.feature_matrix(spark, sf001).filter("split = 'train'")
    scaled = np.array([r.features for r in preprocess.fit_scaler(matrix).transform(matrix).collect()])
    sv = np.linalg.svd(scaled, compute_uv=False)[:5]
    assert np.allclose((comps**2).sum(axis=0), sv**2, rtol=1e-6)


def test_scaling_uses_train_median_mean_and_population_std(spark, sf001):
    matrix = preprocess.feature_matrix(spark, sf001)
    train = matrix.filter("split = 'train'").toPandas()
    model = preprocess.fit_scaler(matrix.filter("split = 'train'"))
    for f, med, mean, std in zip(model.features, model.medians, model.means, model.stds):
        col = train[f].astype(float)
        assert med == pytest.approx(float(np.nanmedian(col)))
        filled = col.fillna(med)
        assert mean == pytest.approx(float(filled.mean()))
        assert std == pytest.approx(float(filled.std(ddof=0)))


def test_feature_checks_count_offences(spark, sf001):
    checks = {(r.split, r.check): r for r in features.feature_sanity_check(spark, sf001).collect()}
    lines, _ = features.feature_lines(spark, sf001)
    rows = lines.select("split", "trans_time", "is_fraud", *features.FEATURES).toPandas()
    latest = None
    for split in ("train", "valid", "test"):
        own = rows[rows.split == split]
        expected = {
            "rows_preserved": 0,
            "same_columns": 0,
            "no_nan_inf": int((~np.isfinite(own[features.FEATURES].astype(float))).any(axis=1).sum()),
            "label_binary": int((~own.is_fraud.isin([0, 1])).sum()),
            "no_duplicate_rows": len(own) - len(own[features.FEATURES].drop_duplicates()),
            "time_order": int((own.trans_time < latest).sum()) if latest is not None else 0,
        }
        latest = own.trans_time.max()
        for name, count in expected.items():
            assert (checks[(split, name)].bad_count, checks[(split, name)].passed) == (count, count == 0), (split, name)
    assert len(checks) == 18
    assert not features.has_model_columns(lines.select("split", "is_fraud", *features.FEATURES[1:]))


def test_card_overlap_and_impossible_travel(spark, sf001):
    pairs = {r.pair: r for r in features.split_card_overlap(spark, sf001).collect()}
    assert set(pairs) == {"train-valid", "train-test", "valid-test"}
    assert pairs["train-valid"].max_time_a <= pairs["train-valid"].min_time_b
    travel = features.impossible_travel(spark, sf001, max_kmh=900.0)
    bad = travel.filter(F.col("flagged") & (F.col("speed_kmh") <= 900) & ~((F.col("km") > 1) & (F.col("minutes") == 0)))
    assert bad.count() == 0


def test_command_line_runs_a_job_and_writes_parquet(spark, sf0001, tmp_path):
    from cardrisk.__main__ import main

    out = str(tmp_path / "by_state")
    main(["plans.dashboard.dash_rate_by_state", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["state", "total_tx", "fraud_count", "fraud_rate"] and written.count() > 0
    with pytest.raises(SystemExit):
        main(["plans.dashboard.no_such_job", sf0001])


def test_written_marts_add_up_and_agree_with_views(spark, sf001):
    wh = warehouse.Warehouse.scratch(spark)
    warehouse.warehouse_load(spark, sf001, wh).collect()
    summary = wh.read("dm_fraud_summary").first()
    merchant = wh.read("dm_merchant_fraud").agg(F.sum("total_transactions"), F.sum("fraud_count")).first()
    location = wh.read("dm_location_fraud").agg(F.sum("total_transactions")).first()
    hours = wh.read("dm_time_fraud").agg(F.sum("total_transactions"), F.sum("fraud_count")).first()
    assert summary.total_transactions == merchant[0] == location[0] == hours[0] == wh.read("fact_transactions").count()
    assert summary.fraud_count == merchant[1] == hours[1]
    view = spark.table("vw_fraud_by_merchant").select("merchant_id", F.col("total_transactions").alias("v"))
    mart = wh.read("dm_merchant_fraud").select("merchant_id", F.col("total_transactions").alias("m"))
    assert view.join(mart, "merchant_id", "full").filter(~F.col("v").eqNullSafe(F.col("m"))).count() == 0


def test_stream_from_folders_of_files_in_several_batches(spark, sf001, tmp_path):
    # The raw files re-delivered as folders of several Parquet files each, in arrival order.
    folder = str(tmp_path / "drop")
    for name in ("tx_train_file", "tx_test_file"):
        lines = spark.read.parquet(f"{sf001}/{name}.parquet")
        lines.repartitionByRange(3, "ingested_at").write.parquet(f"{folder}/{name}.parquet")
    job = ingest.StreamingStaging(spark, str(tmp_path / "stream"))
    job.run_source(folder, "tx_train_file", 0, "train", max_files_per_trigger=1)
    job.run(folder, max_files_per_trigger=1)
    rows = job.staging()
    expected = run_sql(sf001, staging_sql() + "SELECT count(*) AS n, count(DISTINCT trans_num) AS k FROM staging")
    assert rows.count() == rows.select("trans_num").distinct().count() == int(expected.iloc[0]["k"])
    # Each source counts its batches from 0.
    batches = spark.read.parquet(job.sink).select("source", "batch").distinct().count()
    assert batches >= 4


def test_replaced_files_start_a_new_stream(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    for name, rows in (("tx_train_file", 10), ("tx_test_file", 5)):
        pq.write_table(pq.read_table(f"{sf0001}/{name}.parquet").slice(0, rows), f"{folder}/{name}.parquet")
    first = ingest.stream_ingest_dedupe(spark, folder).count()
    root = ingest.stream_dir(spark, folder)
    assert first == staging_frame(spark, folder).count() and root == ingest.stream_dir(spark, folder)
    pq.write_table(pq.read_table(f"{sf0001}/tx_train_file.parquet").slice(0, 500), f"{folder}/tx_train_file.parquet")
    assert ingest.stream_dir(spark, folder) != root
    assert ingest.stream_ingest_dedupe(spark, folder).count() == staging_frame(spark, folder).count() > first
    assert ingest.hourly_mart_stream(spark, folder).agg(F.sum("total_transactions")).first()[0] > first


def staging_sql():
    from cardrisk.plans.staging import STAGING_SQL_CTE

    return STAGING_SQL_CTE
