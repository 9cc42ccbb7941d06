"""Ordered operators and profiling against brute force on small rows with odd values."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.operators.dedupe import keep_first
from cardrisk.operators.order import global_positions, previous_in_group, running_totals
from cardrisk.operators.profile import constant_flags, distinct_counts, exact_quantiles, null_counts


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["a", "a", "a", "b", "c", None])  # one hot group, a null group
        v = rnd.choice([None, rnd.randint(0, 50), rnd.randint(0, 5)])
        rows.append((i, g, v, float(rnd.randint(1, 9))))
    return rows


def test_global_positions_are_a_permutation_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, g string, v int, w double")
    out = global_positions(df, F.floor(F.col("id") / 37), [F.col("id").asc()], "pos").select("id", "pos").collect()
    assert sorted((r.id, r.pos) for r in out) == [(i, i + 1) for i in range(len(rows))]


def test_running_totals_match_brute_force_with_null_groups(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, g string, v int, w double")
    out = running_totals(df, ["g"], F.floor(F.col("id") / 10), [F.col("id").asc()], ["w"]).collect()
    expected = {}
    acc = {}
    for i, g, _, w in sorted(rows, key=lambda r: r[0]):
        acc[g] = acc.get(g, 0.0) + w
        expected[i] = acc[g]
    assert {r.id: r.cum_w for r in out} == expected


def test_previous_in_group_matches_lag(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, g string, v int, w double")
    out = previous_in_group(df, ["g"], F.floor(F.col("v") / 7), ["v", "id"], ["id"], prefix="p_").collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r[1], []).append(r)
    expected = {}
    for g, items in by_group.items():
        items.sort(key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[0]))
        prev = None
        for r in items:
            expected[r[0]] = prev
            prev = r[0]
    assert {r.id: r.p_id for r in out} == expected


def test_keep_first_takes_the_first_in_order(spark):
    df = spark.createDataFrame([(1, "x", 3), (1, "y", 1), (2, "z", None), (2, "w", 5)], "k int, s string, o int")
    out = keep_first(df, ["k"], [F.col("o").asc_nulls_last()]).collect()
    assert sorted((r.k, r.s) for r in out) == [(1, "y"), (2, "w")]


def test_exact_quantiles_match_numpy_linear(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["p", "q"]), rnd.choice([None, round(rnd.uniform(-5, 300), 2)])) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "p99": 0.99}).collect()}
    for g in ("p", "q"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert out[g].n == len(vals)
        for name, p in (("q1", 0.25), ("med", 0.5), ("p99", 0.99)):
            assert out[g][name] == pytest.approx(float(np.percentile(vals, p * 100)), rel=1e-12)


def test_profiles_count_nulls_as_one_value(spark):
    df = spark.createDataFrame([(1, None, "k"), (1, None, "k"), (2, None, None)], "a int, b string, c string")
    nulls = {r.column_name: r.missing for r in null_counts(df, ["a", "b", "c"]).collect()}
    assert nulls == {"a": 0, "b": 3, "c": 1}
    uniq = {r.column_name: r.n_unique for r in distinct_counts(df, ["a", "b", "c"]).collect()}
    assert uniq == {"a": 2, "b": 1, "c": 2}
    const = {r.column_name: r.constant for r in constant_flags(df, ["a", "b", "c"]).collect()}
    assert const == {"a": False, "b": True, "c": False}


def test_behaviour_features_on_edge_rows(spark):
    import datetime as dt

    from cardrisk.plans.features import add_base_features, add_behaviour_features

    t0 = dt.datetime(2024, 3, 1, 10, 0, 0)
    columns = (
        "trans_num string, trans_time timestamp_ntz, ingested_at timestamp_ntz, cc_num bigint, merchant string, "
        "category string, amt double, first string, last string, gender string, street string, city string, "
        "state string, zip string, lat double, long double, city_pop int, job string, dob date, unix_time bigint, "
        "merch_lat double, merch_long double, is_fraud int, split string"
    )

    # Transaction lines made up for the test.
    def line(num, ts, card, merchant, amt=10.0):
        return (num, ts, ts, card, merchant, "c", amt, "A", "B", "F", "s", "x", "NY", "10001", 40.0, -73.0, 100,
                "j", dt.date(1980, 1, 1), None, 40.1, -73.1, 0, "train")

    rows = [
        line("a1", t0, 1, "known"),                                   # first line of card 1
        line("a2", t0, 1, "known"),                                   # same second as a1
        line("a3", t0 + dt.timedelta(minutes=90), 1, "unseen"),       # next hour, merchant without statistics
        line("b1", t0, 2, None),                                      # null merchant
        line("c1", None, 3, "known"),                                 # no event time
        line("d1", t0, None, "known"),                                # no card
    ]
    df = spark.createDataFrame(rows, columns)
    stats = spark.createDataFrame([("known", 0.5, 10, 20.0), (None, 0.1, 3, 5.0)],
                                  "merchant string, merchant_fraud_rate double, merchant_trans_count bigint, merchant_avg_amount double")
    out = {r.trans_num: r for r in add_behaviour_features(add_base_features(df), stats).collect()}
    assert (out["a1"].trans_count_hourly, out["a2"].trans_count_hourly) == (1, 2)
    assert (out["a1"].time_since_last_transaction_min, out["a2"].time_since_last_transaction_min) == (0.0, 0.0)
    assert out["a3"].trans_count_hourly == 1 and out["a3"].trans_count_daily == 3
    assert out["a3"].time_since_last_transaction_min == 90.0
    assert out["a3"].merchant_fraud_rate is None  # unseen merchant
    assert out["b1"].merchant_trans_count == 3  # a null merchant finds the null-merchant statistics
    assert out["c1"].trans_count_hourly is None and out["c1"].time_since_last_transaction_min == 0.0
    assert out["d1"].trans_count_daily is None and out["d1"].time_since_last_transaction_min is None
