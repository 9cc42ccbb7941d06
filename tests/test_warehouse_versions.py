"""Versioned warehouse tables: what readers see during loads, additions and restores."""

import pytest
from pyspark.sql import functions as F

from cardrisk.plans import views, warehouse
from cardrisk.plans.stored import Warehouse
from cardrisk.sources.raw import file_lines
from cardrisk.sources.versions import ConcurrentChangeError, VersionedTables


def numbers(df):
    return sorted(r[0] for r in df.collect())


def test_earlier_results_stay_readable_and_half_loads_stay_hidden(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    with tables.change() as new:
        new.write("a", spark.range(3))
        new.write("b", spark.range(3))
    first, result = tables.current(), tables.read("a")
    with pytest.raises(ZeroDivisionError), tables.change() as new:
        new.write("a", spark.range(9))
        assert new.read("a").count() == 9
        raise ZeroDivisionError("the load stops here")
    assert numbers(tables.read("a")) == numbers(result) == [0, 1, 2]
    with tables.change() as new:
        new.write("a", spark.range(5))
        new.append("b", spark.range(10, 12))
    assert numbers(result) == numbers(first.read("b")) == [0, 1, 2]
    assert numbers(tables.read("a")) == [0, 1, 2, 3, 4] and numbers(tables.read("b")) == [0, 1, 2, 10, 11]
    assert tables.restore(first.number).number == 3 and tables.restore(first.number).number == 3
    assert numbers(tables.read("a")) == numbers(tables.read("b")) == [0, 1, 2]
    with pytest.raises(KeyError, match="no table"):
        tables.read("c")
    with pytest.raises(KeyError, match="no version"):
        tables.restore(17)


def test_a_version_stopped_while_written_is_passed_over(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    (tmp_path / "versions" / "version=1" / "_temporary").mkdir(parents=True)
    assert tables.current().number == 0
    with tables.change() as new:
        new.write("a", spark.range(2))
    assert tables.current().number == 2 and numbers(tables.read("a")) == [0, 1]


def test_overlapping_loads(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    with tables.change() as one, tables.change() as other:
        one.write("a", spark.range(1))
        other.write("b", spark.range(2))
    assert tables.read("a").count() == 1 and tables.read("b").count() == 2
    with pytest.raises(ConcurrentChangeError), tables.change() as slow:
        slow.append("a", spark.range(3))
        with tables.change() as fast:
            fast.append("a", spark.range(4))
    assert tables.read("a").count() == 5


def test_appended_file(spark, sf001):
    wh = Warehouse.scratch(spark)
    added = {r.table_name: r for r in warehouse.warehouse_append_file(spark, sf001, wh).collect()}
    full = Warehouse.scratch(spark)
    expected = {r.table_name: r.row_count for r in warehouse.warehouse_load(spark, sf001, full).collect()}
    assert {name: r.rows_after for name, r in added.items()} == expected
    assert all(r.rows_after == r.rows_before + r.rows_added for r in added.values())
    assert added["fact_transactions"].rows_added > 0 and added["dim_time"].rows_added > 0

    # Ids stay, continue after the highest, and lead to the same places as in the full load.
    enlarged = wh.current()
    for name, key, own_id in [("dim_customer", "cc_num", "customer_id"), ("dim_merchant", "merchant_name", "merchant_id"),
                              ("dim_location", "location_key", "location_id"), ("dim_time", "trans_date_trans_time", "time_id")]:
        rows = enlarged.read(name).agg(F.min(own_id), F.max(own_id), F.countDistinct(own_id), F.countDistinct(key), F.count("*")).first()
        assert rows[0] == 1 and set(rows[1:]) == {expected[name]}
    # The marts describe the enlarged fact as a full load does, surrogate ids apart.
    for name, (own_id, key) in {"dm_merchant_fraud": ("merchant_id", "merchant_name"), "dm_location_fraud": ("location_id", "zip"),
                                "dm_time_fraud": ("time_id", "hour"), "dm_fraud_summary": ("dimension", "dimension")}.items():
        one, two = enlarged.read(name).drop(own_id), full.read(name).drop(own_id)
        assert one.exceptAll(two).count() == two.exceptAll(one).count() == 0, name
    facts = [t.read("fact_transactions").join(t.read("dim_merchant"), "merchant_id").select("trans_num", "merchant_name", "amount", "data_split")
             for t in (enlarged, full.current())]
    assert facts[0].exceptAll(facts[1]).count() == facts[1].exceptAll(facts[0]).count() == 0
    assert enlarged.read("fact_transactions").select("transaction_id").distinct().count() == expected["fact_transactions"]

    lines = file_lines(spark.read.parquet(f"{sf001}/tx_test_file.parquet"), "test")
    assert {r.rows_added for r in warehouse.append_file(wh, lines).collect()} == {0}


def test_an_addition_that_stops_changes_nothing(spark, sf0001, monkeypatch):
    wh = Warehouse.scratch(spark)
    refresh, stopped = warehouse.refresh_mart, []

    def stops_once(new, name, added):
        if name == "dm_time_fraud" and not stopped:
            stopped.append(name)
            raise RuntimeError("stopped before the last mart")
        refresh(new, name, added)

    monkeypatch.setattr(warehouse, "refresh_mart", stops_once)
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.warehouse_append_file(spark, sf0001, wh)
    assert wh.read("fraud_data").select("data_split").distinct().count() == 1
    lines = file_lines(spark.read.parquet(f"{sf0001}/tx_test_file.parquet"), "test")
    after = {r.table_name: r.rows_after for r in warehouse.append_file(wh, lines).collect()}
    assert after == {r.table_name: r.row_count for r in warehouse.warehouse_load(spark, sf0001).collect()}


def test_restore(spark, sf0001):
    wh = Warehouse.scratch(spark)
    rows = warehouse.warehouse_restore(spark, sf0001, wh).collect()
    assert len(rows) == 11 and all(r.unchanged for r in rows)
    assert sum(r.rows_before > r.rows_after for r in rows) >= 5
    assert {r.table_name: r.rows_after for r in rows} == {r.table_name: r.row_count for r in warehouse.row_counts(wh.current(), warehouse.LOADED_TABLES).collect()}


def test_views_read_only_needed_columns_of_the_written_tables(spark, sf0001):
    plan = views.vw_fraud_by_merchant(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "tx_train_file" not in plan and "job" not in plan and "row_number" not in plan
