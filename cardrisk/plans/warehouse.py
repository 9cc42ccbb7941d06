"""The warehouse load: raw files -> staging -> dimensions -> fact -> marts, and later additions.

Every load writes a new version of the tables (see ``cardrisk.sources.versions``): it becomes
visible as a whole when it is complete, and results handed out earlier stay readable.  Later steps
read the tables written by earlier ones, which cuts the lineage between steps: a lost executor
only recomputes the step it was running.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.plans.marts import MART_BUILDERS, MART_DIMENSIONS
from cardrisk.plans.staging import STAGING_COLUMNS, dedupe_staging, parse_lines, with_load_time
from cardrisk.plans.star import build_fact
from cardrisk.plans.stored import (
    DIMENSION_BUILDERS,
    DIMENSION_TABLES,
    FACT_TABLE,
    REPORT_TABLE,
    STAGING_TABLE,
    Warehouse,
    join_dimension,
    load_dimensions,
    load_staging,
    record,
    star_of,
    stored_star,
)
from cardrisk.plans.views import publish_views
from cardrisk.sources.raw import TEST_FILE, TRAIN_FILE, file_lines, raw_lines, read_raw_file
from cardrisk.sources.versions import Change, Version

LOADED_TABLES = [STAGING_TABLE, *DIMENSION_TABLES, FACT_TABLE, *MART_BUILDERS]


# --- load steps ------------------------------------------------------------------------


def load_fact(new: Change) -> DataFrame:
    """Write the fact from the written staging and dimensions; record rows left out."""
    staging = new.read(STAGING_TABLE)
    fact = new.write(FACT_TABLE, build_fact(staging, *[new.read(t) for t in DIMENSION_TABLES]))
    staged, loaded = staging.count(), fact.count()
    record(new, "fact", {"staging_rows": staged, "fact_rows": loaded, "unresolved_rows": staged - loaded})
    return fact


def row_counts(tables: Version, names: list[str]) -> DataFrame:
    """One row per table with its row count (one union of small aggregates)."""
    parts = [
        tables.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in names
    ]
    return reduce(DataFrame.unionByName, parts)


def run_warehouse_load(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """The full load of raw lines; returns the row count of every written table.

    Marts aggregate staging on natural keys and need only the dimensions, so
    the fact and the five marts are written as concurrent jobs.
    """
    with warehouse.change() as new:
        load_staging(new, lines)
        load_dimensions(new)
        star = star_of(new)
        with ThreadPoolExecutor(max_workers=2) as pool:
            steps = [
                pool.submit(load_fact, new),
                pool.submit(new.write_all, {name: build(star) for name, build in MART_BUILDERS.items()}),
            ]
            for step in steps:
                step.result()
    tables = warehouse.current()
    publish_views(star_of(tables))
    return row_counts(tables, LOADED_TABLES)


# --- adding a file ---------------------------------------------------------------------


def insert_new_transactions(new: Change, lines: DataFrame) -> DataFrame:
    """Append the lines whose ``trans_num`` is not yet in staging and return the added rows.

    Among lines of one number the earliest arrival wins.  Existing rows never change, and
    adding the same lines again adds nothing.
    """
    candidates = dedupe_staging(parse_lines(lines))
    existing = new.read(STAGING_TABLE).select("trans_num")
    added = candidates.join(existing, "trans_num", "left_anti").select(*STAGING_COLUMNS)
    return new.append(STAGING_TABLE, with_load_time(added))


def _highest(table: DataFrame, column: str) -> int:
    return table.agg(F.max(column)).first()[0] or 0


def extend_dimension(new: Change, name: str, added: DataFrame) -> None:
    """Add a row for each natural key that only ``added`` has; ids continue after the highest."""
    existing, own_id = new.read(name), name.removeprefix("dim_") + "_id"
    rows = DIMENSION_BUILDERS[name](join_dimension(added, existing, name, "left_anti"))
    new.append(name, rows.withColumn(own_id, F.col(own_id) + _highest(existing, own_id)))


def refresh_mart(new: Change, name: str, added_fact: DataFrame) -> None:
    """Summarise anew the merchants, places, cardholders or hours with added transactions; keep the rest."""
    star, dimension = star_of(new), MART_DIMENSIONS[name]
    if dimension is None:
        new.write(name, MART_BUILDERS[name](star))
        return
    own_id = dimension.removeprefix("dim_") + "_id"
    touched = added_fact.select(own_id).distinct()
    members = getattr(star, dimension).join(touched, own_id, "left_semi")
    changed = MART_BUILDERS[name](replace(star, staging=join_dimension(star.staging, members, dimension, "left_semi")))
    new.write(name, new.read(name).join(touched, own_id, "left_anti").unionByName(changed))


def append_file(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Add the new transactions of ``lines`` to every table of a loaded warehouse.

    Existing rows of staging, dimensions and fact stay as they are.  All tables change together
    when the last one is written, so a load that stops can simply be run again.  Returns the
    rows before, added and after per table.
    """
    before = warehouse.current()
    with warehouse.change() as new:
        added = insert_new_transactions(new, lines)
        with ThreadPoolExecutor(max_workers=len(DIMENSION_TABLES)) as pool:
            list(pool.map(lambda name: extend_dimension(new, name, added), DIMENSION_TABLES))
        fact = build_fact(added, *[new.read(t) for t in DIMENSION_TABLES])
        next_id = _highest(new.read(FACT_TABLE), "transaction_id") + 1
        added_fact = new.append(FACT_TABLE, fact.withColumn("transaction_id", F.col("transaction_id") + next_id))
        with ThreadPoolExecutor(max_workers=len(MART_BUILDERS)) as pool:
            list(pool.map(lambda name: refresh_mart(new, name, added_fact), MART_BUILDERS))
        record(new, "append", {"staging_rows": added.count(), "fact_rows": added_fact.count()})
    after = row_counts(warehouse.current(), LOADED_TABLES).withColumnRenamed("row_count", "rows_after")
    return row_counts(before, LOADED_TABLES).withColumnRenamed("row_count", "rows_before").join(after, "table_name").select(
        "table_name", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_added"), "rows_after"
    )


def contents(tables: Version, names: list[str]) -> DataFrame:
    """Rows and a checksum of all values per table, whatever the order of its rows."""
    parts = []
    for name in names:
        table = tables.read(name)
        checksum = F.coalesce(F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
        parts.append(table.agg(F.count(F.lit(1)).alias("rows"), checksum.alias("checksum")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


# --- jobs --------------------------------------------------------------------------------


def staging_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load both raw files into the typed, deduplicated staging table (written)."""
    with (warehouse or Warehouse.standard(spark, data_dir)).change() as new:
        return load_staging(new, raw_lines(spark, data_dir))


def warehouse_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Whole load from raw files to marts; one row per written table with its row count."""
    return run_warehouse_load(warehouse or Warehouse.standard(spark, data_dir), raw_lines(spark, data_dir))


def staging_insert_new(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage the training file, then append the test file's new transaction numbers."""
    with (warehouse or Warehouse.scratch(spark)).change() as new:
        load_staging(new, file_lines(read_raw_file(spark, data_dir, TRAIN_FILE), "train"))
        return insert_new_transactions(new, file_lines(read_raw_file(spark, data_dir, TEST_FILE), "test")).select(*STAGING_COLUMNS)


def warehouse_append_file(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load a warehouse from the training file, then add the test file to all of its tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_warehouse_load(warehouse, file_lines(read_raw_file(spark, data_dir, TRAIN_FILE), "train"))
    return append_file(warehouse, file_lines(read_raw_file(spark, data_dir, TEST_FILE), "test"))


def warehouse_restore(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Add the test file to a warehouse of the training file, then go back to the version before.

    ``unchanged`` tells whether a table has the same rows and values as before the addition.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    run_warehouse_load(warehouse, file_lines(read_raw_file(spark, data_dir, TRAIN_FILE), "train"))
    first = warehouse.current()
    append_file(warehouse, file_lines(read_raw_file(spark, data_dir, TEST_FILE), "test"))
    enlarged = row_counts(warehouse.current(), LOADED_TABLES).withColumnRenamed("row_count", "rows_before")
    original = contents(first, LOADED_TABLES).select("table_name", F.struct("rows", "checksum").alias("original"))
    restored = contents(warehouse.restore(first.number), LOADED_TABLES)
    return enlarged.join(restored, "table_name").join(original, "table_name").select(
        "table_name", "rows_before", F.col("rows").alias("rows_after"), (F.struct("rows", "checksum") == F.col("original")).alias("unchanged")
    )


def _build_dimension(spark: SparkSession, data_dir: str, warehouse: Warehouse | None, name: str) -> DataFrame:
    with (warehouse or Warehouse.standard(spark, data_dir)).change() as new:
        if STAGING_TABLE not in new:
            load_staging(new, raw_lines(spark, data_dir))
        return load_dimensions(new, [name])[name]


def dim_customer_build(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Cardholder dimension (written): one row per card, customer_id 1..n by card number."""
    return _build_dimension(spark, data_dir, warehouse, "dim_customer")


def dim_merchant_build(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merchant dimension (written): one row per exact merchant text, merchant_id by name."""
    return _build_dimension(spark, data_dir, warehouse, "dim_merchant")


def dim_location_build(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Location dimension (written): one row per (city, state, zip), location_id by state, city, zip."""
    return _build_dimension(spark, data_dir, warehouse, "dim_location")


def dim_time_build(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Hour dimension (written): one row per transaction hour, time_id in time order."""
    return _build_dimension(spark, data_dir, warehouse, "dim_time")


def fact_transactions_build(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Transaction fact (written) resolved to the four surrogate ids, with its dimensions."""
    with (warehouse or Warehouse.standard(spark, data_dir)).change() as new:
        if STAGING_TABLE not in new:
            load_staging(new, raw_lines(spark, data_dir))
        load_dimensions(new, [name for name in DIMENSION_TABLES if name not in new])
        return load_fact(new)


def load_report(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Counts recorded by the load: lines dropped as repeated numbers, staging rows left out of the fact."""
    with (warehouse or Warehouse.standard(spark, data_dir)).change() as new:
        load_staging(new, raw_lines(spark, data_dir))
        load_dimensions(new)
        load_fact(new)
        return new.read(REPORT_TABLE).select("step", "metric", "value")


def _build_mart(spark: SparkSession, data_dir: str, warehouse: Warehouse | None, name: str) -> DataFrame:
    dimension = MART_DIMENSIONS[name]
    star = stored_star(spark, data_dir, [dimension] if dimension else [])
    with (warehouse or Warehouse.standard(spark, data_dir)).change() as new:
        return new.write(name, MART_BUILDERS[name](star))


def dm_merchant_fraud(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merchant mart (written): totals, fraud amounts, amount range, distinct cardholders and hours."""
    return _build_mart(spark, data_dir, warehouse, "dm_merchant_fraud")


def dm_location_fraud(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Location mart (written): totals, fraud amounts, distinct cardholders and merchants, population ratio."""
    return _build_mart(spark, data_dir, warehouse, "dm_location_fraud")


def dm_customer_risk(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Customer risk mart (written): spend, fraud, distinct merchants, places, hours, mean hour."""
    return _build_mart(spark, data_dir, warehouse, "dm_customer_risk")


def dm_time_fraud(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Hour mart (written) with calendar attributes: totals, fraud and distinct counts."""
    return _build_mart(spark, data_dir, warehouse, "dm_time_fraud")


def dm_fraud_summary(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Summary mart (written): one row labelled All over every fact row."""
    return _build_mart(spark, data_dir, warehouse, "dm_fraud_summary")
