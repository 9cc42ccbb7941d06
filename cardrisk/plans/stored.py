"""The written warehouse that views, marts, dashboards and checks read.

The first job over a data folder stages its raw files and writes the tables it needs; later jobs
read these tables, and only the columns they use. When the raw files change, a new warehouse is
begun beside the old one.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import hour_start
from cardrisk.operators.dedupe import keep_first_of_repeats
from cardrisk.plans.staging import STAGING_COLUMNS, parse_lines, staging_order, with_load_time
from cardrisk.plans.star import StarSchema, build_dim_customer, build_dim_location, build_dim_merchant, build_dim_time
from cardrisk.session import work_dir
from cardrisk.sources.raw import TEST_FILE, TRAIN_FILE, raw_lines
from cardrisk.sources.tables import results_dir
from cardrisk.sources.versions import Change, Version, VersionedTables

log = logging.getLogger(__name__)

STAGING_TABLE = "fraud_data"
FACT_TABLE = "fact_transactions"
REPORT_TABLE = "load_report"
DIMENSION_BUILDERS = {
    "dim_customer": build_dim_customer,
    "dim_merchant": build_dim_merchant,
    "dim_location": build_dim_location,
    "dim_time": build_dim_time,
}
DIMENSION_TABLES = list(DIMENSION_BUILDERS)

#: Columns of each dimension that identify a row, with the staging columns they come from.
NATURAL_KEYS = {
    "dim_customer": {"cc_num": "cc_num"},
    "dim_merchant": {"merchant_name": "merchant"},
    "dim_location": {"city": "city", "state": "state", "zip": "zip"},
    "dim_time": {"trans_date_trans_time": "trans_time"},
}


class Warehouse(VersionedTables):
    """The versioned tables of one warehouse: staging, dimensions, fact, marts and load report."""

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """A new warehouse under the session's shared checkpoint folder."""
        return cls(spark, work_dir(spark, "warehouse"))

    @classmethod
    def standard(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """The warehouse over the raw files in ``data_dir`` as they are now."""
        return cls(spark, results_dir(spark, "warehouse", data_dir, [TRAIN_FILE, TEST_FILE]))


def star_of(tables: Version) -> StarSchema:
    """The star of one version; tables it lacks are None."""
    return StarSchema(*[tables.read(t) if t in tables else None for t in (STAGING_TABLE, *DIMENSION_TABLES, FACT_TABLE)])


def join_dimension(staging: DataFrame, dimension: DataFrame, name: str, how: str) -> DataFrame:
    """Staging rows with (``left_semi``) or without (``left_anti``) their row in ``dimension``."""
    keys = NATURAL_KEYS[name]
    there = dimension.select(*[F.col(c).alias(f"_key_{c}") for c in keys])
    own = {c: hour_start(s) if name == "dim_time" else F.col(s) for c, s in keys.items()}
    return staging.join(there, reduce(and_, [F.col(f"_key_{c}") == value for c, value in own.items()]), how)


def record(new: Change, step: str, metrics: dict[str, int]) -> None:
    """Keep a small load report for ``step`` (and log it)."""
    log.info("load step %s: %s", step, metrics)
    report = new.spark.createDataFrame([(step, k, int(v)) for k, v in metrics.items()], "step string, metric string, value bigint")
    if REPORT_TABLE in new:
        report = new.read(REPORT_TABLE).where(F.col("step") != step).unionByName(report)
    new.write(REPORT_TABLE, report.coalesce(1))


def load_staging(new: Change, lines: DataFrame) -> DataFrame:
    """Write the staging table from raw lines; record repeated lines dropped."""
    rows = keep_first_of_repeats(parse_lines(lines), "trans_num", staging_order()).select(*STAGING_COLUMNS)
    staging = new.write(STAGING_TABLE, with_load_time(rows))
    total, rows = lines.count(), staging.count()
    record(new, "staging", {"lines": total, "rows": rows, "dropped_repeated_trans_num": total - rows})
    return staging


def load_dimensions(new: Change, names: Iterable[str] = DIMENSION_TABLES) -> dict[str, DataFrame]:
    staging = new.read(STAGING_TABLE)
    return new.write_all({name: DIMENSION_BUILDERS[name](staging) for name in names})


def stored_star(spark: SparkSession, data_dir: str, dimensions: Iterable[str] = ()) -> StarSchema:
    """Staging and the given dimensions as written tables; those not there yet are loaded first."""
    warehouse = Warehouse.standard(spark, data_dir)
    tables = warehouse.current()
    if not all(name in tables for name in (STAGING_TABLE, *dimensions)):
        with warehouse.change() as new:
            if STAGING_TABLE not in new:
                load_staging(new, raw_lines(spark, data_dir))
            load_dimensions(new, [name for name in dimensions if name not in new])
        tables = warehouse.current()
    return star_of(tables)


def stored_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written staging table over the raw files in ``data_dir``."""
    return stored_star(spark, data_dir).staging.select(*STAGING_COLUMNS)
