"""Parquet tables laid out as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.session import standard_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def files_state(spark: SparkSession, paths: Iterable[str]) -> str:
    """A short text that changes when files below ``paths`` are added, removed or replaced.

    Files are known by path, size and modification time; none is opened.
    """
    files = spark.read.format("binaryFile").load(list(paths)).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("file").cast("decimal(38,0)")).alias("total")).first()
    return f"{row.n}-{int(row.total or 0) % 2**64:016x}"


def results_dir(spark: SparkSession, purpose: str, data_dir: str, names: Iterable[str]) -> str:
    """The folder for what jobs derive from the named tables as they are now, the same on every run."""
    state = files_state(spark, [table_path(data_dir, name) for name in names])
    return f"{standard_dir(spark, purpose, data_dir)}-{state}"
