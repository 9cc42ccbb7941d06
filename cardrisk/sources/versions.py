"""Parquet tables that change together, version by version.

Data files are never changed or removed: a write adds a new folder of files, and a version
lists the folders of every table. Readers take the newest version, so they see all tables of a
load at once or none, and what they have read stays readable when newer versions arrive. A load
that stops midway has added files that no version lists. Going back to an earlier version adds
one that lists the same folders. Old files may be removed by the owner of the storage once
nobody reads their versions any more.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_SCHEMA = "tables map<string, array<string>>, version int"


class ConcurrentChangeError(RuntimeError):
    """A table was changed by another load while this one added rows to it."""


class Version:
    """The tables of one version."""

    def __init__(self, spark: SparkSession, root: str, number: int, tables: dict[str, list[str]]):
        self.spark, self.root, self.number, self.tables = spark, root, number, dict(tables)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"version {self.number} of {self.root} has no table {name!r}")
        return self.spark.read.parquet(*self.tables[name])

    def read_parts(self, name: str, values: Iterable[str] | None = None) -> DataFrame | None:
        """The parts of a table written by ``write_parts``: all, or those of ``values``; None if there are none."""
        parts = sorted(t for t in self.tables if t.startswith(f"{name}/")) if values is None else [f"{name}/{v}" for v in values]
        folders = [folder for part in parts for folder in self.tables.get(part, [])]
        return self.spark.read.parquet(*folders) if folders else None


class Change(Version):
    """The next version while it is being written; it reads its own writes."""

    def __init__(self, base: Version):
        super().__init__(base.spark, base.root, base.number, base.tables)
        self.base = base
        self.appended: set[str] = set()

    def _store(self, name: str, df: DataFrame) -> str:
        folder = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return folder

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` with ``df``."""
        self.tables[name] = [self._store(name, df)]
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to table ``name`` and return them; its files stay as they are."""
        folder = self._store(name, df)
        self.tables[name] = [*self.tables.get(name, []), folder]
        self.appended.add(name)
        return self.spark.read.parquet(folder)

    def write_parts(self, name: str, df: DataFrame, column: str) -> None:
        """Replace the parts of table ``name`` for the values of ``column`` in ``df``; other parts stay.

        The values, few and plain like months, name the parts and are not stored in them.
        """
        folder = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        df.repartition(column).write.partitionBy(column).parquet(folder)
        for row in self.spark.read.parquet(folder).select(F.col(column).cast("string").alias("value")).distinct().collect():
            self.tables[f"{name}/{row.value}"] = [f"{folder}/{column}={row.value}"]

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables as concurrent Spark jobs (they share the cluster's slots)."""
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {name: pool.submit(self.write, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}


class VersionedTables:
    """All versions of the tables below ``root``, which every executor must reach.

    Loads of one process may overlap; of several processes, only one at a time may load.
    """

    _committing = threading.Lock()

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current(self, number: int | None = None) -> Version:
        """The newest version, or the one asked for; version 0 has no tables."""
        versions = self._versions() if number != 0 else None
        if versions is not None and number is not None:
            versions = versions.where(F.col("version") == number)
        found = versions.orderBy(F.desc("version")).limit(1).collect() if versions is not None else []
        if number and not found:
            raise KeyError(f"{self.root} has no version {number}")
        return Version(self.spark, self.root, *((found[0].version, found[0].tables) if found else (0, {})))

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Write tables inside a ``with`` block; readers see them when it ends without an error."""
        change = Change(self.current())
        yield change
        self._commit(change)

    def restore(self, number: int) -> Version:
        """Make an earlier version current again, as a new version with the same files."""
        earlier = self.current(number)
        with self._committing:
            if self.current().tables != earlier.tables:
                self._add_version(earlier.tables)
            return self.current()

    def _commit(self, change: Change) -> None:
        base = change.base.tables
        changed = {name: folders for name, folders in change.tables.items() if folders != base.get(name)}
        with self._committing:
            latest = self.current().tables
            for name in change.appended:
                if latest.get(name) != base.get(name):
                    raise ConcurrentChangeError(f"{name} was changed by another load; run this one again")
            if changed:
                self._add_version({**latest, **changed})

    def _add_version(self, tables: dict[str, list[str]]) -> None:
        row = self.spark.createDataFrame([(tables,)], "tables map<string, array<string>>").coalesce(1)
        number = self.current().number
        while True:
            number += 1
            try:
                # A version is one file, which the writer moves into place when it is whole.
                row.write.mode("errorifexists").parquet(f"{self.root}/versions/version={number}")
                return
            except AnalysisException as error:
                # Taken by a load that stopped while it wrote its version.
                if error.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
