"""Streaming ingest of raw transaction files into staging, with an hourly fraud mart.

Each raw source is read as a file stream with a checkpoint of its own: the training
file to its end, then the test file.  Lines are parsed like staging and aggregated
per ``trans_num`` in Spark's state store: the state keeps the winning line (earliest
arrival, then a fixed order over the other columns) and the batch times at which the
number was first and last seen.  The query runs in update mode; each micro-batch
(``foreachBatch``) writes only the numbers seen for the first time in that batch:

1. new rows go to their own folder ``source=<name>/batch=<id>`` written in overwrite
   mode; numbers that an earlier source has already delivered are left out;
2. their counts are added to the hours of the mart, month by month: a batch reads and
   rewrites only the months it has transactions for.

A batch replayed after a stop recomputes from the state of the previous committed
batch of the same source and rewrites exactly its own folders, so a restart neither
loses nor repeats a row.  No watermark drops late lines: a line counts in its event
hour however late it arrives.  On a cluster the RocksDB state store provider keeps
the per-number state on local disk with checkpoints in shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import hour_start
from cardrisk.plans.staging import STAGING_COLUMNS, TIE_BREAK_COLUMNS, parse_lines
from cardrisk.plans.views import rate_pct, sql_rate
from cardrisk.sources.raw import TEST_FILE, TRAIN_FILE, file_lines, read_raw_file
from cardrisk.sources.tables import results_dir, table_path
from cardrisk.sources.versions import VersionedTables

SOURCES = [(TRAIN_FILE, "train"), (TEST_FILE, "test")]


def staging_order_columns() -> list[str]:
    """Columns deciding which line of a number wins, in order (as in batch staging)."""
    return ["file_rank", "ingested_at", "trans_time", "dob", *TIE_BREAK_COLUMNS]


HOURS_SCHEMA = "hour_start timestamp_ntz, n long, fraud long, amount double"
MART_COLUMNS = ["hour_start", "total_transactions", "fraud_count", "total_amount", "fraud_rate_pct"]


def file_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw file, or a folder of files under its name, as a stream; every file is an arrival."""
    path = table_path(folder, name)
    sample = read_raw_file(spark, folder, name)
    reader = spark.readStream.schema(sample.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(sample, path):
        return reader.option("basePath", folder).parquet(f"{path}/*.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


@dataclass
class StreamingStaging:
    """Where the stream writes: staging rows, the hourly mart, checkpoints."""

    spark: SparkSession
    root: str

    @property
    def sink(self) -> str:
        return f"{self.root}/staging"

    @property
    def mart(self) -> VersionedTables:
        return VersionedTables(self.spark, f"{self.root}/hourly_mart")

    def checkpoint(self, source: str) -> str:
        return f"{self.root}/checkpoints/{source}"

    def _read_or_none(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def handle_batch(self, updates: DataFrame, batch_id: int, source: str, earlier: Sequence[str] = ()) -> None:
        """Write the numbers first seen in this batch and add them to the hourly mart."""
        new = updates.filter(F.col("first_seen") == F.col("last_seen")).select("w.*")
        for name in earlier:
            known = self._read_or_none(f"{self.sink}/source={name}")
            if known is not None:
                new = new.join(known.select("trans_num"), "trans_num", "left_anti").select(*new.columns)
        folder = f"source={source}/batch={batch_id}"
        new.write.mode("overwrite").parquet(f"{self.sink}/{folder}")
        added = self.spark.read.parquet(f"{self.sink}/{folder}")
        self.update_mart(added, source, batch_id)

    def update_mart(self, added: DataFrame, source: str, batch_id: int) -> None:
        """Add the counts of a batch to its hours; months without new transactions are not touched.

        The hours and the batch's number become visible together, so a repeated batch adds nothing.
        """
        with self.mart.change() as new:
            progress = f"progress_{source}"
            if progress in new and new.read(progress).first().batch_id >= batch_id:
                return
            hours = added.filter(F.col("trans_time").isNotNull()).groupBy(hour_start("trans_time").alias("hour_start")).agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(F.col("is_fraud") == 1).alias("fraud"),
                F.sum("amt").alias("amount"),
            )
            batch = new.write("batch", hours)
            month = F.date_format("hour_start", "'m'yyyyMM")
            known = new.read_parts("hours", [r.month for r in batch.select(month.alias("month")).distinct().collect()])
            both = batch if known is None else known.unionByName(batch)
            sums = both.groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in ("n", "fraud", "amount")])
            if not batch.isEmpty():
                new.write_parts("hours", sums.withColumn("month", month), "month")
            new.write(progress, self.spark.createDataFrame([(batch_id,)], "batch_id long"))

    def run_source(self, folder: str, name: str, rank: int, split: str, max_files_per_trigger: int | None = None,
                   earlier: Sequence[str] = ()) -> None:
        """Process every file of one source that its checkpoint has not committed yet.

        Numbers that the ``earlier`` sources, already read to their end, have delivered stay theirs.
        """
        stream = file_stream(self.spark, folder, name, max_files_per_trigger)
        typed = parse_lines(file_lines(stream, split, rank)).withColumn("_seen", F.current_timestamp())
        # The staging order as a struct: smaller wins; nulls sort after values.
        winner_key = F.struct(*[
            e for o in staging_order_columns() for e in ((F.col(o).isNull(), F.col(o)) if o != "file_rank" else (F.col(o),))
        ])
        state = typed.groupBy("trans_num").agg(
            F.min_by(F.struct(*[F.col(c) for c in STAGING_COLUMNS]), winner_key).alias("w"),
            F.min("_seen").alias("first_seen"),
            F.max("_seen").alias("last_seen"),
        )
        query = (
            state.writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: self.handle_batch(df, bid, name, earlier))
            .option("checkpointLocation", self.checkpoint(name))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def run(self, folder: str, sources=SOURCES, max_files_per_trigger: int | None = None) -> None:
        """All sources in order: the training file first, then the test file."""
        for rank, (name, split) in enumerate(sources):
            self.run_source(folder, name, rank, split, max_files_per_trigger, [done for done, _ in sources[:rank]])

    def staging(self) -> DataFrame:
        return self.spark.read.parquet(self.sink).select(*STAGING_COLUMNS)

    def hourly(self) -> DataFrame:
        """The mart as of the last whole batch; without transactions it has no rows."""
        hours = self.mart.current().read_parts("hours")
        return hourly_mart(self.spark.createDataFrame([], HOURS_SCHEMA) if hours is None else hours).select(*MART_COLUMNS)


def _is_folder(sample: DataFrame, path: str) -> bool:
    """Whether ``path`` names a folder of files (its files are not the path itself)."""
    name = path.rstrip("/").split("/")[-1]
    return any(not f.rstrip("/").endswith("/" + name) for f in sample.inputFiles())


def hourly_mart(hours: DataFrame) -> DataFrame:
    """Mart columns of the summed counts per hour."""
    return hours.select(
        "hour_start", F.col("n").alias("total_transactions"), F.col("fraud").alias("fraud_count"),
        F.round("amount", 2).alias("total_amount"), rate_pct(F.col("fraud"), F.col("n"), 2).alias("fraud_rate_pct"),
    )


def stream_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder of the stream over the raw files as they are now.

    A stopped stream goes on there. Spark remembers files by path alone, so files replaced or
    added since, known by size and modification time, get a new folder and are read from the
    start. To go on with added files only, name a ``root`` of your own.
    """
    return results_dir(spark, "ingest", data_dir, [name for name, _ in SOURCES])


def stream_ingest_dedupe(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream both raw files into staging (first arriving line per number) and return the sink."""
    job = StreamingStaging(spark, root or stream_dir(spark, data_dir))
    job.run(data_dir)
    return job.staging()


def hourly_mart_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream both raw files and return the hourly fraud mart kept up to date per batch."""
    job = StreamingStaging(spark, root or stream_dir(spark, data_dir))
    job.run(data_dir)
    return job.hourly()


HOURLY_MART_SQL = f"""
SELECT date_trunc('hour', trans_time) AS hour_start, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count, round(sum(amt), 2) AS total_amount,
       {sql_rate("count(*) FILTER (WHERE is_fraud = 1)", "count(*)", 2)} AS fraud_rate_pct
FROM staging WHERE trans_time IS NOT NULL GROUP BY 1
"""

STREAM_STAGING_SQL = "SELECT * FROM staging"
