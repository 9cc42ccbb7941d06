"""Fraud alerts over a stream of transactions, scored with a stored model.

A transaction's features depend on what its card did before, and lines may arrive late. Each
micro-batch therefore scores again what the new lines can change: the transactions of their
cards from the day of the earliest new one on. These take their counts from their own day and
the time since the card's previous transaction from the last one before it. The alert table is
thus the same after any cut of the stream into batches.

A batch writes its transactions, the alerts and its number as one version of the tables, so one
that is repeated after a stop finds its number there and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators.dedupe import keep_first
from cardrisk.plans.models import fraud_probability, load_pipeline, scoring_features, stored_models
from cardrisk.plans.staging import STAGING_COLUMNS, parse_lines, staging_order
from cardrisk.sources.raw import TEST_FILE, TRAIN_FILE, file_lines
from cardrisk.sources.tables import read_table, results_dir
from cardrisk.sources.versions import Change, VersionedTables
from cardrisk.streaming.ingest import file_stream

ALERT_SCHEMA = "trans_num string, trans_time timestamp_ntz, cc_num bigint, merchant string, amt double, fraud_prob double"


class AlertStream:
    """Keeps a table of alerts below ``root`` up to date with a stream of raw lines.

    ``known`` holds the transaction numbers of the stored history, whose lines are left out.
    ``model_root`` is the folder of the stored models and statistics.
    """

    def __init__(self, spark: SparkSession, root: str, known: DataFrame, model_root: str, variant: str, model: str, threshold: float):
        self.spark, self.root, self.known, self.threshold = spark, root, known.select("trans_num"), threshold
        self.tables = VersionedTables(spark, f"{root}/tables")
        self.pipeline = load_pipeline(model_root, variant, model)
        self.merchant_stats = spark.read.parquet(f"{model_root}/merchant_stats")

    def run(self, folder: str, name: str, max_files_per_trigger: int | None = None) -> None:
        """Process what has arrived since the last run, then stop."""
        query = (
            file_stream(self.spark, folder, name, max_files_per_trigger).writeStream.foreachBatch(self.handle_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()

    def handle_batch(self, lines: DataFrame, batch_id: int) -> None:
        with self.tables.change() as new:
            if "progress" in new and new.read("progress").first().batch_id >= batch_id:
                return
            changed, replaced = self._add_transactions(new, lines)
            again = new.write("rescored", self._score(self._affected(new.read("transactions"), changed, replaced)))
            alerts = again.where(F.col("fraud_prob") >= self.threshold)
            if "alerts" in new:
                alerts = new.read("alerts").join(again.select("trans_num"), "trans_num", "left_anti").unionByName(alerts)
            new.write("alerts", alerts)
            new.write("progress", self.spark.createDataFrame([(batch_id,)], "batch_id long"))

    def _add_transactions(self, new: Change, lines: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Store the batch's transactions; of one number the earliest arrival counts, in whichever batch it is.

        Returns the new or changed ones, and the earlier form of the changed.
        """
        columns = [*STAGING_COLUMNS, "ingested_at"]
        arrived = keep_first(parse_lines(file_lines(lines, "test")), ["trans_num"], staging_order()).select(*columns)
        # The batch is the small side: the history is only filtered by its numbers.
        known = self.known.join(arrived.select("trans_num"), "trans_num", "left_semi")
        arrived = arrived.join(known, "trans_num", "left_anti")
        if "transactions" not in new:
            return new.append("transactions", arrived.select(*columns)), None
        stored = new.read("transactions")
        rivals = stored.join(arrived.select("trans_num"), "trans_num", "left_semi").withColumn("is_new", F.lit(False))
        both = rivals.unionByName(arrived.withColumn("is_new", F.lit(True))).withColumn("file_rank", F.lit(0))
        winners = keep_first(both, ["trans_num"], [*staging_order(), F.col("is_new")]).where("is_new")
        changed = new.write("changed", winners.select(*columns))
        replaced = new.write("replaced", stored.join(changed.select("trans_num"), "trans_num", "left_semi"))
        if replaced.isEmpty():
            new.append("transactions", changed)
        else:
            new.write("transactions", stored.join(changed.select("trans_num"), "trans_num", "left_anti").unionByName(changed))
        return changed, replaced

    @staticmethod
    def _affected(transactions: DataFrame, changed: DataFrame, replaced: DataFrame | None) -> DataFrame:
        """Transactions to score again (``again``), and the one before them of each card."""
        touched = changed if replaced is None else changed.unionByName(replaced)
        cards = touched.where("cc_num is not null").groupBy("cc_num").agg(F.min(F.date_trunc("day", "trans_time")).alias("since"))
        later = F.col("trans_time").isNull() | F.coalesce(F.col("trans_time") >= F.col("since"), F.lit(False))
        of_cards = transactions.join(cards, "cc_num").withColumn("again", later).drop("since")
        previous = keep_first(of_cards.where("not again"), ["cc_num"], [F.desc("trans_time"), F.desc("trans_num")])
        without_card = changed.where("cc_num is null").withColumn("again", F.lit(True))
        return of_cards.where("again").unionByName(previous).unionByName(without_card)

    def _score(self, rows: DataFrame) -> DataFrame:
        scored = fraud_probability(self.pipeline.transform(scoring_features(rows, self.merchant_stats)))
        return scored.where("again").select("trans_num", "trans_time", "cc_num", "merchant", "amt", F.col("pred_prob").alias("fraud_prob"))

    def alerts(self) -> DataFrame:
        tables = self.tables.current()
        return tables.read("alerts") if "alerts" in tables else self.spark.createDataFrame([], ALERT_SCHEMA)


def fraud_alert_stream(
    spark: SparkSession, data_dir: str, model: str = "ANN_MLP", variant: str = "imbalanced", threshold: float = 0.2,
    root: str | None = None, model_root: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Alerts among the test file's transactions, read as a stream; a later call goes on from there."""
    model_root = model_root or stored_models(spark, data_dir, variant, [model])
    root = root or f"{results_dir(spark, 'alerts', data_dir, [TRAIN_FILE, TEST_FILE])}-{variant}-{model}-{threshold}"
    stream = AlertStream(spark, root, read_table(spark, data_dir, TRAIN_FILE), model_root, variant, model, threshold)
    stream.run(data_dir, TEST_FILE, max_files_per_trigger)
    return stream.alerts()
