"""Raw transaction files: the training history and the later test period.

Both files carry the same 22 source columns plus ``ingested_at`` (arrival
time at the source).  Text arrives untouched, so nothing is trimmed here;
parsing happens at the staging boundary (``cardrisk.plans.staging``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.sources.tables import read_table

TRAIN_FILE = "tx_train_file"
TEST_FILE = "tx_test_file"

# The 22 columns every raw transaction file must carry, in file order.
RAW_SOURCE_COLUMNS = [
    "trans_num", "trans_date_trans_time", "cc_num", "merchant", "category", "amt",
    "first", "last", "gender", "street", "city", "state", "zip", "lat", "long",
    "city_pop", "job", "dob", "unix_time", "merch_lat", "merch_long", "is_fraud",
]

# All 23 columns of a raw line, arrival time last.
RAW_LINE_COLUMNS = RAW_SOURCE_COLUMNS + ["ingested_at"]

# Declared types of a raw line: text stays text (times and dates are parsed at staging).
RAW_SCHEMA = T.StructType([
    T.StructField("trans_num", T.StringType()),
    T.StructField("trans_date_trans_time", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# Columns the scoring pipeline needs from an input batch, in its order.
SCORING_REQUIRED_COLUMNS = [
    "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "gender",
    "city", "state", "zip", "lat", "long", "city_pop", "job", "dob", "unix_time",
    "merch_lat", "merch_long", "is_fraud",
]


class MissingColumnsError(ValueError):
    """An input lacks columns a job requires."""

    def __init__(self, what: str, missing: list[str]):
        self.missing = missing
        super().__init__(f"{what} lacks required column(s): {', '.join(missing)}")


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]


def check_required_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    """Fail with a message naming every missing column; return ``df`` otherwise."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(what, missing)
    return df


def read_raw_file(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw file, checked for the 22 source columns."""
    df = read_table(spark, data_dir, name)
    return check_required_columns(df, RAW_SOURCE_COLUMNS, name)


def file_lines(file: DataFrame, split: str, rank: int = 0) -> DataFrame:
    """Lines of one raw file with ``data_split`` and ``file_rank``.

    The rank decides which file wins when a transaction number appears in several.
    """
    return file.select(*RAW_LINE_COLUMNS, F.lit(split).alias("data_split"), F.lit(rank).alias("file_rank"))


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both raw files; the training file's win over the test file's."""
    train = file_lines(read_raw_file(spark, data_dir, TRAIN_FILE), "train")
    return train.unionByName(file_lines(read_raw_file(spark, data_dir, TEST_FILE), "test", 1))


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from CSV files with a header, typed by ``RAW_SCHEMA`` (no inference).

    Text is read as it is (no trimming); a value that does not fit its declared
    number type becomes null instead of failing the load.  An unnamed leading
    index column, if present, is ignored.
    """
    header = spark.read.option("header", True).csv(path).columns
    extra = [c for c in header if c not in RAW_SCHEMA.fieldNames()]
    # The arrival time is read as text and cast, which accepts both ISO forms
    # ('2024-01-02 03:04:05.123456' and '2024-01-02T03:04:05.123456').
    fields = [
        T.StructField(c, T.StringType()) if c == "ingested_at" or c not in RAW_SCHEMA.fieldNames() else RAW_SCHEMA[c]
        for c in header
    ]
    df = (
        spark.read.schema(T.StructType(fields))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    df = df.drop(*extra)
    if "ingested_at" in df.columns:
        df = df.withColumn("ingested_at", F.col("ingested_at").try_cast("timestamp_ntz"))
    check_required_columns(df, RAW_SOURCE_COLUMNS, path)
    return df.select(*[c for c in RAW_LINE_COLUMNS if c in df.columns])


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Convert a raw CSV drop to the Parquet layout the jobs read (``<name>.parquet``)."""
    read_raw_csv(spark, csv_path).write.mode("overwrite").parquet(parquet_path)
    return spark.read.parquet(parquet_path)
