"""Staging: both raw files as one typed table with one row per transaction number.

Rules:

* the training file's line wins over the test file's for the same
  ``trans_num``; inside a file the earliest ``ingested_at`` wins (lines still
  tied are identical);
* ``trans_time`` is the event time parsed after trimming blanks, null when the
  text is malformed (the row is kept); ``dob`` is parsed as a date or null;
* every other column keeps the winning line's value unchanged;
* ``data_split`` names the file, ``created_date`` is the load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import parse_date, parse_event_time
from cardrisk.operators.dedupe import keep_first
from cardrisk.sources.raw import RAW_SOURCE_COLUMNS, raw_lines

# Staging columns in table order (without the load time).
STAGING_COLUMNS = [
    "trans_num", "trans_time", "cc_num", "merchant", "category", "amt", "first", "last",
    "gender", "street", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob",
    "unix_time", "merch_lat", "merch_long", "is_fraud", "data_split",
]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed staging columns of raw lines; keeps ``ingested_at`` and ``file_rank`` for dedupe."""
    typed = []
    for c in RAW_SOURCE_COLUMNS:
        if c == "trans_date_trans_time":
            typed.append(parse_event_time(c).alias("trans_time"))
        elif c == "dob":
            typed.append(parse_date(c).alias("dob"))
        else:
            typed.append(F.col(c))
    extra = [F.col(c) for c in ("data_split", "file_rank", "ingested_at") if c in lines.columns]
    return lines.select(*typed, *extra, F.col("trans_date_trans_time").alias("raw_time"))


# Columns that break remaining ties between lines with the same number, file and
# arrival time, so the kept line is the same on every run even for dirty input.
TIE_BREAK_COLUMNS = [c for c in RAW_SOURCE_COLUMNS if c not in ("trans_num", "trans_date_trans_time", "dob")]


def staging_order() -> list:
    """Training file first, then earliest arrival, then a fixed order over the other columns."""
    return [
        F.col("file_rank").asc(),
        F.col("ingested_at").asc_nulls_last(),
        F.col("trans_time").asc_nulls_last(),
        F.col("dob").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS],
    ]


def dedupe_staging(parsed: DataFrame, keep_raw_time: bool = False) -> DataFrame:
    """One row per ``trans_num``: training file first, then earliest arrival.

    With ``keep_raw_time`` the winning line's unparsed time text stays as ``raw_time``.
    """
    columns = STAGING_COLUMNS + (["raw_time"] if keep_raw_time else [])
    return keep_first(parsed, ["trans_num"], staging_order()).select(*columns)


def staging_frame(spark: SparkSession, data_dir: str, keep_raw_time: bool = False) -> DataFrame:
    """The deduplicated staging rows (lazy, without ``created_date``)."""
    return dedupe_staging(parse_lines(raw_lines(spark, data_dir)), keep_raw_time)


def with_load_time(staging: DataFrame) -> DataFrame:
    """Add ``created_date``: one load timestamp for every row of the run."""
    return staging.withColumn("created_date", F.current_timestamp())


# DuckDB statement of the same staging rules, used as a test oracle: a CTE
# prefix that defines `staging` over the views tx_train_file and tx_test_file.
STAGING_SQL_CTE = r"""
WITH raw_lines AS (
    SELECT *, 'train' AS data_split, 0 AS file_rank FROM tx_train_file
    UNION ALL
    SELECT *, 'test' AS data_split, 1 AS file_rank FROM tx_test_file
),
parsed AS (
    SELECT
        trans_num,
        CASE WHEN regexp_full_match(trim(trans_date_trans_time),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(trim(trans_date_trans_time), '%Y-%m-%d %H:%M:%S') END AS trans_time,
        cc_num, merchant, category, amt, "first", "last", gender, street, city, state, zip,
        lat, long, city_pop, job,
        CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS dob,
        unix_time, merch_lat, merch_long, is_fraud, data_split, file_rank, ingested_at
    FROM raw_lines
),
staging AS (
    SELECT * EXCLUDE (file_rank, ingested_at, rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trans_num
            ORDER BY file_rank, ingested_at NULLS LAST, trans_time NULLS LAST, dob NULLS LAST,
                     cc_num NULLS LAST, merchant COLLATE "binary" NULLS LAST, category COLLATE "binary" NULLS LAST,
                     amt NULLS LAST, "first" COLLATE "binary" NULLS LAST, "last" COLLATE "binary" NULLS LAST,
                     gender COLLATE "binary" NULLS LAST, street COLLATE "binary" NULLS LAST,
                     city COLLATE "binary" NULLS LAST, state COLLATE "binary" NULLS LAST,
                     zip COLLATE "binary" NULLS LAST, lat NULLS LAST, long NULLS LAST, city_pop NULLS LAST,
                     job COLLATE "binary" NULLS LAST, unix_time NULLS LAST, merch_lat NULLS LAST,
                     merch_long NULLS LAST, is_fraud NULLS LAST) AS rn
        FROM parsed
    ) WHERE rn = 1
)
"""
