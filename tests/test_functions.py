"""Column expressions on small hand-built rows, including malformed and edge values."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cardrisk.functions import (
    age_group,
    age_years,
    day_of_week_monday0,
    day_of_week_sunday0,
    haversine_km,
    parse_date,
    parse_event_time,
    weekend_flag,
    whole_age_years,
)
from cardrisk.operators.scores import calibration_bin, grid_index


def test_parse_event_time_accepts_only_the_exact_layout(spark):
    # Malformed times made up for the test, in the forms a raw file can carry.
    rows = [
        (" 2023-06-09 14:41:46  ", dt.datetime(2023, 6, 9, 14, 41, 46)),
        ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("2023-02-30 10:00:00", None),  # impossible date
        ("2024/01/15 07:21:54", None),
        ("23-10-2024 15:03", None),
        ("n/a", None),
        ("", None),
        (None, None),
        ("2023-1-05 10:00:00", None),
        ("2024-02-29 24:00:00", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    assert got == [r[1] for r in rows]


def test_second_sixty_is_the_start_of_the_next_minute(spark):
    rows = spark.createDataFrame([("2024-01-31 23:59:60",), ("2024-01-31 23:60:60",), ("2024-01-31 23:59:61",)], "s string")
    assert [r[0] for r in rows.select(parse_event_time("s").cast("string")).collect()] == ["2024-02-01 00:00:00", None, None]


def test_parse_date(spark):
    rows = [("1962-03-12", dt.date(1962, 3, 12)), ("0000-00-00", None), ("unknown", None), ("19620312", None), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    assert [r[0] for r in df.select(parse_date("s")).collect()] == [r[1] for r in rows]


def test_haversine_equal_points_antipodes_and_nulls(spark):
    df = spark.createDataFrame(
        [(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0), (None, 1.0, 2.0, 3.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(0.0, abs=1e-9)
    assert got[1] == pytest.approx(math.pi * 6371.0, rel=1e-12)
    assert got[2] is None


def test_age_bands_are_right_closed(spark):
    ages = [0.0, 18.0, 18.5, 25.0, 65.0, 200.0, 201.0, None, -1.0]
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    got = [r[0] for r in df.select(age_group("age")).collect()]
    assert got == ["<18", "<18", "18-25", "18-25", "56-65", "65+", None, None, None]


def test_age_years_and_whole_years(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 1, 1), dt.datetime(2018, 1, 1, 5)), (dt.date(2030, 1, 1), dt.datetime(2020, 1, 1)), (None, dt.datetime(2020, 1, 1))],
        "dob date, ts timestamp_ntz",
    )
    got = df.select(age_years("dob", "ts").alias("a"), whole_age_years("dob", "ts").alias("w")).collect()
    assert got[0]["a"] == pytest.approx(6575 / 365.25)
    assert got[0]["w"] == 18  # 6575 days / 365.25 = 18.001
    assert got[1]["a"] == 0.0 and got[1]["w"] < 0
    assert got[2]["a"] is None


def test_weekday_conventions(spark):
    days = [dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2), dt.datetime(2024, 6, 3)]  # Sat, Sun, Mon
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    got = df.select(
        day_of_week_monday0("ts").alias("m"), day_of_week_sunday0("ts").alias("s"),
        weekend_flag(day_of_week_monday0("ts")).alias("w"),
    ).collect()
    assert [(r.m, r.s, r.w) for r in got] == [(5, 6, 1), (6, 0, 1), (0, 1, 0)]


def test_grid_and_calibration_bins_at_edges(spark):
    scores = [0.0, 0.005, 0.1, 0.3, 0.30000000000000004, 0.9999, 1.0, -0.1, 1.5]
    df = spark.createDataFrame([(s,) for s in scores], "p double")
    got = df.select(grid_index(F.col("p"), 200).alias("g"), calibration_bin(F.col("p"), 10).alias("b")).collect()
    for s, r in zip(scores, got):
        expected_grid = max(-1, min(200, max(i for i in range(-1, 201) if i == -1 or i / 200 <= s)))
        assert r.g == expected_grid, (s, r.g)
        expected_bin = 0 if s <= 0.1 else min(9, next(k for k in range(10) if s <= (k + 1) / 10) if s <= 1 else 9)
        assert r.b == expected_bin, (s, r.b)


def test_hour_key_and_full_name(spark):
    from cardrisk.functions import full_name, hour_key

    df = spark.createDataFrame([(dt.datetime(2024, 6, 30, 15, 59), "Ann", "Lee"), (None, "Bo", None)], "ts timestamp_ntz, f string, l string")
    got = df.select(hour_key("ts").alias("k"), full_name("f", "l").alias("n")).collect()
    assert (got[0].k, got[0].n) == (2024063015, "Ann Lee")
    assert (got[1].k, got[1].n) == (None, None)


def test_raw_csv_round_trip(spark, sf0001, tmp_path):
    from cardrisk.sources.raw import RAW_LINE_COLUMNS, read_raw_csv

    # The real lines written out as CSV, with their padded and malformed values, then read back.
    original = spark.read.parquet(f"{sf0001}/tx_train_file.parquet")
    folder = str(tmp_path / "csv")
    original.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(folder)
    back = read_raw_csv(spark, folder)
    assert back.columns == RAW_LINE_COLUMNS
    assert back.exceptAll(original.select(*RAW_LINE_COLUMNS)).count() == 0
    assert original.select(*RAW_LINE_COLUMNS).exceptAll(back).count() == 0
