"""Model features per raw line: chronological split, calendar/age/distance features,
card behaviour (running counts, time since the previous line), merchant
statistics fitted on the training split only, and the model-ready export.

Per-card operations never put a busy card in one task: running counts and the
previous line (``card_history``) cut the history of the busiest cards into days,
the previous transaction of a card (``previous_in_group``) into hours, so a fleet
card holding a tenth of all rows is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.functions import (
    age_group,
    age_years,
    amount_log,
    day_of_week_monday0,
    haversine_km,
    hour_start,
    minutes_between,
    weekend_flag,
)
from cardrisk.operators.order import join_null_safe, previous_in_group, running_totals
from cardrisk.plans.staging import TIE_BREAK_COLUMNS, parse_lines
from cardrisk.plans.stored import stored_staging
from cardrisk.session import materialize, work_dir
from cardrisk.sources.raw import raw_lines

TRAIN_SHARE = 0.8
#: Cards with more lines are handled day by day; at most so many of them, so that none of the others
#: has more than one line in MOST_BUSY_CARDS.
BUSY_CARD_LINES = 10_000
MOST_BUSY_CARDS = 200

# The 20 model features, in the order the stored pipelines expect them.
FEATURES = [
    "amt", "amt_log", "trans_count_hourly", "amt_x_distance", "hour", "merchant_avg_amount",
    "merchant_fraud_rate", "is_weekend", "merchant_trans_count", "age", "trans_count_daily",
    "dayofweek", "time_since_last_transaction_min", "month", "city_pop", "lat", "long",
    "distance_km", "merch_long", "merch_lat",
]

# Line order: event time (nulls last), number, arrival, then the remaining columns.
LINE_ORDER = ["trans_time", "trans_num", "ingested_at", "dob", *TIE_BREAK_COLUMNS]


def line_sort() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in LINE_ORDER]


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line of both files (repeats kept) with typed columns."""
    return parse_lines(raw_lines(spark, data_dir)).drop("raw_time")


def _order_piece() -> Column:
    """Coarse place of a line in time order: its hour as text; lines without a time follow, cut by the start of their number."""
    return F.coalesce(hour_start("trans_time").cast("string"), F.concat(F.lit("~"), F.substring("trans_num", 1, 3)), F.lit("\x7f"))


def with_positions(lines: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``position`` (1-based place in time order within its file) and ``split``.

    The first floor(train_share * n) lines of the training file are 'train',
    the rest 'valid'; every test-file line is 'test'.  Positions of both files
    come from one pass, numbered inside each file in hour buckets.
    """
    numbered = running_totals(
        lines.withColumn("_one", F.lit(1)), ["file_rank"], _order_piece(), line_sort(), ["_one"], prefix="_pos"
    ).withColumn("position", F.col("_pos_one").cast("long")).drop("_one", "_pos_one")
    n_train = lines.filter(F.col("file_rank") == 0).agg(F.count(F.lit(1))).scalar()
    cut = F.floor(F.lit(train_share) * n_train)
    split = (
        F.when(F.col("file_rank") == 1, F.lit("test"))
        .when(F.col("position") <= cut, F.lit("train"))
        .otherwise(F.lit("valid"))
    )
    return numbered.withColumn("split", split)


def with_splits(lines: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``split`` as ``with_positions`` does, without numbering all lines.

    Line counts per hour tell the hour in which 'train' ends; only this hour's lines are put in order.
    """
    pieces = lines.filter(F.col("file_rank") == 0).groupBy(_order_piece().alias("piece")).agg(F.count(F.lit(1)).alias("n"))
    # One row per hour: this window is bounded by the number of hours.
    upto = F.sum("n").over(Window.partitionBy(F.lit(1)).orderBy("piece"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    counted = pieces.select("piece", "n", upto.alias("upto"), F.floor(F.lit(train_share) * total).alias("cut"))
    last = counted.where("upto > cut").orderBy("piece").first()
    if last is None:  # no line is left for 'valid'
        return lines.withColumn("split", F.when(F.col("file_rank") == 1, F.lit("test")).otherwise(F.lit("train")))
    piece = _order_piece()
    divided = (F.col("file_rank") == 0) & (piece == last.piece)
    whole = lines.where(~divided).withColumn(
        "split", F.when(F.col("file_rank") == 1, F.lit("test")).when(piece < last.piece, F.lit("train")).otherwise(F.lit("valid"))
    )
    place = F.row_number().over(Window.partitionBy("file_rank").orderBy(*line_sort()))
    left = last.cut - (last.upto - last.n)
    return whole.unionByName(lines.where(divided).withColumn("split", F.when(place <= left, F.lit("train")).otherwise(F.lit("valid"))))


def add_base_features(df: DataFrame) -> DataFrame:
    """Calendar, age, distance and log-amount columns; null inputs give nulls."""
    dow = day_of_week_monday0("trans_time")
    return df.select(
        "*",
        F.hour("trans_time").alias("hour"),
        dow.alias("dayofweek"),
        F.month("trans_time").alias("month"),
        weekend_flag(dow).alias("is_weekend"),
        age_years("dob", "trans_time").alias("age"),
        haversine_km("lat", "long", "merch_lat", "merch_long").alias("distance_km"),
        amount_log("amt").alias("amt_log"),
    )


def fit_merchant_stats(lines: DataFrame) -> DataFrame:
    """Per merchant text over 'train' lines: fraud rate, line count, mean amount."""
    train = lines.filter(F.col("split") == "train")
    return train.groupBy("merchant").agg(
        F.avg("is_fraud").alias("merchant_fraud_rate"),
        F.count(F.lit(1)).alias("merchant_trans_count"),
        F.avg("amt").alias("merchant_avg_amount"),
    )


def card_history(df: DataFrame) -> DataFrame:
    """Per line: its number among the card's lines of the same split and hour (``_h``) and of
    the same day (``_d``), and the card's previous line in the split (number and time).

    One shuffle brings the lines of a card together.  The busiest cards are cut into days;
    a small table with the last line of each of their days gives the previous line for the
    first line of the next.
    """
    busy = (
        df.where("cc_num IS NOT NULL").groupBy("cc_num").count().where(F.col("count") > BUSY_CARD_LINES)
        .orderBy(F.desc("count")).limit(MOST_BUSY_CARDS).collect()
    )
    is_busy = F.col("cc_num").isin([r.cc_num for r in busy]) if busy else F.lit(False)
    never = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    day = F.coalesce(F.date_trunc("day", "trans_time"), never)
    # Lines without a card have no history; they are only dealt out.
    part = F.when(F.col("cc_num").isNull(), F.pmod(F.xxhash64("trans_num"), F.lit(4096))).when(is_busy, F.unix_date(day.cast("date"))).otherwise(0)
    x = df.select("*", part.cast("int").alias("_part"), day.alias("_day"), F.coalesce(hour_start("trans_time"), never).alias("_hour"))
    # The windows need the same order, so the lines are sorted once.
    whole, sort = ["cc_num", "split", "_part"], line_sort()
    payload = F.struct(F.col("trans_num").alias("trans_num"), F.col("trans_time").alias("trans_time"))
    x = x.withColumn("_prev", F.lag(payload).over(Window.partitionBy(*whole).orderBy("_day", "_hour", *sort)))
    x = x.withColumn("_d", F.row_number().over(Window.partitionBy(*whole, "_day").orderBy("_hour", *sort)))
    x = x.withColumn("_h", F.row_number().over(Window.partitionBy(*whole, "_day", "_hour").orderBy(*sort)))
    if busy:
        last_key = F.struct(*[e for c in ("trans_time", "trans_num") for e in (F.col(c).isNull(), F.col(c))])
        own_day = F.unix_date(day.cast("date")).cast("int").alias("_part")
        lasts = df.where(is_busy).groupBy("cc_num", "split", own_day).agg(F.max_by(payload, last_key).alias("_last"))
        earlier = Window.partitionBy("cc_num", "split").orderBy("_part")
        # A row for each day of at most MOST_BUSY_CARDS cards.
        carried = F.broadcast(lasts.select(*whole, F.lag("_last").over(earlier).alias("_carried")))
        x = x.join(carried, whole, "left").withColumn("_prev", F.coalesce("_prev", "_carried")).drop("_carried")
    return x.select(
        "*", F.col("_prev.trans_num").alias("_prev_trans_num"), F.col("_prev.trans_time").alias("_prev_trans_time")
    ).drop("_part", "_day", "_hour", "_prev")


def behaviour_columns(df: DataFrame, merchant_stats: DataFrame) -> DataFrame:
    """Features from the card history and base features of ``df`` and the fitted merchant statistics."""
    keyed = F.col("cc_num").isNotNull() & F.col("trans_time").isNotNull()
    gap = F.when(F.col("_prev_trans_num").isNull(), F.lit(0.0)).otherwise(
        minutes_between(F.col("trans_time"), F.col("_prev_trans_time"))
    )
    x = df.select(
        "*",
        F.when(keyed, F.col("_h")).cast("int").alias("trans_count_hourly"),
        F.when(keyed, F.col("_d")).cast("int").alias("trans_count_daily"),
        F.when(F.col("cc_num").isNotNull(), gap).alias("time_since_last_transaction_min"),
        (F.col("amt") * F.col("distance_km")).alias("amt_x_distance"),
        age_group("age").alias("age_group"),
    ).drop("_h", "_d", "_prev_trans_num", "_prev_trans_time")
    # Lookup of the fitted statistics; a null merchant finds the null-merchant group.
    return join_null_safe(x, merchant_stats, ["merchant"], "left")


def add_behaviour_features(df: DataFrame, merchant_stats: DataFrame) -> DataFrame:
    """Running card counts per hour and day, minutes since the card's previous line,
    merchant statistics (null for unseen merchants), amount x distance, age band."""
    return behaviour_columns(card_history(df), merchant_stats)


def feature_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All lines with split, base and behaviour features, plus the fitted merchant statistics."""
    # Several passes follow; written once, the lines needn't be parsed and divided again in each.
    lines = materialize(with_splits(parsed_lines(spark, data_dir)), "lines")
    # As a written table its size is known, so a small one is sent to the lines instead of shuffling them.
    stats = materialize(fit_merchant_stats(lines), "merchant-stats")
    # The base features follow from a line alone and needn't be shuffled with it.
    return behaviour_columns(add_base_features(card_history(lines)), stats), stats


def model_matrix(features: DataFrame) -> DataFrame:
    """split, the 20 features as doubles in model order, and the label."""
    return features.select("split", *[F.col(c).cast("double").alias(c) for c in FEATURES], "is_fraud")


# --- jobs ------------------------------------------------------------------------------------


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological 80/20 train/validation split of the training file; test file stays test."""
    return with_positions(parsed_lines(spark, data_dir)).select("trans_num", "trans_time", "split", "position")


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, age, distance and log-amount features per line."""
    lines = add_base_features(with_splits(parsed_lines(spark, data_dir)))
    return lines.select("trans_num", "split", "hour", "dayofweek", "month", "is_weekend", "age", "distance_km", "amt_log")


def merchant_train_stats(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-merchant fraud rate, count and mean amount fitted on train lines; stored for reuse."""
    stats = fit_merchant_stats(with_splits(parsed_lines(spark, data_dir)))
    path = f"{output_dir or work_dir(spark, 'model')}/merchant_stats"
    stats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running card counts, time since previous line, merchant statistics, interaction, age band."""
    features, _ = feature_lines(spark, data_dir)
    return features.select(
        "trans_num", "split", "trans_count_hourly", "trans_count_daily", "time_since_last_transaction_min",
        "merchant_fraud_rate", "merchant_trans_count", "merchant_avg_amount", "amt_x_distance", "age_group",
    )


def feature_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the model-ready feature table (split, 20 features, label) and return it."""
    features, _ = feature_lines(spark, data_dir)
    path = f"{output_dir or work_dir(spark, 'features')}/feature_table"
    model_matrix(features).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# DuckDB statements (after STAGING_SQL_CTE, which defines `parsed`), test oracles.
_STRING_COLUMNS = {"trans_num", "merchant", "category", "first", "last", "gender", "street", "city", "state", "zip", "job"}
LINE_ORDER_SQL = ", ".join(
    f'"{c}"' + (' COLLATE "binary"' if c in _STRING_COLUMNS else "") + " NULLS LAST" for c in LINE_ORDER
)

SPLITS_SQL_CTE = f"""
, positioned AS (
    SELECT *, row_number() OVER (PARTITION BY file_rank ORDER BY {LINE_ORDER_SQL}) AS position FROM parsed
), n_train AS (SELECT count(*) AS n FROM parsed WHERE file_rank = 0),
splits AS (
    SELECT positioned.*, CASE WHEN file_rank = 1 THEN 'test'
                              WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'valid' END AS split
    FROM positioned, n_train
)
"""

CHRONO_SPLIT_SQL = SPLITS_SQL_CTE + "SELECT trans_num, trans_time, split, position FROM splits"

BASE_FEATURES_SQL_CTE = SPLITS_SQL_CTE + """
, base AS (
    SELECT *, CAST(hour(trans_time) AS INTEGER) AS hour, CAST(isodow(trans_time) - 1 AS INTEGER) AS dayofweek,
           CAST(month(trans_time) AS INTEGER) AS month,
           CAST(isodow(trans_time) - 1 >= 5 AS INTEGER) AS is_weekend,
           CASE WHEN dob IS NOT NULL AND trans_time IS NOT NULL
                THEN greatest(datediff('day', dob, CAST(trans_time AS DATE)) / 365.25, 0.0) END AS age,
           2 * 6371 * atan2(sqrt(hav), sqrt(1 - hav)) AS distance_km,
           CASE WHEN amt > -1 THEN ln(1 + amt) END AS amt_log
    FROM (SELECT *, pow(sin(radians(merch_lat - lat) / 2), 2)
                    + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2) AS hav
          FROM splits)
)
"""

BASE_FEATURES_SQL = BASE_FEATURES_SQL_CTE + """
SELECT trans_num, split, hour, dayofweek, month, is_weekend, age, distance_km, amt_log FROM base
"""

MERCHANT_TRAIN_STATS_SQL = SPLITS_SQL_CTE + """
SELECT merchant, avg(is_fraud) AS merchant_fraud_rate, count(*) AS merchant_trans_count,
       avg(amt) AS merchant_avg_amount
FROM splits WHERE split = 'train' GROUP BY merchant
"""

BEHAVIOUR_FEATURES_SQL = BASE_FEATURES_SQL_CTE + f"""
, stats AS (
    SELECT merchant, avg(is_fraud) AS merchant_fraud_rate, count(*) AS merchant_trans_count,
           avg(amt) AS merchant_avg_amount
    FROM splits WHERE split = 'train' GROUP BY merchant
), ided AS (SELECT *, row_number() OVER () AS line_id FROM base),
w AS (
    SELECT *,
        row_number() OVER (PARTITION BY cc_num, split, date_trunc('hour', trans_time) ORDER BY {LINE_ORDER_SQL}, line_id) AS h,
        row_number() OVER (PARTITION BY cc_num, split, date_trunc('day', trans_time) ORDER BY {LINE_ORDER_SQL}, line_id) AS d,
        lag(trans_num) OVER (PARTITION BY cc_num, split ORDER BY {LINE_ORDER_SQL}, line_id) AS prev_num,
        lag(trans_time) OVER (PARTITION BY cc_num, split ORDER BY {LINE_ORDER_SQL}, line_id) AS prev_time
    FROM ided
)
SELECT trans_num, split,
       CASE WHEN cc_num IS NOT NULL AND trans_time IS NOT NULL THEN h END::INTEGER AS trans_count_hourly,
       CASE WHEN cc_num IS NOT NULL AND trans_time IS NOT NULL THEN d END::INTEGER AS trans_count_daily,
       CASE WHEN cc_num IS NULL THEN NULL WHEN prev_num IS NULL THEN 0.0
            ELSE date_diff('microsecond', prev_time, trans_time) / 60000000.0 END AS time_since_last_transaction_min,
       s.merchant_fraud_rate, s.merchant_trans_count, s.merchant_avg_amount,
       amt * distance_km AS amt_x_distance,
       CASE WHEN age = 0 THEN '<18' WHEN age > 0 AND age <= 18 THEN '<18' WHEN age > 18 AND age <= 25 THEN '18-25'
            WHEN age > 25 AND age <= 35 THEN '26-35' WHEN age > 35 AND age <= 45 THEN '36-45'
            WHEN age > 45 AND age <= 55 THEN '46-55' WHEN age > 55 AND age <= 65 THEN '56-65'
            WHEN age > 65 AND age <= 200 THEN '65+' END AS age_group
FROM w LEFT JOIN stats s ON w.merchant IS NOT DISTINCT FROM s.merchant
"""


# --- card patterns, split checks --------------------------------------------------------------


def distance_percentiles(staging: DataFrame) -> DataFrame:
    """Percentile of each row's customer-merchant distance within its card's rows.

    (rank with ties at the lowest rank - 1) / (card rows - 1), 0 for a card with
    one row.  Distances are counted per distinct value and ranked with
    ``running_totals`` in whole-kilometre buckets, so a busy card's ranking is
    split across many tasks.
    """
    rows = staging.select(
        "trans_num", "cc_num", haversine_km("lat", "long", "merch_lat", "merch_long").alias("distance_km")
    ).filter(F.col("cc_num").isNotNull() & F.col("distance_km").isNotNull())
    counts = rows.groupBy("cc_num", "distance_km").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = running_totals(counts, ["cc_num"], F.floor("distance_km"), [F.col("distance_km").asc()], ["cnt"])
    totals = counts.groupBy("cc_num").agg(F.sum("cnt").alias("n"))
    lookup = ranked.join(totals, "cc_num").select(
        "cc_num", "distance_km",
        F.when(F.col("n") == 1, F.lit(0.0))
        .otherwise((F.col("cum_cnt") - F.col("cnt")) / (F.col("n") - 1))
        .alias("fraud_dist_percentile"),
    )
    return rows.join(lookup, ["cc_num", "distance_km"]).select("trans_num", "distance_km", "fraud_dist_percentile")


def travel_speeds(staging: DataFrame, max_kmh: float = 900.0) -> DataFrame:
    """Consecutive transactions of a card and the speed their merchant points imply."""
    rows = staging.filter(
        F.col("cc_num").isNotNull() & F.col("trans_time").isNotNull()
        & F.col("merch_lat").isNotNull() & F.col("merch_long").isNotNull()
    ).select("trans_num", "cc_num", "trans_time", "merch_lat", "merch_long")
    paired = previous_in_group(
        rows, ["cc_num"], hour_start("trans_time"), ["trans_time", "trans_num"],
        ["trans_num", "trans_time", "merch_lat", "merch_long"], prefix="p_",
    ).filter(F.col("p_trans_num").isNotNull())
    km = haversine_km("p_merch_lat", "p_merch_long", "merch_lat", "merch_long")
    minutes = minutes_between("trans_time", "p_trans_time")
    out = paired.select(
        "trans_num", F.col("p_trans_num").alias("prev_trans_num"), km.alias("km"), minutes.alias("minutes")
    ).withColumn("speed_kmh", F.when(F.col("minutes") != 0, F.col("km") / (F.col("minutes") / 60.0)))
    return out.withColumn(
        "flagged",
        F.coalesce(F.col("speed_kmh") > max_kmh, F.lit(False)) | ((F.col("km") > 1) & (F.col("minutes") == 0)),
    )


def card_overlap(lines: DataFrame) -> DataFrame:
    """Cards shared by each pair of splits and each split's time range."""
    flags = lines.filter(F.col("cc_num").isNotNull()).groupBy("cc_num").agg(
        *[F.max((F.col("split") == s).cast("int")).alias(s) for s in ("train", "valid", "test")]
    )
    shared = flags.agg(
        F.sum(F.col("train") * F.col("valid")).alias("train-valid"),
        F.sum(F.col("train") * F.col("test")).alias("train-test"),
        F.sum(F.col("valid") * F.col("test")).alias("valid-test"),
    )
    ranges = lines.groupBy().pivot("split", ["train", "valid", "test"]).agg(
        F.min("trans_time").alias("min"), F.max("trans_time").alias("max")
    )
    pairs = [("train-valid", "train", "valid"), ("train-test", "train", "test"), ("valid-test", "valid", "test")]
    shared_rows = shared.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("pair"), F.col(f"`{p}`").alias("shared_cards")) for p, _, _ in pairs
    ])).alias("r")).select("r.*")
    range_rows = ranges.select(F.explode(F.array(*[
        F.struct(
            F.lit(p).alias("pair"), F.col(f"{a}_min").alias("min_time_a"), F.col(f"{a}_max").alias("max_time_a"),
            F.col(f"{b}_min").alias("min_time_b"), F.col(f"{b}_max").alias("max_time_b"),
        )
        for p, a, b in pairs
    ])).alias("r")).select("r.*")
    # Two three-row tables keyed by pair.
    return shared_rows.join(range_rows, "pair").select(
        "pair", F.coalesce(F.col("shared_cards"), F.lit(0)).cast("long").alias("shared_cards"),
        "min_time_a", "max_time_a", "min_time_b", "max_time_b",
    )


def expected_split_rows(raw: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Rows each split must hold, from the raw files' line counts alone:
    floor(share * n) train lines, the rest of the training file valid, every test line test."""
    n_train = F.count_if(F.col("file_rank") == 0)
    n_test = F.count_if(F.col("file_rank") == 1)
    cut = F.floor(F.lit(train_share) * n_train)
    counts = raw.agg(cut.alias("train"), (n_train - cut).alias("valid"), n_test.alias("test"))
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("split"), F.col(s).cast("long").alias("lines")) for s in ("train", "valid", "test")
    ])).alias("e")).select("e.*")


def sanity_checks(features: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per (split, check): passed flag and the number of offending rows.

    ``lines`` are the raw lines with ``file_rank``; the rows each split must hold
    follow from their counts, independently of the feature pipeline.
    """
    unusable = [
        F.col(c).isNull() | F.isnan(F.col(c).cast("double")) | (F.abs(F.col(c).cast("double")) == F.lit(float("inf")))
        for c in FEATURES if c in features.columns
    ]
    per_split = features.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reduce(or_, unusable)).alias("unusable"),
        F.count_if(~F.coalesce(F.col("is_fraud").isin(0, 1), F.lit(False))).alias("bad_label"),
        F.max("trans_time").alias("latest"),
    )
    present = [c for c in FEATURES if c in features.columns]
    distinct_rows = features.select("split", *present).distinct().groupBy("split").agg(F.count(F.lit(1)).alias("distinct_rows"))
    latest = per_split.groupBy().pivot("split", ["train", "valid"]).agg(F.first("latest"))
    before = F.when(F.col("split") == "valid", latest.select("train").scalar()).when(
        F.col("split") == "test", latest.select("valid").scalar()
    )
    early = features.groupBy("split").agg(F.count_if(F.col("trans_time") < before).alias("early"))
    joined = per_split.join(distinct_rows, "split").join(early, "split").join(expected_split_rows(lines), "split", "full")
    rows, none = F.coalesce(F.col("rows"), F.lit(0)), F.lit(0).cast("long")

    def check(name: str, bad_count: Column, passed: Column | None = None) -> Column:
        bad_count = F.coalesce(bad_count, none).cast("long")
        passed = bad_count == 0 if passed is None else passed
        return F.struct(F.lit(name).alias("check"), passed.alias("passed"), bad_count.alias("bad_count"))

    checks = F.array(
        check("rows_preserved", F.abs(rows - F.col("lines"))),
        check("same_columns", none, F.lit(has_model_columns(features))),
        check("no_nan_inf", F.col("unusable")),
        check("label_binary", F.col("bad_label")),
        check("no_duplicate_rows", rows - F.col("distinct_rows")),
        check("time_order", F.col("early")),
    )
    return joined.select("split", F.explode(checks).alias("c")).select("split", "c.*")


def has_model_columns(features: DataFrame) -> bool:
    """Whether the table has exactly the model's features besides its keys and label."""
    return sorted(set(features.columns) - {"split", "trans_time", "is_fraud"}) == sorted(FEATURES)


def distance_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile of each transaction's distance within its card's history."""
    return distance_percentiles(stored_staging(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str, max_kmh: float = 900.0) -> DataFrame:
    """Consecutive card transactions whose merchant points imply an implausible speed."""
    return travel_speeds(stored_staging(spark, data_dir), max_kmh)


def split_card_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards shared between train, validation and test, and each split's time range."""
    return card_overlap(with_splits(parsed_lines(spark, data_dir)))


def feature_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows preserved, same columns, no NaN/inf, binary labels, no duplicates, time order."""
    features, _ = feature_lines(spark, data_dir)
    features = features.select("trans_time", *model_matrix(features).columns)
    return sanity_checks(features, raw_lines(spark, data_dir).select("file_rank"))


DISTANCE_PERCENTILE_SQL = """
, d AS (
    SELECT trans_num, cc_num, 2 * 6371 * atan2(sqrt(hav), sqrt(1 - hav)) AS distance_km
    FROM (SELECT *, pow(sin(radians(merch_lat - lat) / 2), 2)
                    + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2) AS hav
          FROM staging)
    WHERE cc_num IS NOT NULL
)
SELECT trans_num, distance_km,
       CASE WHEN count(*) OVER (PARTITION BY cc_num) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY cc_num ORDER BY distance_km) - 1)
                 / (count(*) OVER (PARTITION BY cc_num) - 1) END AS fraud_dist_percentile
FROM d WHERE distance_km IS NOT NULL
"""

IMPOSSIBLE_TRAVEL_SQL = """
, r AS (
    SELECT trans_num, trans_time, merch_lat, merch_long,
           lag(trans_num) OVER w AS prev_trans_num, lag(trans_time) OVER w AS pt,
           lag(merch_lat) OVER w AS plat, lag(merch_long) OVER w AS plong
    FROM staging
    WHERE cc_num IS NOT NULL AND trans_time IS NOT NULL AND merch_lat IS NOT NULL AND merch_long IS NOT NULL
    WINDOW w AS (PARTITION BY cc_num ORDER BY trans_time, trans_num)
), k AS (
    SELECT trans_num, prev_trans_num,
           2 * 6371 * atan2(sqrt(hav), sqrt(1 - hav)) AS km,
           date_diff('microsecond', pt, trans_time) / 60000000.0 AS minutes
    FROM (SELECT *, pow(sin(radians(merch_lat - plat) / 2), 2)
                    + cos(radians(plat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - plong) / 2), 2) AS hav
          FROM r WHERE prev_trans_num IS NOT NULL)
)
SELECT trans_num, prev_trans_num, km, minutes,
       CASE WHEN minutes <> 0 THEN km / (minutes / 60.0) END AS speed_kmh,
       coalesce(CASE WHEN minutes <> 0 THEN km / (minutes / 60.0) END > 900, false) OR (km > 1 AND minutes = 0) AS flagged
FROM k
"""

SPLIT_CARD_OVERLAP_SQL = SPLITS_SQL_CTE + """
, cards AS (SELECT cc_num, max((split = 'train')::INT) AS a, max((split = 'valid')::INT) AS b,
                   max((split = 'test')::INT) AS c FROM splits WHERE cc_num IS NOT NULL GROUP BY 1),
r AS (SELECT split, min(trans_time) AS lo, max(trans_time) AS hi FROM splits GROUP BY 1)
SELECT 'train-valid' AS pair, (SELECT sum(a * b) FROM cards) AS shared_cards,
       (SELECT lo FROM r WHERE split = 'train') AS min_time_a, (SELECT hi FROM r WHERE split = 'train') AS max_time_a,
       (SELECT lo FROM r WHERE split = 'valid') AS min_time_b, (SELECT hi FROM r WHERE split = 'valid') AS max_time_b
UNION ALL
SELECT 'train-test', (SELECT sum(a * c) FROM cards),
       (SELECT lo FROM r WHERE split = 'train'), (SELECT hi FROM r WHERE split = 'train'),
       (SELECT lo FROM r WHERE split = 'test'), (SELECT hi FROM r WHERE split = 'test')
UNION ALL
SELECT 'valid-test', (SELECT sum(b * c) FROM cards),
       (SELECT lo FROM r WHERE split = 'valid'), (SELECT hi FROM r WHERE split = 'valid'),
       (SELECT lo FROM r WHERE split = 'test'), (SELECT hi FROM r WHERE split = 'test')
"""
