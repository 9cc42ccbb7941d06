"""Star schema: four dimensions and the transaction fact, built from staging.

Each dimension keeps one row per natural key, with attributes from the key's
earliest staging row (null times last, ties by ``trans_num``), and numbers
its rows 1..n in the natural-key order through ``global_positions`` (no
single-partition window; the order is split by a coarse key prefix).  The fact resolves every staging row whose keys
are all present to the four surrogate ids; joins are plain equi-joins so
adaptive execution broadcasts a dimension only when its measured size is
small and otherwise shuffles (with skew-join splitting for hot cards).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import day_name, day_of_week_sunday0, hour_start, month_name
from cardrisk.operators.dedupe import first_by_time, keep_first
from cardrisk.operators.order import global_positions

FACT_KEY_COLUMNS = ["cc_num", "merchant", "trans_time", "city", "state", "zip"]


def fact_key_filter() -> F.Column:
    """Staging rows that resolve to all four dimensions."""
    cond = None
    for c in FACT_KEY_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def build_dim_customer(staging: DataFrame) -> DataFrame:
    rows = staging.filter(F.col("cc_num").isNotNull())
    first = keep_first(rows, ["cc_num"], first_by_time("trans_time", "trans_num"))
    dim = first.select(
        "cc_num", F.col("first").alias("first_name"), F.col("last").alias("last_name"),
        "gender", "dob", "job", "street", "city", "state", "zip", "lat", "long",
    )
    # Card numbers in blocks of 10^9: a block holds a share of one issuer range, and the
    # table of blocks stays small.
    dim = global_positions(dim, F.floor(F.col("cc_num") / 1_000_000_000), [F.col("cc_num").asc()], "customer_id")
    return dim.select(
        "customer_id", "cc_num", "first_name", "last_name", "gender", "dob", "job",
        "street", "city", "state", "zip", "lat", "long",
    )


def build_dim_merchant(staging: DataFrame) -> DataFrame:
    rows = staging.filter(F.col("merchant").isNotNull())
    first = keep_first(rows, ["merchant"], first_by_time("trans_time", "trans_num"))
    dim = first.select(
        F.col("merchant").alias("merchant_name"), F.col("category").alias("merchant_category"),
        "merch_lat", "merch_long",
    )
    dim = global_positions(dim, F.substring("merchant_name", 1, 2), [F.col("merchant_name").asc()], "merchant_id")
    return dim.select("merchant_id", "merchant_name", "merchant_category", "merch_lat", "merch_long")


def location_attributes(staging: DataFrame) -> DataFrame:
    """One row per (city, state, zip) with the location's first-seen lat, long and population."""
    keys = ["city", "state", "zip"]
    rows = staging.filter(F.col("city").isNotNull() & F.col("state").isNotNull() & F.col("zip").isNotNull())
    first = keep_first(rows, keys, first_by_time("trans_time", "trans_num"))
    return first.select(*keys, "lat", "long", "city_pop")


def fact_rows(staging: DataFrame) -> DataFrame:
    """Staging rows that become fact rows (every key present, so every key resolves)."""
    return staging.filter(fact_key_filter())


def build_dim_location(staging: DataFrame) -> DataFrame:
    dim = location_attributes(staging).withColumn(
        "location_key", F.concat(F.col("city"), F.lit("|"), F.col("state"), F.lit("|"), F.col("zip"))
    )
    order = [F.col("state").asc(), F.col("city").asc(), F.col("zip").asc()]
    dim = global_positions(dim, F.col("state"), order, "location_id")
    return dim.select("location_id", "city", "state", "zip", "lat", "long", "city_pop", "location_key")


def build_dim_time(staging: DataFrame) -> DataFrame:
    hours = (
        staging.filter(F.col("trans_time").isNotNull())
        .select(hour_start("trans_time").alias("trans_date_trans_time"))
        .distinct()
    )
    dim = global_positions(
        hours, F.date_trunc("month", "trans_date_trans_time"), [F.col("trans_date_trans_time").asc()], "time_id"
    )
    ts = F.col("trans_date_trans_time")
    dow = day_of_week_sunday0(ts)
    return dim.select(
        "time_id",
        "trans_date_trans_time",
        F.hour(ts).alias("hour"),
        dow.alias("day_of_week"),
        day_name(ts).alias("day_of_week_name"),
        F.month(ts).alias("month"),
        month_name(ts).alias("month_name"),
        F.year(ts).alias("year"),
        dow.isin(0, 6).alias("is_weekend"),
        F.quarter(ts).alias("quarter"),
    )


def build_fact(
    staging: DataFrame,
    dim_customer: DataFrame,
    dim_merchant: DataFrame,
    dim_location: DataFrame,
    dim_time: DataFrame,
) -> DataFrame:
    """Resolve staging rows to surrogate ids; rows with a missing key are left out.

    ``transaction_id`` is unique (partition-prefixed id), assigned without a
    shuffle; ``fraud_probability`` starts at 0.0 until a model backfills it.
    """
    rows = staging.filter(fact_key_filter()).withColumn("_hour", hour_start("trans_time"))
    joined = (
        rows.join(dim_customer.select("cc_num", "customer_id"), "cc_num")
        .join(dim_merchant.select(F.col("merchant_name").alias("merchant"), "merchant_id"), "merchant")
        .join(dim_location.select("city", "state", "zip", "location_id"), ["city", "state", "zip"])
        .join(dim_time.select(F.col("trans_date_trans_time").alias("_hour"), "time_id"), "_hour")
    )
    return joined.select(
        F.monotonically_increasing_id().alias("transaction_id"),
        "trans_num", "customer_id", "merchant_id", "location_id", "time_id",
        F.col("amt").alias("amount"),
        "is_fraud",
        F.lit(0.0).alias("fraud_probability"),
        "data_split",
    )


@dataclass
class StarSchema:
    """Staging plus the star built from it; a job may need only some of the tables."""

    staging: DataFrame | None
    dim_customer: DataFrame | None
    dim_merchant: DataFrame | None
    dim_location: DataFrame | None
    dim_time: DataFrame | None
    fact: DataFrame | None


# DuckDB statement of the star (after STAGING_SQL_CTE), used as a test oracle.
STAR_SQL_CTE = r""",
fact_rows AS (
    SELECT * FROM staging
    WHERE cc_num IS NOT NULL AND merchant IS NOT NULL AND trans_time IS NOT NULL
      AND city IS NOT NULL AND state IS NOT NULL AND zip IS NOT NULL
),
dim_customer AS (
    SELECT row_number() OVER (ORDER BY cc_num) AS customer_id, cc_num,
           "first" AS first_name, "last" AS last_name, gender, dob, job, street, city, state, zip, lat, long
    FROM (SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY trans_time NULLS LAST, trans_num) AS rn
          FROM staging WHERE cc_num IS NOT NULL) WHERE rn = 1
),
dim_merchant AS (
    SELECT row_number() OVER (ORDER BY merchant COLLATE "binary") AS merchant_id, merchant AS merchant_name,
           category AS merchant_category, merch_lat, merch_long
    FROM (SELECT *, row_number() OVER (PARTITION BY merchant ORDER BY trans_time NULLS LAST, trans_num) AS rn
          FROM staging WHERE merchant IS NOT NULL) WHERE rn = 1
),
dim_location AS (
    SELECT row_number() OVER (ORDER BY state, city, zip) AS location_id, city, state, zip, lat, long, city_pop,
           city || '|' || state || '|' || zip AS location_key
    FROM (SELECT *, row_number() OVER (PARTITION BY city, state, zip ORDER BY trans_time NULLS LAST, trans_num) AS rn
          FROM staging WHERE city IS NOT NULL AND state IS NOT NULL AND zip IS NOT NULL) WHERE rn = 1
),
dim_time AS (
    SELECT row_number() OVER (ORDER BY h) AS time_id, h AS trans_date_trans_time,
           CAST(hour(h) AS INTEGER) AS hour, CAST(dayofweek(h) AS INTEGER) AS day_of_week,
           dayname(h) AS day_of_week_name, CAST(month(h) AS INTEGER) AS month, monthname(h) AS month_name,
           CAST(year(h) AS INTEGER) AS year, dayofweek(h) IN (0, 6) AS is_weekend,
           CAST(quarter(h) AS INTEGER) AS quarter
    FROM (SELECT DISTINCT date_trunc('hour', trans_time) AS h FROM staging WHERE trans_time IS NOT NULL)
),
fact AS (
    SELECT f.trans_num, c.customer_id, m.merchant_id, l.location_id, t.time_id,
           f.amt AS amount, f.is_fraud, 0.0::DOUBLE AS fraud_probability, f.data_split,
           f.trans_time
    FROM fact_rows f
    JOIN dim_customer c ON f.cc_num = c.cc_num
    JOIN dim_merchant m ON f.merchant = m.merchant_name
    JOIN dim_location l ON f.city = l.city AND f.state = l.state AND f.zip = l.zip
    JOIN dim_time t ON date_trunc('hour', f.trans_time) = t.trans_date_trans_time
)
"""
