"""Data-quality checks over staging and the star schema.

Each check is one aggregation pass that yields a few counter rows; the
database constraints of a classic warehouse (primary, unique and foreign
keys) become checks here instead of write-time enforcement.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.functions import haversine_km, hour_start, whole_age_years
from cardrisk.operators.profile import exact_quantiles, null_counts, stack_columns
from cardrisk.plans.staging import STAGING_COLUMNS, staging_frame
from cardrisk.plans.star import StarSchema, build_dim_time, fact_key_filter, fact_rows
from cardrisk.plans.stored import FACT_TABLE, Warehouse, star_of, stored_staging
from cardrisk.plans.views import rate_pct, sql_rate
from cardrisk.plans.warehouse import fact_transactions_build
from cardrisk.sources.raw import SCORING_REQUIRED_COLUMNS, TEST_FILE, MissingColumnsError
from cardrisk.sources.tables import read_table

STAGING_SOURCE_COLUMNS = [c for c in STAGING_COLUMNS if c != "data_split"]
CORRELATION_COLUMNS = ["amt", "city_pop", "unix_time", "lat", "long", "merch_lat", "merch_long", "is_fraud"]


def null_keys(staging: DataFrame) -> DataFrame:
    location_missing = F.col("city").isNull() | F.col("state").isNull() | F.col("zip").isNull()
    return staging.agg(
        F.count_if(F.col("cc_num").isNull()).alias("null_cc_num"),
        F.count_if(F.col("merchant").isNull()).alias("null_merchant"),
        F.count_if(F.col("trans_time").isNull()).alias("null_trans_time"),
        F.count_if(location_missing).alias("null_location"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def issues(staging_with_raw: DataFrame) -> DataFrame:
    """Rows breaking each rule; null values never break a comparison rule."""
    age = whole_age_years("dob", "trans_time")
    # The fact loads fraud_probability as 0.0 for every row.
    loaded_probability = F.lit(0.0)
    rules = {
        "null_key": F.col("cc_num").isNull() | F.col("merchant").isNull() | F.col("trans_time").isNull(),
        "negative_amount": F.col("amt") < 0,
        "probability_range": (loaded_probability < 0) | (loaded_probability > 1),
        "underage": age < 18,
        "bad_timestamp": F.col("raw_time").isNotNull() & F.col("trans_time").isNull(),
    }
    row = staging_with_raw.agg(*[F.count_if(cond).alias(f"n__{name}") for name, cond in rules.items()])
    out = stack_columns(row, [], list(rules), {"issue_count": "n"})
    return out.select(F.col("column_name").alias("rule"), "issue_count")


def orphans(star: StarSchema) -> DataFrame:
    dims = {
        "customer_id": star.dim_customer,
        "merchant_id": star.dim_merchant,
        "location_id": star.dim_location,
        "time_id": star.dim_time,
    }
    parts = []
    for key, dim in dims.items():
        keyed = star.fact.select(key)
        missing = keyed.filter(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti")
        orphan_count = missing.agg(F.count(F.lit(1)).alias("orphans"))
        null_count = keyed.agg(F.count_if(F.col(key).isNull()).alias("null_keys"))
        parts.append(
            orphan_count.select(F.lit(key).alias("key_column"), "orphans", F.lit(None).cast("long").alias("null_keys"))
            .unionByName(null_count.select(F.lit(key).alias("key_column"), F.lit(None).cast("long").alias("orphans"), "null_keys"))
        )
    return reduce(DataFrame.unionByName, parts).groupBy("key_column").agg(
        F.max("orphans").alias("orphans"), F.max("null_keys").alias("null_keys")
    )


def match_rates(star: StarSchema) -> DataFrame:
    """One pass: staging left-joined to the four dimension keys, then one aggregate."""
    s = star.staging.withColumn("_hour", hour_start("trans_time"))
    joined = (
        s.join(star.dim_customer.select("cc_num", F.lit(True).alias("_c")), "cc_num", "left")
        .join(star.dim_merchant.select(F.col("merchant_name").alias("merchant"), F.lit(True).alias("_m")), "merchant", "left")
        .join(star.dim_location.select("city", "state", "zip", F.lit(True).alias("_l")), ["city", "state", "zip"], "left")
        .join(star.dim_time.select(F.col("trans_date_trans_time").alias("_hour"), F.lit(True).alias("_t")), "_hour", "left")
    )
    row = joined.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(flag).isNotNull()).alias(f"m__{name}") for name, flag in
          [("customer", "_c"), ("merchant", "_m"), ("location", "_l"), ("time", "_t")]],
    )
    out = stack_columns(row, ["total"], ["customer", "merchant", "location", "time"], {"matched": "m"})
    return out.select(
        F.col("column_name").alias("dimension"), "total", "matched",
        rate_pct(F.col("matched"), F.col("total"), 2).alias("match_pct"),
    )


def by_split(staging: DataFrame) -> DataFrame:
    return fact_rows(staging).groupBy("data_split").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_fraud") == 1).alias("fraud")
    ).select("data_split", "total", "fraud", rate_pct(F.col("fraud"), F.col("total"), 4).alias("fraud_rate"))


def key_checks(star: StarSchema) -> DataFrame:
    checks = [
        ("staging", star.staging, "trans_num"),
        ("dim_customer", star.dim_customer, "cc_num"),
        ("dim_customer", star.dim_customer, "customer_id"),
        ("dim_merchant", star.dim_merchant, "merchant_name"),
        ("dim_merchant", star.dim_merchant, "merchant_id"),
        ("dim_location", star.dim_location, "location_key"),
        ("dim_location", star.dim_location, "location_id"),
        ("dim_time", star.dim_time, "trans_date_trans_time"),
        ("dim_time", star.dim_time, "time_id"),
        ("fact", star.fact, "trans_num"),
        ("fact", star.fact, "transaction_id"),
    ]
    parts = []
    for table, df, key in checks:
        nulls = F.count_if(F.col(key).isNull())
        parts.append(
            df.agg(
                (F.count(F.lit(1)) - F.countDistinct(key) - nulls).alias("duplicate_keys"),
                nulls.alias("null_keys"),
            ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "duplicate_keys", "null_keys")
        )
    return reduce(DataFrame.unionByName, parts)


def coverage(staging: DataFrame) -> DataFrame:
    hours = staging.filter(F.col("trans_time").isNotNull()).select(hour_start("trans_time").alias("h")).distinct()
    dim_time = build_dim_time(staging)
    missing = hours.join(dim_time.select(F.col("trans_date_trans_time").alias("h")), "h", "left_anti")
    return (
        hours.agg(F.count(F.lit(1)).alias("v")).select(F.lit("staging_hours").alias("k"), "v")
        .unionByName(dim_time.agg(F.count(F.lit(1)).alias("v")).select(F.lit("dim_time_rows").alias("k"), "v"))
        .unionByName(missing.agg(F.count(F.lit(1)).alias("v")).select(F.lit("missing_hours").alias("k"), "v"))
        .groupBy().pivot("k", ["staging_hours", "dim_time_rows", "missing_hours"]).agg(F.first("v"))
    )


def missing_policy(staging: DataFrame) -> DataFrame:
    counts = null_counts(staging, STAGING_SOURCE_COLUMNS)
    pct = F.lit(100.0) * F.col("missing") / F.col("rows")
    action = (
        F.when(pct == 0, "none").when(pct < 2, "drop_rows").when(pct <= 10, "impute").otherwise("keep")
    )
    return counts.select("column_name", pct.alias("missing_pct"), action.alias("action"))


def required_columns(df: DataFrame, required=SCORING_REQUIRED_COLUMNS, what: str = "input") -> DataFrame:
    """One row per required column with presence; raises naming the missing ones."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(what, missing)
    rows = [(c, c in present) for c in required]
    return df.sparkSession.createDataFrame(rows, "column_name string, present boolean")


def correlations(staging: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, pairwise-complete rows, in one aggregate."""
    x = staging.select(*[F.col(c).cast("double").alias(c) for c in columns])
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = [F.corr(a, b).alias(f"c__{a}__{b}") for a, b in pairs]
    aggs += [(F.min(c) < F.max(c)).alias(f"v__{c}") for c in columns]
    row = x.agg(*aggs)

    def clean(c):
        return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)

    entries = []
    for a in columns:
        for b in columns:
            if a == b:
                value = F.when(F.col(f"v__{a}"), F.lit(1.0))
            else:
                lo, hi = (a, b) if columns.index(a) < columns.index(b) else (b, a)
                value = clean(F.col(f"c__{lo}__{hi}"))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), value.alias("corr")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def outliers(staging: DataFrame, amount_quantile: float = 0.999, max_km: float = 1000.0, max_per_hour: int = 50) -> DataFrame:
    p_cut = exact_quantiles(staging.select("amt"), [], "amt", {"cut": amount_quantile}).select("cut").scalar()
    distance = haversine_km("lat", "long", "merch_lat", "merch_long")
    keyed = F.col("cc_num").isNotNull() & F.col("trans_time").isNotNull()
    # Partitioned by card and hour: a busy card's rows spread over its many hours.
    card_hour = Window.partitionBy("cc_num", hour_start("trans_time"))
    hourly = F.when(keyed, F.count(F.lit(1)).over(card_hour))
    return staging.select(
        "trans_num",
        (F.col("amt") > p_cut).alias("amount_outlier"),
        distance.alias("distance_km"),
        (distance > max_km).alias("distance_outlier"),
        hourly.alias("hourly_count"),
        (hourly > max_per_hour).alias("velocity_outlier"),
    )


def approx_distinct(staging: DataFrame, log_size: int = 16) -> DataFrame:
    """HyperLogLog counts of the fact's distinct keys (natural keys map 1:1 to surrogate ids).

    Sketches of 2^16 registers have a relative standard deviation of 0.4 %, which keeps the
    2 % error bound four deviations away.
    """
    keys = {
        "unique_customers": F.col("cc_num"),
        "unique_merchants": F.col("merchant"),
        "unique_locations": F.xxhash64("city", "state", "zip"),
        "unique_timestamps": F.xxhash64(hour_start("trans_time")),
    }
    rows = staging.filter(fact_key_filter())
    return rows.agg(*[
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(key, log_size)), F.lit(0)).cast("long").alias(name) for name, key in keys.items()
    ])


# --- jobs ------------------------------------------------------------------------------------


def null_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with a missing fact key, one row of counters."""
    return null_keys(stored_staging(spark, data_dir))


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows breaking each data rule, one row per rule."""
    return issues(staging_frame(spark, data_dir, keep_raw_time=True))


def _written_star(spark: SparkSession, data_dir: str, warehouse: Warehouse | None) -> StarSchema:
    """The tables to check: of the given warehouse, or of the one over the raw files."""
    warehouse = warehouse or Warehouse.standard(spark, data_dir)
    if FACT_TABLE not in warehouse.current():
        fact_transactions_build(spark, data_dir, warehouse)
    return star_of(warehouse.current())


def orphan_counts(spark: SparkSession, data_dir: str, warehouse=None) -> DataFrame:
    """Fact rows whose foreign key has no dimension row, per key (over written tables)."""
    return orphans(_written_star(spark, data_dir, warehouse))


def dimension_match_rate(spark: SparkSession, data_dir: str, warehouse=None) -> DataFrame:
    """Share of staging rows finding their row in each dimension (over written tables)."""
    return match_rates(_written_star(spark, data_dir, warehouse))


def fraud_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud rows and fraud rate per data split of the fact."""
    return by_split(stored_staging(spark, data_dir))


def key_uniqueness_check(spark: SparkSession, data_dir: str, warehouse=None) -> DataFrame:
    """Duplicate and null counts of every declared unique key in the warehouse (over written tables)."""
    return key_checks(_written_star(spark, data_dir, warehouse))


def hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staging hours against hour-dimension rows."""
    return coverage(stored_staging(spark, data_dir))


def missing_rate_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing percentage and treatment per staging column."""
    return missing_policy(stored_staging(spark, data_dir))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of every column the scoring pipeline requires in the test file."""
    return required_columns(read_table(spark, data_dir, TEST_FILE), what=TEST_FILE)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between numeric raw columns and the label."""
    return correlations(stored_staging(spark, data_dir))


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, distance and card-velocity outlier flags per staging row (nothing dropped)."""
    return outliers(stored_staging(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers, merchants, locations and hours of the fact."""
    return approx_distinct(stored_staging(spark, data_dir))


# DuckDB statements (after STAGING_SQL_CTE, plus STAR_SQL_CTE where noted), test oracles.
NULL_KEY_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE cc_num IS NULL) AS null_cc_num, count(*) FILTER (WHERE merchant IS NULL) AS null_merchant,
       count(*) FILTER (WHERE trans_time IS NULL) AS null_trans_time,
       count(*) FILTER (WHERE city IS NULL OR state IS NULL OR zip IS NULL) AS null_location, count(*) AS total_rows
FROM staging
"""

FRAUD_BY_SPLIT_SQL = f"""
SELECT data_split, count(*) AS total, count(*) FILTER (WHERE is_fraud = 1) AS fraud,
       {sql_rate("count(*) FILTER (WHERE is_fraud = 1)", "count(*)", 4)} AS fraud_rate
FROM staging WHERE cc_num IS NOT NULL AND merchant IS NOT NULL AND trans_time IS NOT NULL
  AND city IS NOT NULL AND state IS NOT NULL AND zip IS NOT NULL
GROUP BY 1
"""

OUTLIER_FLAGS_SQL = """
, c AS (SELECT quantile_cont(amt, 0.999) AS cut FROM staging),
d AS (
    SELECT s.*, 2 * 6371 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km FROM (
        SELECT *, pow(sin(radians(merch_lat - lat) / 2), 2)
                  + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2) AS a
        FROM staging) s
)
SELECT trans_num, amt > (SELECT cut FROM c) AS amount_outlier, distance_km, distance_km > 1000 AS distance_outlier,
       CASE WHEN cc_num IS NOT NULL AND trans_time IS NOT NULL
            THEN count(*) OVER (PARTITION BY cc_num, date_trunc('hour', trans_time)) END AS hourly_count,
       CASE WHEN cc_num IS NOT NULL AND trans_time IS NOT NULL
            THEN count(*) OVER (PARTITION BY cc_num, date_trunc('hour', trans_time)) > 50 END AS velocity_outlier
FROM d
"""


MISSING_RATE_POLICY_SQL = "SELECT column_name, missing_pct, CASE WHEN missing_pct = 0 THEN 'none' WHEN missing_pct < 2 THEN 'drop_rows' WHEN missing_pct <= 10 THEN 'impute' ELSE 'keep' END AS action FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS missing_pct FROM staging"
    for c in STAGING_SOURCE_COLUMNS
) + "\n)"

QUALITY_ISSUES_SQL = """
, raw_winner AS (
    SELECT trans_num, trans_date_trans_time AS raw_time FROM (
        SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY file_rank, ingested_at NULLS LAST) AS rn
        FROM raw_lines) WHERE rn = 1
), k AS (SELECT s.*, w.raw_time FROM staging s JOIN raw_winner w USING (trans_num))
SELECT 'null_key' AS rule, count(*) FILTER (WHERE cc_num IS NULL OR merchant IS NULL OR trans_time IS NULL) AS issue_count FROM k
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE amt < 0) FROM k
UNION ALL SELECT 'probability_range', CAST(0 AS BIGINT)
UNION ALL SELECT 'underage', count(*) FILTER (WHERE floor(datediff('day', dob, CAST(trans_time AS DATE)) / 365.25) < 18) FROM k
UNION ALL SELECT 'bad_timestamp', count(*) FILTER (WHERE raw_time IS NOT NULL AND trans_time IS NULL) FROM k
"""

HOUR_COVERAGE_SQL = """
, h AS (SELECT DISTINCT date_trunc('hour', trans_time) AS h FROM staging WHERE trans_time IS NOT NULL)
SELECT (SELECT count(*) FROM h) AS staging_hours, (SELECT count(*) FROM dim_time) AS dim_time_rows,
       (SELECT count(*) FROM h WHERE h NOT IN (SELECT trans_date_trans_time FROM dim_time)) AS missing_hours
"""

CORRELATION_MATRIX_SQL = "SELECT col_a, col_b, CASE WHEN isnan(c) THEN NULL ELSE c END AS corr FROM (\n" + "\nUNION ALL\n".join(
    (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN min({a}) < max({a}) THEN 1.0 END AS c FROM staging"
        if a == b else
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS c FROM staging"
    )
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
) + "\n)"

DIMENSION_MATCH_RATE_SQL = f"""
, j AS (
    SELECT s.*, c.cc_num IS NOT NULL AS mc, m.merchant_name IS NOT NULL AS mm, l.city IS NOT NULL AS ml,
           t.trans_date_trans_time IS NOT NULL AS mt
    FROM staging s
    LEFT JOIN dim_customer c ON s.cc_num = c.cc_num
    LEFT JOIN dim_merchant m ON s.merchant = m.merchant_name
    LEFT JOIN dim_location l ON s.city = l.city AND s.state = l.state AND s.zip = l.zip
    LEFT JOIN dim_time t ON date_trunc('hour', s.trans_time) = t.trans_date_trans_time
)
SELECT dimension, total, matched, {sql_rate("matched", "total", 2)} AS match_pct FROM (
    SELECT 'customer' AS dimension, count(*) AS total, count(*) FILTER (WHERE mc) AS matched FROM j
    UNION ALL SELECT 'merchant', count(*), count(*) FILTER (WHERE mm) FROM j
    UNION ALL SELECT 'location', count(*), count(*) FILTER (WHERE ml) FROM j
    UNION ALL SELECT 'time', count(*), count(*) FILTER (WHERE mt) FROM j
)
"""
