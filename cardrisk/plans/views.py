"""Fraud views over the star: per merchant, location, cardholder, hour and overall.

Each view aggregates the fact rows on its natural key first (partial
aggregation on the map side, so a hot merchant or card is combined before the
shuffle) and only then joins its one dimension to the aggregated keys, which
attaches the surrogate id and attributes.  A view never needs the other three
dimensions or the fact's four-way join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import hour_start
from cardrisk.plans.star import StarSchema, fact_rows
from cardrisk.plans.stored import stored_star

VIEW_NAMES = [
    "vw_fraud_by_merchant",
    "vw_fraud_by_location",
    "vw_fraud_by_customer",
    "vw_fraud_by_time",
    "vw_fraud_summary",
]


def fraud_count() -> Column:
    """Rows labelled fraud (a null label is not fraud)."""
    return F.count_if(F.col("is_fraud") == 1)


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """Integer numerator / denominator rounded half away from zero, in exact integer arithmetic.

    Rounding a floating quotient can land on either side of a half depending on
    how the sum behind it was accumulated; whole numbers divide exactly.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    x = (F.lit(2) * F.abs(n) + d).cast("decimal(38,0)")
    y = (F.lit(2) * d).cast("decimal(38,0)")
    quotient = ((x - F.pmod(x, y)) / y).cast("long")  # x - (x mod y) is a multiple of y
    return F.when(d != 0, F.signum(n).cast("long") * quotient)


def rate_pct(numerator: Column, denominator: Column, digits: int) -> Column:
    """``round(100 * numerator / denominator, digits)``, half up, exactly (integer counts)."""
    scale = 10**digits
    return half_up_div(numerator.cast("long") * F.lit(100 * scale), denominator) / F.lit(float(scale))


def mean_2dp(value: Column | str) -> Column:
    """Mean of a cent-valued column rounded to 2 decimals, half up, from the exact cent sum."""
    v = F.col(value) if isinstance(value, str) else value
    # Cent values are within a rounding error of an integer, so floor(x + 0.5) is exact
    # (and cheaper per row than a decimal round).
    cents = F.sum(F.floor(v * 100 + 0.5).cast("long"))
    return half_up_div(cents, F.count(v)) / F.lit(100.0)


def sql_half_up(num: str, den: str) -> str:
    """SQL text of ``half_up_div`` (for the DuckDB statements used as test oracles)."""
    return f"CASE WHEN ({den}) <> 0 THEN sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))) END"


def sql_rate(num: str, den: str, digits: int) -> str:
    return f"(({sql_half_up(f'({num}) * {100 * 10**digits}', den)}) / {float(10**digits)})"


def sql_mean(col: str) -> str:
    return f"(({sql_half_up(f'sum(CAST(round(({col}) * 100) AS BIGINT))', f'count({col})')}) / 100.0)"


def keyed_rows(star: StarSchema) -> DataFrame:
    """Fact rows with their natural keys: the staging rows whose keys are all present.

    Every such row resolves to each dimension and each natural key maps to one
    surrogate id, so aggregating on natural keys and attaching the ids of the
    aggregated keys equals aggregating the fact on its ids, without the fact's
    four-way join.
    """
    return fact_rows(star.staging).select(
        "cc_num", "merchant", "city", "state", "zip", hour_start("trans_time").alias("hour_start"),
        F.col("amt").alias("amount"), "is_fraud",
    )


def fraud_by_merchant(star: StarSchema) -> DataFrame:
    agg = keyed_rows(star).groupBy("merchant").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        fraud_count().alias("fraud_count"),
        F.sum("amount").alias("total_amount"),
        mean_2dp("amount").alias("_avg"),
        F.countDistinct("cc_num").alias("unique_customers"),
    )
    dim = star.dim_merchant.withColumnRenamed("merchant_name", "merchant")
    return agg.join(dim, "merchant").select(
        "merchant_id", F.col("merchant").alias("merchant_name"), "merchant_category", "total_transactions",
        "fraud_count", rate_pct(F.col("fraud_count"), F.col("total_transactions"), 4).alias("fraud_rate"),
        "total_amount", F.col("_avg").alias("avg_amount"), "unique_customers",
    )


def fraud_by_location(star: StarSchema) -> DataFrame:
    agg = keyed_rows(star).groupBy("city", "state", "zip").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        fraud_count().alias("fraud_count"),
        F.sum("amount").alias("total_amount"),
    )
    return agg.join(star.dim_location, ["city", "state", "zip"]).select(
        "location_id", "city", "state", "zip", "total_transactions", "fraud_count",
        rate_pct(F.col("fraud_count"), F.col("total_transactions"), 4).alias("fraud_rate"),
        "total_amount", "city_pop",
    )


def _customer_view(agg: DataFrame, dim_customer: DataFrame, key: str) -> DataFrame:
    return agg.filter(F.col("fraud_count") > 0).join(dim_customer, key).select(
        "customer_id", "first_name", "last_name", "state", "transaction_count", "fraud_count",
        rate_pct(F.col("fraud_count"), F.col("transaction_count"), 4).alias("fraud_rate"),
        F.col("_avg").alias("avg_amount"), "max_fraud_prob",
    )


def fraud_by_customer(star: StarSchema) -> DataFrame:
    agg = keyed_rows(star).groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        fraud_count().alias("fraud_count"),
        mean_2dp("amount").alias("_avg"),
        # The fact loads fraud_probability as 0.0; fraud_by_customer_from_fact reads a backfilled fact.
        F.max(F.lit(0.0)).alias("max_fraud_prob"),
    )
    return _customer_view(agg, star.dim_customer, "cc_num")


def fraud_by_customer_from_fact(star: StarSchema) -> DataFrame:
    """The customer view over the written fact (after a probability backfill)."""
    agg = star.fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        fraud_count().alias("fraud_count"),
        mean_2dp("amount").alias("_avg"),
        F.max("fraud_probability").alias("max_fraud_prob"),
    )
    return _customer_view(agg, star.dim_customer, "customer_id")


def fraud_by_time(star: StarSchema) -> DataFrame:
    agg = keyed_rows(star).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        fraud_count().alias("fraud_count"),
        mean_2dp("amount").alias("_avg"),
    )
    dim = star.dim_time.withColumnRenamed("trans_date_trans_time", "hour_start")
    return agg.join(dim, "hour_start").select(
        "time_id", F.col("hour_start").alias("trans_date_trans_time"), "hour", "day_of_week_name", "month",
        "total_transactions", "fraud_count",
        rate_pct(F.col("fraud_count"), F.col("total_transactions"), 4).alias("fraud_rate"),
        F.col("_avg").alias("avg_amount"), "is_weekend",
    )


def fraud_summary(star: StarSchema) -> DataFrame:
    return keyed_rows(star).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        fraud_count().alias("total_fraud_count"),
        F.sum("amount").alias("total_amount"),
        mean_2dp("amount").alias("_avg"),
        F.max("amount").alias("_max"),
        F.countDistinct("cc_num").alias("unique_customers"),
        F.countDistinct("merchant").alias("unique_merchants"),
        F.countDistinct("city", "state", "zip").alias("unique_locations"),
    ).select(
        "total_transactions", "total_fraud_count",
        rate_pct(F.col("total_fraud_count"), F.col("total_transactions"), 4).alias("overall_fraud_rate"),
        "total_amount", F.col("_avg").alias("avg_amount"), F.round("_max", 2).alias("max_amount"),
        "unique_customers", "unique_merchants", "unique_locations",
    )


VIEW_DIMENSIONS = {
    "vw_fraud_by_merchant": ["dim_merchant"],
    "vw_fraud_by_location": ["dim_location"],
    "vw_fraud_by_customer": ["dim_customer"],
    "vw_fraud_by_time": ["dim_time"],
    "vw_fraud_summary": [],
}

VIEW_BUILDERS = {
    "vw_fraud_by_merchant": fraud_by_merchant,
    "vw_fraud_by_location": fraud_by_location,
    "vw_fraud_by_customer": fraud_by_customer,
    "vw_fraud_by_time": fraud_by_time,
    "vw_fraud_summary": fraud_summary,
}


def publish_views(star: StarSchema) -> dict[str, DataFrame]:
    """Register the five views as temporary views under their names."""
    out = {}
    for name, build in VIEW_BUILDERS.items():
        df = build(star)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


def _view_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = VIEW_BUILDERS[name](stored_star(spark, data_dir, VIEW_DIMENSIONS[name]))
    df.createOrReplaceTempView(name)
    return spark.table(name)


def vw_fraud_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: transactions, fraud count and rate, amounts, distinct cardholders."""
    return _view_job(spark, data_dir, "vw_fraud_by_merchant")


def vw_fraud_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: transactions, fraud count and rate, total amount, population."""
    return _view_job(spark, data_dir, "vw_fraud_by_location")


def vw_fraud_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cardholder with at least one fraud: counts, rate, mean amount, top probability."""
    return _view_job(spark, data_dir, "vw_fraud_by_customer")


def vw_fraud_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction hour with calendar attributes: counts, rate, mean amount."""
    return _view_job(spark, data_dir, "vw_fraud_by_time")


def vw_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row over all fact rows: counts, rate, amounts, distinct keys."""
    return _view_job(spark, data_dir, "vw_fraud_summary")


# DuckDB statements of the views (after STAGING_SQL_CTE + STAR_SQL_CTE), test oracles.
VW_FRAUD_BY_MERCHANT_SQL = f"""
SELECT m.merchant_id, m.merchant_name, m.merchant_category,
       count(*) AS total_transactions, count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_count,
       {sql_rate("count(*) FILTER (WHERE f.is_fraud = 1)", "count(*)", 4)} AS fraud_rate,
       sum(f.amount) AS total_amount, {sql_mean("f.amount")} AS avg_amount,
       count(DISTINCT f.customer_id) AS unique_customers
FROM fact f JOIN dim_merchant m USING (merchant_id)
GROUP BY ALL
"""

VW_FRAUD_BY_LOCATION_SQL = f"""
SELECT l.location_id, l.city, l.state, l.zip,
       count(*) AS total_transactions, count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_count,
       {sql_rate("count(*) FILTER (WHERE f.is_fraud = 1)", "count(*)", 4)} AS fraud_rate,
       sum(f.amount) AS total_amount, l.city_pop
FROM fact f JOIN dim_location l USING (location_id)
GROUP BY ALL
"""

VW_FRAUD_BY_CUSTOMER_SQL = f"""
SELECT c.customer_id, c.first_name, c.last_name, c.state,
       count(*) AS transaction_count, count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_count,
       {sql_rate("count(*) FILTER (WHERE f.is_fraud = 1)", "count(*)", 4)} AS fraud_rate,
       {sql_mean("f.amount")} AS avg_amount, max(f.fraud_probability) AS max_fraud_prob
FROM fact f JOIN dim_customer c USING (customer_id)
GROUP BY ALL
HAVING count(*) FILTER (WHERE f.is_fraud = 1) > 0
"""

VW_FRAUD_BY_TIME_SQL = f"""
SELECT t.time_id, t.trans_date_trans_time, t.hour, t.day_of_week_name, t.month,
       count(*) AS total_transactions, count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_count,
       {sql_rate("count(*) FILTER (WHERE f.is_fraud = 1)", "count(*)", 4)} AS fraud_rate,
       {sql_mean("f.amount")} AS avg_amount, t.is_weekend
FROM fact f JOIN dim_time t USING (time_id)
GROUP BY ALL
"""

VW_FRAUD_SUMMARY_SQL = f"""
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud = 1) AS total_fraud_count,
       {sql_rate("count(*) FILTER (WHERE is_fraud = 1)", "count(*)", 4)} AS overall_fraud_rate,
       sum(amount) AS total_amount, {sql_mean("amount")} AS avg_amount, round(max(amount), 2) AS max_amount,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT merchant_id) AS unique_merchants,
       count(DISTINCT location_id) AS unique_locations
FROM fact
"""
