"""Materialised fraud marts: merchant, location, customer risk, hour and summary.

Marts keep additive partials (counts and sums) next to their ratios so later
roll-ups (for example per month from the hour mart) re-aggregate sums and
never average rates.  As with the views, the fact rows are aggregated on the
natural key first and only the mart's own dimension is joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.plans.star import StarSchema
from cardrisk.plans.views import fraud_count, half_up_div, keyed_rows, mean_2dp, rate_pct, sql_half_up, sql_mean, sql_rate


def _fraud_amount() -> Column:
    """Sum of amount over fraud rows, 0 when there is none (null amounts ignored)."""
    return F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, F.col("amount")).otherwise(F.lit(0.0))), F.lit(0.0))


def _common_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        fraud_count().alias("fraud_count"),
        F.sum("amount").alias("_total_amount"),
        _fraud_amount().alias("_fraud_amount"),
        mean_2dp("amount").alias("_avg_amount"),
    ]


def _rate() -> Column:
    return rate_pct(F.col("fraud_count"), F.col("total_transactions"), 2).alias("fraud_rate_pct")


def merchant_mart(star: StarSchema) -> DataFrame:
    agg = keyed_rows(star).groupBy("merchant").agg(
        *_common_aggs(),
        F.min("amount").alias("min_transaction_amount"),
        F.max("amount").alias("max_transaction_amount"),
        F.countDistinct("cc_num").alias("unique_customers"),
        F.countDistinct("hour_start").alias("unique_timestamps"),
        mean_2dp(F.when(F.col("is_fraud") == 1, F.col("amount"))).alias("_avg_fraud"),
    )
    dim = star.dim_merchant.withColumnRenamed("merchant_name", "merchant")
    return agg.join(dim, "merchant").select(
        "merchant_id", F.col("merchant").alias("merchant_name"), "merchant_category", "merch_lat", "merch_long",
        "total_transactions", "fraud_count", _rate(),
        F.round("_total_amount", 2).alias("total_amount"),
        F.round("_fraud_amount", 2).alias("fraud_amount"),
        F.col("_avg_amount").alias("avg_transaction_amount"),
        "min_transaction_amount", "max_transaction_amount", "unique_customers", "unique_timestamps",
        F.col("_avg_fraud").alias("avg_fraud_amount"),
    )


def location_mart(star: StarSchema) -> DataFrame:
    agg = keyed_rows(star).groupBy("city", "state", "zip").agg(
        *_common_aggs(),
        F.countDistinct("cc_num").alias("unique_customers"),
        F.countDistinct("merchant").alias("unique_merchants"),
    )
    return agg.join(star.dim_location, ["city", "state", "zip"]).select(
        "location_id", "city", "state", "zip", "lat", "long", "city_pop",
        "total_transactions", "fraud_count", _rate(),
        F.round("_total_amount", 2).alias("total_amount"),
        F.round("_fraud_amount", 2).alias("fraud_amount"),
        F.col("_avg_amount").alias("avg_transaction_amount"),
        "unique_customers", "unique_merchants",
        # Population per transaction, under the name the marts have always used.
        (half_up_div(F.col("city_pop") * 100, F.col("total_transactions")) / F.lit(100.0)).alias("transactions_per_capita"),
    )


def customer_risk_mart(star: StarSchema) -> DataFrame:
    agg = keyed_rows(star).groupBy("cc_num").agg(
        *_common_aggs(),
        F.min("amount").alias("min_transaction_amount"),
        F.max("amount").alias("max_transaction_amount"),
        F.countDistinct("merchant").alias("unique_merchants_visited"),
        F.countDistinct("city", "state", "zip").alias("unique_locations"),
        F.countDistinct("hour_start").alias("unique_transaction_times"),
        mean_2dp(F.hour("hour_start")).alias("_avg_hour"),
    )
    return agg.join(star.dim_customer, "cc_num").select(
        "customer_id", "first_name", "last_name", "gender", "state", "job",
        "total_transactions", "fraud_count", _rate(),
        F.round("_total_amount", 2).alias("total_spent"),
        F.round("_fraud_amount", 2).alias("fraud_amount"),
        F.col("_avg_amount").alias("avg_transaction_amount"),
        "min_transaction_amount", "max_transaction_amount",
        "unique_merchants_visited", "unique_locations", "unique_transaction_times",
        F.col("_avg_hour").alias("avg_transaction_hour"),
    )


def time_mart(star: StarSchema) -> DataFrame:
    agg = keyed_rows(star).groupBy("hour_start").agg(
        *_common_aggs(),
        F.countDistinct("cc_num").alias("unique_customers"),
        F.countDistinct("merchant").alias("unique_merchants"),
        F.countDistinct("city", "state", "zip").alias("unique_locations"),
    )
    dim = star.dim_time.withColumnRenamed("trans_date_trans_time", "hour_start")
    return agg.join(dim, "hour_start").select(
        "time_id", F.col("hour_start").alias("trans_date_trans_time"), "hour", "day_of_week", "day_of_week_name",
        "month", "month_name", "year", "is_weekend", "quarter",
        "total_transactions", "fraud_count", _rate(),
        F.round("_total_amount", 2).alias("total_amount"),
        F.round("_fraud_amount", 2).alias("fraud_amount"),
        F.col("_avg_amount").alias("avg_transaction_amount"),
        "unique_customers", "unique_merchants", "unique_locations",
    )


def summary_mart(star: StarSchema) -> DataFrame:
    agg = keyed_rows(star).agg(
        *_common_aggs(),
        F.countDistinct("cc_num").alias("unique_customers"),
        F.countDistinct("merchant").alias("unique_merchants"),
        F.countDistinct("city", "state", "zip").alias("unique_locations"),
        F.max("amount").alias("max_transaction_amount"),
        F.min("amount").alias("min_transaction_amount"),
        F.countDistinct("hour_start").alias("unique_timestamps"),
    )
    return agg.select(
        F.lit("All").alias("dimension"), F.lit("All").alias("dimension_value"),
        "total_transactions", "fraud_count", _rate(),
        F.round("_total_amount", 2).alias("total_amount"),
        F.round("_fraud_amount", 2).alias("fraud_amount"),
        F.col("_avg_amount").alias("avg_transaction_amount"),
        "unique_customers", "unique_merchants", "unique_locations",
        "max_transaction_amount", "min_transaction_amount", "unique_timestamps",
    )


#: The dimension whose rows each mart describes; None for the one-row summary.
MART_DIMENSIONS = {
    "dm_merchant_fraud": "dim_merchant",
    "dm_location_fraud": "dim_location",
    "dm_customer_risk": "dim_customer",
    "dm_time_fraud": "dim_time",
    "dm_fraud_summary": None,
}

MART_BUILDERS = {
    "dm_merchant_fraud": merchant_mart,
    "dm_location_fraud": location_mart,
    "dm_customer_risk": customer_risk_mart,
    "dm_time_fraud": time_mart,
    "dm_fraud_summary": summary_mart,
}


# DuckDB statements of the marts (after STAGING_SQL_CTE + STAR_SQL_CTE), test oracles.
_COMMON_SQL = f"""
       count(*) AS total_transactions, count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_count,
       {sql_rate("count(*) FILTER (WHERE f.is_fraud = 1)", "count(*)", 2)} AS fraud_rate_pct,
       round(sum(f.amount), 2) AS {{total}},
       round(coalesce(sum(CASE WHEN f.is_fraud = 1 THEN f.amount ELSE 0 END), 0), 2) AS fraud_amount,
       {sql_mean("f.amount")} AS avg_transaction_amount"""

DM_MERCHANT_FRAUD_SQL = f"""
SELECT m.merchant_id, m.merchant_name, m.merchant_category, m.merch_lat, m.merch_long,
{_COMMON_SQL.format(total="total_amount")},
       min(f.amount) AS min_transaction_amount, max(f.amount) AS max_transaction_amount,
       count(DISTINCT f.customer_id) AS unique_customers, count(DISTINCT f.time_id) AS unique_timestamps,
       {sql_mean("CASE WHEN f.is_fraud = 1 THEN f.amount END")} AS avg_fraud_amount
FROM fact f JOIN dim_merchant m USING (merchant_id)
GROUP BY ALL
"""

DM_LOCATION_FRAUD_SQL = f"""
SELECT *, ({sql_half_up('city_pop * 100', 'total_transactions')}) / 100.0 AS transactions_per_capita FROM (
SELECT l.location_id, l.city, l.state, l.zip, l.lat, l.long, l.city_pop,
{_COMMON_SQL.format(total="total_amount")},
       count(DISTINCT f.customer_id) AS unique_customers, count(DISTINCT f.merchant_id) AS unique_merchants
FROM fact f JOIN dim_location l USING (location_id)
GROUP BY ALL)
"""

DM_CUSTOMER_RISK_SQL = f"""
SELECT c.customer_id, c.first_name, c.last_name, c.gender, c.state, c.job,
{_COMMON_SQL.format(total="total_spent")},
       min(f.amount) AS min_transaction_amount, max(f.amount) AS max_transaction_amount,
       count(DISTINCT f.merchant_id) AS unique_merchants_visited, count(DISTINCT f.location_id) AS unique_locations,
       count(DISTINCT f.time_id) AS unique_transaction_times, {sql_mean("t.hour")} AS avg_transaction_hour
FROM fact f JOIN dim_customer c USING (customer_id) JOIN dim_time t USING (time_id)
GROUP BY ALL
"""

DM_TIME_FRAUD_SQL = f"""
SELECT t.time_id, t.trans_date_trans_time, t.hour, t.day_of_week, t.day_of_week_name, t.month, t.month_name,
       t.year, t.is_weekend, t.quarter,
{_COMMON_SQL.format(total="total_amount")},
       count(DISTINCT f.customer_id) AS unique_customers, count(DISTINCT f.merchant_id) AS unique_merchants,
       count(DISTINCT f.location_id) AS unique_locations
FROM fact f JOIN dim_time t USING (time_id)
GROUP BY ALL
"""

DM_FRAUD_SUMMARY_SQL = f"""
SELECT 'All' AS dimension, 'All' AS dimension_value,
{_COMMON_SQL.format(total="total_amount")},
       count(DISTINCT f.customer_id) AS unique_customers, count(DISTINCT f.merchant_id) AS unique_merchants,
       count(DISTINCT f.location_id) AS unique_locations, max(f.amount) AS max_transaction_amount,
       min(f.amount) AS min_transaction_amount, count(DISTINCT f.time_id) AS unique_timestamps
FROM fact f
"""
