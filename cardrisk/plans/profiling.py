"""Profiling of the raw files and of staging amounts.

Raw-file profiles run over the lines exactly as they arrived (repeats
included, nothing parsed); amount statistics run over deduplicated staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.operators import sample
from cardrisk.operators.profile import constant_flags, distinct_counts, exact_quantiles, null_counts
from cardrisk.plans.staging import STAGING_COLUMNS
from cardrisk.plans.stored import stored_staging
from cardrisk.sources.raw import RAW_LINE_COLUMNS, raw_lines

HIGH_CARDINALITY_PCT = 30.0


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_lines(spark, data_dir)


def missing_table(lines: DataFrame) -> DataFrame:
    counts = null_counts(lines, RAW_LINE_COLUMNS)
    return counts.filter(F.col("missing") > 0).select(
        "column_name", "missing", (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("pct")
    )


def cardinality_table(lines: DataFrame) -> DataFrame:
    counts = distinct_counts(lines, RAW_LINE_COLUMNS)
    pct = F.lit(100.0) * F.col("n_unique") / F.col("rows")
    return counts.select(
        "column_name", "n_unique", pct.alias("unique_pct"), (pct > HIGH_CARDINALITY_PCT).alias("high_cardinality")
    )


def constant_table(lines: DataFrame) -> DataFrame:
    return constant_flags(lines, RAW_LINE_COLUMNS).filter("constant").select("column_name")


def summary_table(lines: DataFrame) -> DataFrame:
    missing = sum((F.col(c).isNull().cast("long") for c in RAW_LINE_COLUMNS), F.lit(0).cast("long"))
    return lines.groupBy(F.col("data_split").alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(RAW_LINE_COLUMNS)).alias("columns"),
        F.avg("is_fraud").alias("fraud_ratio"),
        F.sum(missing).alias("missing_cells"),
    )


def duplicate_table(lines: DataFrame) -> DataFrame:
    """Repeated lines and repeated numbers per file and over both, from two aggregations."""
    in_train = F.count_if(F.col("data_split") == "train")
    in_test = F.count_if(F.col("data_split") == "test")
    by_line = lines.groupBy(*RAW_LINE_COLUMNS).agg(in_train.alias("a"), in_test.alias("b"))
    by_key = lines.groupBy("trans_num").agg(in_train.alias("a"), in_test.alias("b"))

    def extra(c):
        return F.sum(F.greatest(F.col(c) - 1, F.lit(0)))

    lines_row = by_line.agg(
        F.sum("a").alias("rows_train"), F.sum("b").alias("rows_test"),
        extra("a").alias("dup_train"), extra("b").alias("dup_test"),
        F.sum(F.col("a") + F.col("b") - 1).alias("dup_all"),
    )
    keys_row = by_key.agg(
        extra("a").alias("key_train"), extra("b").alias("key_test"),
        F.sum(F.col("a") + F.col("b") - 1).alias("key_all"),
    )
    scopes = ("train", "test", "all")
    line_part = lines_row.select(F.explode(F.array(
        F.struct(F.lit("train").alias("scope"), F.col("rows_train").alias("rows"), F.col("dup_train").alias("d")),
        F.struct(F.lit("test").alias("scope"), F.col("rows_test").alias("rows"), F.col("dup_test").alias("d")),
        F.struct(F.lit("all").alias("scope"), (F.col("rows_train") + F.col("rows_test")).alias("rows"),
                 F.col("dup_all").alias("d")),
    )).alias("s")).select("s.scope", "s.rows", F.col("s.d").alias("duplicate_rows"),
                          F.lit(None).cast("long").alias("duplicate_keys"))
    key_part = keys_row.select(F.explode(F.array(*[
        F.struct(F.lit(sc).alias("scope"), F.col(f"key_{sc}").alias("k")) for sc in scopes
    ])).alias("s")).select("s.scope", F.lit(None).cast("long").alias("rows"),
                           F.lit(None).cast("long").alias("duplicate_rows"), F.col("s.k").alias("duplicate_keys"))
    # Two three-row results folded together by scope (no join needed).
    return line_part.unionByName(key_part).groupBy("scope").agg(
        F.max("rows").alias("rows"), F.max("duplicate_rows").alias("duplicate_rows"),
        F.max("duplicate_keys").alias("duplicate_keys"),
    )


def label_table(lines: DataFrame) -> DataFrame:
    counts = lines.groupBy(F.col("data_split").alias("split"), "is_fraud").agg(F.count(F.lit(1)).alias("n"))
    # A few rows per split: the window is bounded by the number of label values.
    split = Window.partitionBy("split")
    zero = F.sum(F.when(F.col("is_fraud") == 0, F.col("n")).otherwise(0)).over(split)
    one = F.sum(F.when(F.col("is_fraud") == 1, F.col("n")).otherwise(0)).over(split)
    return counts.select(
        "split", "is_fraud", "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(split)).alias("pct"),
        (zero / (one + F.lit(1e-6))).alias("imbalance_ratio"),
    )


def labelled_amounts(staging: DataFrame) -> DataFrame:
    return staging.filter(F.col("is_fraud").isNotNull() & F.col("amt").isNotNull()).select("is_fraud", "amt")


def describe_by_label(staging: DataFrame) -> DataFrame:
    rows = labelled_amounts(staging)
    moments = rows.groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("count"), F.avg("amt").alias("mean"), F.stddev_samp("amt").alias("std"),
        F.min("amt").alias("min"), F.max("amt").alias("max"),
    )
    q = exact_quantiles(rows, ["is_fraud"], "amt", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return moments.join(q.drop("n"), "is_fraud").select(
        "is_fraud", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def box_summary(staging: DataFrame) -> DataFrame:
    rows = labelled_amounts(staging)
    q = exact_quantiles(rows, ["is_fraud"], "amt", {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99})
    fences = q.select(
        "is_fraud", "q1", "median", "q3", "p99", (F.col("q3") - F.col("q1")).alias("iqr"),
    ).withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr"))
    # One row per label value: a tiny side joined to the rows.
    joined = rows.join(F.broadcast(fences.select("is_fraud", "_lo", "_hi")), "is_fraud")
    whiskers = joined.groupBy("is_fraud").agg(
        F.min(F.when(F.col("amt") >= F.col("_lo"), F.col("amt"))).alias("lower_whisker"),
        F.max(F.when(F.col("amt") <= F.col("_hi"), F.col("amt"))).alias("upper_whisker"),
        F.count_if((F.col("amt") < F.col("_lo")) | (F.col("amt") > F.col("_hi"))).alias("outliers"),
    )
    return fences.join(whiskers, "is_fraud").select(
        "is_fraud", "q1", "median", "q3", "p99", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def histogram_density(staging: DataFrame, bins: int = 50) -> DataFrame:
    rows = labelled_amounts(staging)
    # Global range as scalar subqueries: computed once, then used as constants.
    lo = rows.agg(F.min("amt")).scalar()
    hi = rows.agg(F.max("amt")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col("amt") - lo) / width).cast("int")
    binned = rows.select(
        "is_fraud",
        F.when(width == 0, F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).alias("bin"),
    )
    counts = binned.groupBy("is_fraud", "bin").agg(F.count(F.lit(1)).alias("n"))
    per_label = rows.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("label_rows"))
    grid = per_label.select("is_fraud", "label_rows", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["is_fraud", "bin"], "left").fillna(0, subset=["n"])
    start = lo + F.col("bin") * width
    end = lo + (F.col("bin") + 1) * width
    return out.select(
        "is_fraud", "bin", start.alias("bin_start"), end.alias("bin_end"), "n",
        F.when(width == 0, F.lit(None).cast("double"))
        .otherwise(F.col("n") / (F.col("label_rows") * width)).alias("density"),
    )


def hour_label_table(staging: DataFrame) -> DataFrame:
    rows = staging.filter(F.col("trans_time").isNotNull() & F.col("is_fraud").isNotNull())
    return rows.groupBy(F.hour("trans_time").alias("hour"), "is_fraud").agg(F.count(F.lit(1)).alias("n"))


def sample_rows(staging: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by (trans_num, seed)."""
    u = F.xxhash64(F.col("trans_num"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    return staging.filter(u < F.lit(float(fraction))).select(*STAGING_COLUMNS)


def approx_amount_percentiles(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = labelled_amounts(staging)
    q = F.percentile_approx("amt", [0.25, 0.5, 0.75, 0.99], accuracy)
    return rows.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "is_fraud", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]
    )


# --- jobs ------------------------------------------------------------------------------------


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage per raw column that has nulls."""
    return missing_table(_lines(spark, data_dir))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, uniqueness percentage and high-cardinality flag per raw column."""
    return cardinality_table(_lines(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns holding at most one value (null counting as a value)."""
    return constant_table(_lines(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, fraud share and missing cells per raw file."""
    return summary_table(_lines(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated lines and repeated transaction numbers per file and overall."""
    return duplicate_table(_lines(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label value per file, with the imbalance ratio."""
    return label_table(_lines(spark, data_dir))


def amount_describe_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of amount per label."""
    return describe_by_label(stored_staging(spark, data_dir))


def amount_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 99th percentile, whiskers and outlier count of amount per label."""
    return box_summary(stored_staging(spark, data_dir))


def amount_histogram_density(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width amount histogram per label, normalised to density, empty bins kept."""
    return histogram_density(stored_staging(spark, data_dir), bins)


def hour_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per hour of day and label."""
    return hour_label_table(stored_staging(spark, data_dir))


def sample_transactions(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Reproducible independent sample of staging rows."""
    return sample_rows(stored_staging(spark, data_dir), fraction, seed)


def fixed_size_sample(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Reproducible random sample of exactly n staging rows."""
    return sample.fixed_size_sample(stored_staging(spark, data_dir), "trans_num", n, seed)


def amount_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quartiles and 99th percentile per label (rank error well under 1 %)."""
    return approx_amount_percentiles(stored_staging(spark, data_dir))


# DuckDB statements, test oracles (raw_lines is the union of both files with data_split).
RAW_LINES_SQL_CTE = """
WITH raw_lines AS (
    SELECT *, 'train' AS data_split FROM tx_train_file
    UNION ALL SELECT *, 'test' AS data_split FROM tx_test_file
)
"""

DATASET_SUMMARY_SQL = RAW_LINES_SQL_CTE + """
SELECT data_split AS split, count(*) AS rows, 23 AS columns, avg(is_fraud) AS fraud_ratio,
       sum((trans_num IS NULL)::INT + (trans_date_trans_time IS NULL)::INT + (cc_num IS NULL)::INT
         + (merchant IS NULL)::INT + (category IS NULL)::INT + (amt IS NULL)::INT + ("first" IS NULL)::INT
         + ("last" IS NULL)::INT + (gender IS NULL)::INT + (street IS NULL)::INT + (city IS NULL)::INT
         + (state IS NULL)::INT + (zip IS NULL)::INT + (lat IS NULL)::INT + (long IS NULL)::INT
         + (city_pop IS NULL)::INT + (job IS NULL)::INT + (dob IS NULL)::INT + (unix_time IS NULL)::INT
         + (merch_lat IS NULL)::INT + (merch_long IS NULL)::INT + (is_fraud IS NULL)::INT
         + (ingested_at IS NULL)::INT) AS missing_cells
FROM raw_lines GROUP BY 1
"""

DUPLICATE_COUNTS_SQL = RAW_LINES_SQL_CTE + """
SELECT 'train' AS scope, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tx_train_file)) AS duplicate_rows,
       count(*) - count(DISTINCT trans_num) AS duplicate_keys
FROM tx_train_file
UNION ALL
SELECT 'test', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tx_test_file)),
       count(*) - count(DISTINCT trans_num) FROM tx_test_file
UNION ALL
SELECT 'all', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (data_split) FROM raw_lines)),
       count(*) - count(DISTINCT trans_num) FROM raw_lines
"""

LABEL_DISTRIBUTION_SQL = RAW_LINES_SQL_CTE + """
, c AS (SELECT data_split AS split, is_fraud, count(*) AS n FROM raw_lines GROUP BY ALL)
SELECT split, is_fraud, n, 100.0 * n / sum(n) OVER (PARTITION BY split) AS pct,
       sum(CASE WHEN is_fraud = 0 THEN n ELSE 0 END) OVER (PARTITION BY split)
         / (sum(CASE WHEN is_fraud = 1 THEN n ELSE 0 END) OVER (PARTITION BY split) + 1e-6) AS imbalance_ratio
FROM c
"""

AMOUNT_DESCRIBE_BY_LABEL_SQL = """
SELECT is_fraud, count(*) AS count, avg(amt) AS mean, stddev_samp(amt) AS std, min(amt) AS min,
       quantile_cont(amt, 0.25) AS p25, quantile_cont(amt, 0.5) AS p50, quantile_cont(amt, 0.75) AS p75,
       max(amt) AS max
FROM staging WHERE is_fraud IS NOT NULL AND amt IS NOT NULL GROUP BY 1
"""

AMOUNT_BOX_SUMMARY_SQL = """
, r AS (SELECT is_fraud, amt FROM staging WHERE is_fraud IS NOT NULL AND amt IS NOT NULL),
q AS (SELECT is_fraud, quantile_cont(amt, 0.25) AS q1, quantile_cont(amt, 0.5) AS median,
             quantile_cont(amt, 0.75) AS q3, quantile_cont(amt, 0.99) AS p99 FROM r GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.is_fraud, q1, median, q3, p99, iqr,
       min(amt) FILTER (WHERE amt >= lo) AS lower_whisker, max(amt) FILTER (WHERE amt <= hi) AS upper_whisker,
       count(*) FILTER (WHERE amt < lo OR amt > hi) AS outliers
FROM f JOIN r USING (is_fraud) GROUP BY ALL
"""

HOUR_LABEL_COUNTS_SQL = """
SELECT CAST(hour(trans_time) AS INTEGER) AS hour, is_fraud, count(*) AS n
FROM staging WHERE trans_time IS NOT NULL AND is_fraud IS NOT NULL GROUP BY ALL
"""


def _per_column_sql(select_for_column, columns) -> str:
    return "\nUNION ALL\n".join(select_for_column(c) for c in columns)


MISSING_PROFILE_SQL = RAW_LINES_SQL_CTE + "SELECT * FROM (\n" + _per_column_sql(
    lambda c: f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS missing, "
    f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS pct FROM raw_lines",
    RAW_LINE_COLUMNS,
) + "\n) WHERE missing > 0"

CARDINALITY_PROFILE_SQL = RAW_LINES_SQL_CTE + "SELECT column_name, n_unique, 100.0 * n_unique / n AS unique_pct, 100.0 * n_unique / n > 30 AS high_cardinality FROM (\n" + _per_column_sql(
    lambda c: f"SELECT '{c}' AS column_name, count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) AS n_unique, "
    f"count(*) AS n FROM raw_lines",
    RAW_LINE_COLUMNS,
) + "\n)"

CONSTANT_COLUMNS_SQL = RAW_LINES_SQL_CTE + "SELECT column_name FROM (\n" + _per_column_sql(
    lambda c: f"SELECT '{c}' AS column_name, count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) AS k FROM raw_lines",
    RAW_LINE_COLUMNS,
) + "\n) WHERE k <= 1"

AMOUNT_HISTOGRAM_DENSITY_SQL = """
, r AS (SELECT is_fraud, amt FROM staging WHERE is_fraud IS NOT NULL AND amt IS NOT NULL),
s AS (SELECT min(amt) AS lo, max(amt) AS hi, (max(amt) - min(amt)) / 50.0 AS w FROM r),
b AS (SELECT is_fraud, CASE WHEN w = 0 THEN 0 ELSE least(CAST(floor((amt - lo) / w) AS INTEGER), 49) END AS bin FROM r, s),
labels AS (SELECT is_fraud, count(*) AS label_rows FROM r GROUP BY 1),
grid AS (SELECT is_fraud, label_rows, CAST(i AS INTEGER) AS bin FROM labels, range(0, 50) t(i)),
counts AS (SELECT is_fraud, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT g.is_fraud, g.bin, lo + g.bin * w AS bin_start, lo + (g.bin + 1) * w AS bin_end, coalesce(c.n, 0) AS n,
       CASE WHEN w = 0 THEN NULL ELSE coalesce(c.n, 0) / (g.label_rows * w) END AS density
FROM grid g CROSS JOIN s LEFT JOIN counts c ON c.is_fraud = g.is_fraud AND c.bin = g.bin
"""
