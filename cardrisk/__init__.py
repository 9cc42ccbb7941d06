"""Card-payment fraud analytics on Spark.

The package turns raw card-transaction files into a deduplicated staging
table, a star schema (customer, merchant, location and hour dimensions plus a
transaction fact), fraud views and marts, data-quality reports, behavioural
model features, rankings, resampling, Spark ML classifiers and score
evaluation.  Every job is a DataFrame plan; nothing is collected to the
driver except small, bounded results (grid points, a few statistics).

Layout:

* ``sources``   – reading the raw files and the other input tables.
* ``functions`` – column expressions (time parsing, haversine, age, …).
* ``operators`` – reusable DataFrame operators (keep-first dedupe, global
  positions, running totals, profiling, score statistics).
* ``plans``     – the jobs themselves, each a function of
  ``(spark, data_dir, **params)`` returning a DataFrame.
* ``streaming`` – Structured Streaming ingest and hourly mart.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
