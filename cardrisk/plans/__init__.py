"""The jobs: each a function of (spark, data_dir, **params) returning a DataFrame.

* ``staging``, ``star``, ``warehouse`` — raw files to staging, dimensions, fact, full load.
* ``views``, ``marts``, ``dashboard`` — fraud views, materialised marts, dashboard queries.
* ``profiling``, ``quality`` — raw-file profiles, amount statistics, data-quality checks.
* ``features``, ``preprocess``, ``selection``, ``resampling`` — model features, scaling,
  rankings, oversampling.
* ``models``, ``evaluation``, ``artifacts`` — Spark ML pipelines and scoring, score metrics,
  the stored-model report.
"""
