"""Predefined queries that use the default settings, each a function of `(spark, data_dir)`.

`data_dir` contains the tables defined in `gistmill.sources.tables`. Queries write any files to a
scratch folder under `spark.checkpoint.dir`; call the job in `gistmill.plans` for persistent output.

The `*_SQL` constants are equivalent DuckDB queries, which the tests use to verify the results.
"""
