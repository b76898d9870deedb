"""Predefined queries over a directory of Parquet tables; each is a function of `(spark, data_dir)`.

Queries that run a job write its outputs to the scratch directory; use `spotgauge.jobs` or `spotgauge.streaming` to
persist them. Each `*_sql` module reimplements its sibling module's queries in DuckDB SQL as a reference for the tests.
"""
