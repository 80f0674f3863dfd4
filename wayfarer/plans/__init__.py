"""Runnable jobs: each reads named tables under a root folder and returns a DataFrame.

Every job takes ``(spark, root)``; parameters default to the values the reports use.
Constants ending in ``_SQL`` state, for DuckDB over the same tables, what a job returns;
the tests compare the two.
"""
