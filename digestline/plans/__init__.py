"""Jobs: each reads the tables of a data folder, runs operators, writes what
the job publishes under a fresh run folder, and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters. Where the
result is fully determined, a DuckDB statement computing the same rows over
the same tables (registered as views under their table names) sits beside
the job as ``<NAME>_SQL``; the tests compare the two.
"""
