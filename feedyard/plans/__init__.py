"""Query plans: each module reads stored tables and returns a DataFrame.

A plan has two layers: a transform of DataFrames (``daily_stats(silver)``)
and a runner that reads the tables below a folder (``run_daily_stats(spark,
tables_dir)``).  SQL constants beside a plan state the same result for DuckDB
and serve as independent checks.
"""
