"""Whole jobs: each reads the tables of a folder and returns one result DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input
tables as ``<name>.parquet``. Jobs whose result can be stated in SQL carry that
SQL (DuckDB dialect, over views named like the tables) as a module constant,
used by the test suite as an independent statement of the result.
"""
