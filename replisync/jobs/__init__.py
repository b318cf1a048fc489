"""Runnable jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns its result as a DataFrame.  The
``*_SQL`` constants beside some jobs state the same result in plain SQL over
those tables; the test suite runs them on DuckDB as an independent check.
"""
