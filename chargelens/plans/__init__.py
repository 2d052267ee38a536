"""Predefined jobs that run on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs never modify their inputs. Those that write use scratch storage and return the data read back.
Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, used as a reference in tests.
"""
