"""Named jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding the
Parquet tables, plus keyword parameters with production defaults.
"""
