"""Preconfigured job runs. Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` per table. A plan that writes output creates a new directory under
``spark.checkpoint.dir`` and returns the data read back from it. Each ``*_sql`` module defines the expected
results of the corresponding plans in DuckDB SQL; the tests compare the two.
"""
