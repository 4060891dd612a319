"""Predefined queries with default settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables as ``<name>.parquet``. A query that runs a job writes the job's output
to a new directory under ``spark.checkpoint.dir``. Each ``<module>_sql`` provides reference DuckDB SQL for
``<module>``, which the tests use to compute the expected results.
"""
