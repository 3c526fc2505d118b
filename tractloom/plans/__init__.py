"""Spark job definitions.

Most jobs take ``(spark, data_dir)``, read the tables under ``data_dir`` and return a DataFrame. Jobs
that write output also take ``out``, the store's root path, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that ingest raw files take their landing directories instead of ``data_dir``.

A module may have a companion ``*_sql`` module with DuckDB reference queries that the tests compare against.
"""
