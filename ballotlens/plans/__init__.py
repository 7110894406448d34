"""Batch jobs: each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that also write files use ``settings.output_dir``, falling back to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB reference queries for the tests.
"""
