"""Batch jobs: each loads its inputs, composes operators and returns a DataFrame.

Every job takes ``(spark, inputs)``, where ``inputs`` is a folder of Parquet tables or a mapping
from table name to location. Jobs that store results also take ``output_dir``. The ``*_sql``
modules hold equivalent DuckDB reference queries, which the tests compare with the jobs' results.
"""
