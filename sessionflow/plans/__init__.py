"""Built-in queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables named in :mod:`sessionflow.sources.datasets`. Where a query can
be expressed in SQL, an adjacent ``*_SQL`` constant gives a DuckDB reference implementation, written
for clarity rather than scale. The tests compare each query with its reference SQL.
"""
