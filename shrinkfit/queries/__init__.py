"""Entry points that run each job with default settings, given a session and a folder of the service's Parquet tables.

Queries that write tables use a new output folder under `spark.checkpoint.dir`; call the job in `plans` or
`streaming` directly to choose the folder. Constants ending in `_SQL` hold the equivalent DuckDB reference queries,
which the tests compare against the Spark results.
"""
