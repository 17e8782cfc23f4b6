"""Whole jobs and named queries.

A query is a function ``(spark, folder) -> DataFrame`` over the Parquet tables in
``folder``; a job also writes its outputs. Check SQL for DuckDB, where a query's
result can be stated in SQL, sits beside the query as a module constant.
"""
