"""Predefined queries over a *data directory* containing the service desk tables as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write results use a
new temporary workspace, so calls are independent. To persist results, run the jobs in
``caseflow.plans`` and ``caseflow.streaming`` against your own workspace.

Intermediate tables are deleted as soon as a query has written its result.
"""
