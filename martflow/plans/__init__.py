"""Runnable queries: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the landed topics as parquet: ``app_log.parquet``,
``trade_binlog.parquet`` and ``catalog_binlog.parquet``.  Report parameters
(day, range, keyword ...) are keyword arguments with documented defaults.
"""
