"""Named queries: functions that take ``(spark, data_dir)`` and read a directory of input tables.

Queries that write data use a new scratch directory. Where a query can be expressed in SQL, an
adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
