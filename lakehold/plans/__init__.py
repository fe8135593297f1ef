"""End-to-end jobs over the lake's tables.

Functions named after a job take ``(spark, tables_dir)``, where
``tables_dir`` holds the raw tables as ``<name>.parquet``, and return a
DataFrame. Jobs that write (loads, logs, moves) do so eagerly into a
fresh run folder (see :mod:`lakehold.workspace`) and return a DataFrame
that reads the written data back.
"""
