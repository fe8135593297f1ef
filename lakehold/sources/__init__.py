"""Readers for the lake's inputs: tables, CSV and Parquet drops, file trees, catalog tables."""

from lakehold.sources.schemas import (
    ARTICLES_SCHEMA,
    BINARY_FILE_SCHEMA,
    CUSTOMERS_SCHEMA,
    TRANSACTIONS_SCHEMA,
)
from lakehold.sources.readers import read_csv, read_parquet, read_table_file
from lakehold.sources.catalog import (
    create_external_table,
    recover_partitions,
    table_checks,
    table_sql,
    table_columns,
    table_partitions,
)

__all__ = [
    "ARTICLES_SCHEMA",
    "BINARY_FILE_SCHEMA",
    "CUSTOMERS_SCHEMA",
    "TRANSACTIONS_SCHEMA",
    "read_csv",
    "read_parquet",
    "read_table_file",
    "create_external_table",
    "recover_partitions",
    "table_checks",
    "table_sql",
    "table_columns",
    "table_partitions",
]
