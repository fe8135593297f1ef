"""Registering loaded folders as catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.plans.audits import table_columns_ddl
from lakehold.plans.loads import CUSTOMERS, load_table
from lakehold.sources.catalog import (
    DUPLICATES_SQL,
    create_external_table,
    recover_partitions,
    table_columns,
    table_partitions,
    table_sql,
)

TABLE_PROPERTIES = {"classification": "parquet"}


def declare_customers_table(spark: SparkSession, name: str, location: str) -> None:
    """Declare the customers table (partitioned by ``age INT``) if it does not exist."""
    create_external_table(spark, name, table_columns_ddl(CUSTOMERS), location, ["age"], TABLE_PROPERTIES)


def _fresh_table_name() -> str:
    return f"customers_{uuid.uuid4().hex[:12]}"


def create_external_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the customers table twice over a loaded folder; its declared columns."""
    _, target = load_table(spark, tables_dir, CUSTOMERS)
    name = _fresh_table_name()
    declare_customers_table(spark, name, target)
    declare_customers_table(spark, name, target)
    return table_columns(spark, name)


def recover_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the partitions of a freshly declared customers table; rows per partition."""
    _, target = load_table(spark, tables_dir, CUSTOMERS)
    name = _fresh_table_name()
    declare_customers_table(spark, name, target)
    recover_partitions(spark, name)
    recover_partitions(spark, name)
    return table_sql(spark, "SELECT age, COUNT(*) AS row_cnt FROM IDENTIFIER(:t) GROUP BY age", t=name)


def duplicate_customers_by_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate-key audit query run as SQL over the registered customers table.

    Loads customers by age, declares the catalog table, recovers its
    partitions and runs ``SELECT customer_id, COUNT(*) ... HAVING COUNT(*) > 1``
    against the table name.
    """
    _, target = load_table(spark, tables_dir, CUSTOMERS)
    name = _fresh_table_name()
    declare_customers_table(spark, name, target)
    recover_partitions(spark, name)
    return table_sql(spark, DUPLICATES_SQL.format(key="`customer_id`"), t=name)


def register_customers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows visible before and after partition recovery, and partitions registered."""
    _, target = load_table(spark, tables_dir, CUSTOMERS)
    name = _fresh_table_name()
    declare_customers_table(spark, name, target)
    declare_customers_table(spark, name, target)
    before = spark.table(name).agg(F.count(F.lit(1)).alias("rows_before")).first()["rows_before"]
    recover_partitions(spark, name)
    after = spark.table(name).agg(F.count(F.lit(1)).alias("rows_after"))
    partitions = table_partitions(spark, name).agg(F.count(F.lit(1)).alias("partitions"))
    return after.select(
        F.lit(before).cast("long").alias("rows_before"),
        "rows_after",
        partitions.scalar().alias("partitions"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the catalog jobs above.

CUSTOMERS_TABLE_COLUMNS_SQL = """
SELECT CAST(position AS INTEGER) AS position, col_name, data_type, is_partition FROM (VALUES
    (1, 'customer_id', 'string', false), (2, 'FN', 'double', false), (3, 'Active', 'double', false),
    (4, 'club_member_status', 'string', false), (5, 'fashion_news_frequency', 'string', false),
    (6, 'postal_code', 'string', false), (7, 'age', 'int', true)) AS t(position, col_name, data_type, is_partition)
"""

ROWS_PER_AGE_SQL = "SELECT age, CAST(count(*) AS BIGINT) AS row_cnt FROM customers GROUP BY age"

CUSTOMERS_TABLE_REGISTRATION_SQL = """
SELECT CAST(0 AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after,
    CAST(count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS partitions
FROM customers
"""
