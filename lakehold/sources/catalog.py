"""Catalog tables over partitioned Parquet folders.

A table is declared over an existing folder with ``CREATE TABLE IF NOT
EXISTS ... USING parquet PARTITIONED BY ... LOCATION``; a repeated
declaration is a no-op. Partition folders written after the declaration
stay invisible until :func:`recover_partitions` registers them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_external_table(
    spark: SparkSession,
    name: str,
    columns_ddl: str,
    location: str,
    partition_by: Sequence[str] = (),
    properties: dict[str, str] | None = None,
) -> None:
    """Declare ``name`` over Parquet files at ``location`` unless it exists."""
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    location_literal = location.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns_ddl}) USING parquet"
        f"{parts} LOCATION '{location_literal}'{props}"
    )


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register the partition folders found under the table's location."""
    spark.catalog.recoverPartitions(name)


def table_partitions(spark: SparkSession, name: str) -> DataFrame:
    """The registered partitions of ``name`` (one ``partition`` text row each)."""
    return spark.sql(f"SHOW PARTITIONS {_quote(name)}")


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """Declared columns of ``name``: position, col_name, data_type, is_partition.

    Column metadata is small and comes from the catalog.
    """
    cols = spark.catalog.listColumns(name)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    schema = "position int, col_name string, data_type string, is_partition boolean"
    return spark.createDataFrame(rows, schema).withColumn("position", F.col("position").cast("int"))


def table_sql(spark: SparkSession, query: str, **tables: str) -> DataFrame:
    """Run SQL over named catalog tables, passed as ``IDENTIFIER(:name)`` parameters.

    For example ``table_sql(spark, "SELECT COUNT(*) AS partition_cnt FROM
    IDENTIFIER(:t)", t="sales.customers")``. Table names are bound as
    parameters, never pasted into the text.
    """
    return spark.sql(query, args=dict(tables))


ROW_COUNT_SQL = "SELECT COUNT(*) AS {alias} FROM IDENTIFIER(:t)"
DUPLICATES_SQL = (
    "SELECT {key}, COUNT(*) AS duplication_cnt FROM IDENTIFIER(:t) GROUP BY {key} HAVING COUNT(*) > 1"
)


def table_checks(spark: SparkSession, table: str, source_table: str, key: str) -> dict[str, DataFrame]:
    """The three audit queries over catalog tables: output count, source count, duplicate keys."""
    return {
        "partition_cnt": table_sql(spark, ROW_COUNT_SQL.format(alias="partition_cnt"), t=table),
        "source_cnt": table_sql(spark, ROW_COUNT_SQL.format(alias="source_cnt"), t=source_table),
        "duplicates": table_sql(spark, DUPLICATES_SQL.format(key=f"`{key}`"), t=table),
    }
