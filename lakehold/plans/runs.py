"""Lookups over the scheduler's run history (newest run per job and the like)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.operators.latest import latest_per_key as newest_rows
from lakehold.operators.latest import newest_value
from lakehold.sources.readers import read_table_file


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest run of every job: greatest execution_date, then greatest id."""
    runs = read_table_file(spark, tables_dir, "dag_runs")
    return newest_rows(runs, ["dag_id"], ["execution_date", "id"])


def latest_dag_run(spark: SparkSession, tables_dir: str, dag_id: str = "customers_load") -> DataFrame:
    """Execution date of the newest run of one job (any state), or no row."""
    runs = read_table_file(spark, tables_dir, "dag_runs").where(F.col("dag_id") == dag_id)
    return newest_value(runs.select("dag_id", "execution_date"), ["dag_id"], "execution_date")


def latest_successful_run_per_dag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest successful run of every job that has one."""
    runs = read_table_file(spark, tables_dir, "dag_runs").where(F.col("state") == "success")
    columns = runs.select("dag_id", "execution_date", "id", "run_id", "end_date")
    best = newest_rows(columns, ["dag_id"], ["execution_date", "id"])
    return best.select("dag_id", "run_id", "execution_date", "end_date")


# Reference SQL (DuckDB, tables as views under their names) for the lookups above.

NEWEST_RUN_PER_JOB_SQL = """
SELECT * FROM dag_runs
QUALIFY row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC, id DESC) = 1
"""

NEWEST_CUSTOMERS_LOAD_SQL = """
SELECT dag_id, max(execution_date) AS execution_date FROM dag_runs
WHERE dag_id = 'customers_load' GROUP BY dag_id
"""

NEWEST_SUCCESS_PER_JOB_SQL = """
SELECT dag_id, run_id, execution_date, end_date FROM dag_runs WHERE state = 'success'
QUALIFY row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC, id DESC) = 1
"""
