"""Purchase history figures from tables that are stored by customer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.dates import sales_date
from lakehold.sources.readers import read_table_file
from lakehold.workspace import new_run_folder

#: Buckets of each table; a good number leaves about 1 GB in each.
BUCKETS = 32


def store_bucketed(spark: SparkSession, rows: DataFrame, label: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Store ``rows`` as a catalog table bucketed and sorted by ``key``; returns the stored table.

    Tables with equal buckets are joined and grouped by their key without a shuffle, as often as they
    are used. Rows are dealt out as the buckets are, so each bucket is one file.
    """
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    dealt = rows.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", new_run_folder(spark, label)).saveAsTable(name)
    return spark.table(name)


def purchase_figures(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Sales, revenue, first and last sales date of every customer, from bucketed tables.

    Exact repeats of a sale count once. Customers without sales have 0 and nulls.
    """
    each_sale = transactions.where("customer_id is not null").dropDuplicates()
    figures = each_sale.withColumn("day", sales_date("t_dat")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue"), F.min("day").alias("first_sale"), F.max("day").alias("last_sale")
    )
    known = customers.where("customer_id is not null").select("customer_id").distinct()
    # Both sides are sorted by customer already; broadcasting one would move it.
    joined = known.hint("merge").join(figures, "customer_id", "left")
    return joined.select("customer_id", F.coalesce("sales", F.lit(0)).cast("long").alias("sale_cnt"), "revenue", "first_sale", "last_sale")


def bucketed_customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store customers and transactions by customer and build the purchase figures from them."""
    stored = [store_bucketed(spark, read_table_file(spark, tables_dir, t), t, "customer_id") for t in ("customers", "transactions")]
    return purchase_figures(*stored)


# Reference SQL (DuckDB, tables as views under their names).
CUSTOMER_VALUE_SQL = r"""
WITH sales AS (SELECT DISTINCT * FROM transactions),
dated AS (
    SELECT customer_id, price,
        try_strptime(regexp_extract(trim(t_dat), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d')::DATE AS day
    FROM sales)
SELECT c.customer_id, count(d.customer_id) AS sale_cnt, sum(price) AS revenue, min(day) AS first_sale, max(day) AS last_sale
FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL) c LEFT JOIN dated d USING (customer_id)
GROUP BY c.customer_id
"""
