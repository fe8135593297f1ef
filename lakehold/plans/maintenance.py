"""Upkeep of loaded tables: erasing customers, removing repeated loads, merging deliveries, merging files.

Every job here changes only the partitions that it has to and survives being stopped midway: run it
again, or call :func:`finish`, and the table is whole (see :mod:`lakehold.operators.rewrites`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.operators import rewrites
from lakehold.operators.bloom import rows_of_keys, rows_without_keys
from lakehold.operators.writers import DEFAULT_MAX_ROWS_PER_FILE
from lakehold.plans.loads import CUSTOMERS, TRANSACTIONS, LoadSpec, load_table, read_loaded
from lakehold.sources.readers import read_table_file
from lakehold.workspace import new_run_folder, written


def finish(spark: SparkSession, target: str, spec: LoadSpec) -> int:
    """Complete the rewrites of a loaded folder that were stopped; returns their number."""
    return rewrites.finish_rewrites(spark, target, spec.output_schema, spec.partition_by)


def erase_rows(spark: SparkSession, keys: DataFrame, target: str, spec: LoadSpec) -> DataFrame:
    """Erase all rows of a loaded table whose key is in ``keys``, a one-column list without nulls.

    Returns one row for each partition: its columns, ``erased_cnt`` and the ``row_cnt`` left. Keys
    compare exactly. Partitions without such a row are not rewritten, and rows that stay are not shuffled.
    """
    finish(spark, target, spec)
    key = keys.columns[0]
    loaded = read_loaded(spark, target, spec)
    # Every row counts once as loaded, and those to be erased once more.
    listed = rows_of_keys(loaded, key, keys)
    counted = loaded.select(*spec.partition_by, F.lit(False).alias("listed")).unionAll(listed.select(*spec.partition_by, F.lit(True)))
    erased = F.count_if("listed")
    report = written(spark, counted.groupBy(*spec.partition_by).agg(erased.alias("erased_cnt"), (F.count_if(~F.col("listed")) - erased).alias("row_cnt")), "erasure-report")
    touched = report.where("erased_cnt > 0").select(*spec.partition_by)
    old = loaded.where(rewrites.in_partitions(touched))
    rewrites.replace_partitions_safely(spark, rows_without_keys(old, key, keys), touched, target, spec.output_schema, rebalance=False)
    return report


def erase_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load customers and sales, then erase everyone who left the club from both tables.

    Returns, for each partition of either table, the rows erased and the rows left.
    """
    customers = read_table_file(spark, tables_dir, "customers")
    # Read anew from the delivery each time: a stored list would keep the ids that are to go.
    left = customers.where("club_member_status = 'LEFT CLUB' and customer_id is not null").select("customer_id").distinct()
    reports = []
    for spec in (CUSTOMERS, TRANSACTIONS):
        _, target = load_table(spark, tables_dir, spec)
        found = erase_rows(spark, left, target, spec)
        parts = [F.col(c) if c in spec.partition_by else F.lit(None).cast("int").alias(c) for c in ("age", "year", "month")]
        reports.append(found.select(F.lit(spec.table).alias("table_name"), *parts, "erased_cnt", "row_cnt"))
    return reports[0].unionByName(reports[1])


def export_customer_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write everything held about each customer who left the club, one folder for each of them.

    Returns the exported rows of both tables; columns that only the other table has are null.
    """
    tables = {name: read_table_file(spark, tables_dir, name) for name in ("customers", "transactions")}
    asked = tables["customers"].where("club_member_status = 'LEFT CLUB' and customer_id is not null").select("customer_id").distinct()
    found = [rows.join(asked, "customer_id", "left_semi").select(F.lit(name).alias("table_name"), *rows.columns) for name, rows in tables.items()]
    rows = found[0].unionByName(found[1], allowMissingColumns=True)
    folder = new_run_folder(spark, "customer-exports")
    rows.withColumn("customer", F.col("customer_id")).repartition("customer").write.partitionBy("customer").parquet(folder)
    return spark.read.schema(T.StructType([*rows.schema, T.StructField("customer", T.StringType())])).parquet(folder).drop("customer")


def remove_repeated_rows(spark: SparkSession, target: str, spec: LoadSpec) -> None:
    """Leave every distinct row of a loaded table once, as after a load that ran twice.

    Rows are the same if all their columns are, null equal to null. Only partitions that hold a repeat
    are rewritten; they are found by a hash of each row, so whole rows are shuffled only there.
    """
    finish(spark, target, spec)
    loaded = read_loaded(spark, target, spec)
    hashed = loaded.select(*spec.partition_by, F.xxhash64(*loaded.columns).alias("row_hash"))
    repeats = hashed.groupBy(*hashed.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    touched = written(spark, repeats.select(*spec.partition_by).distinct(), "repeated-partitions")
    if touched.isEmpty():
        return
    old = loaded.where(rewrites.in_partitions(touched))
    rewrites.replace_partitions_safely(spark, old.dropDuplicates(), touched, target, spec.output_schema)


def merge_delivery(spark: SparkSession, delivery: DataFrame, target: str, spec: LoadSpec) -> DataFrame:
    """Merge new and changed rows into a loaded table by the key of ``spec``.

    Rows of a delivered key replace all rows that the table has of it, in whichever partition they are;
    other rows stay. A null key is a key like any other. Returns the delivered keys with their
    ``change``: ``updated`` if the table knew the key, else ``inserted``.
    """
    finish(spark, target, spec)
    columns = [f.name for f in spec.output_schema.fields]
    new = written(spark, spec.prepare(delivery).select(*columns), "delivery")
    keys = new.select(*[F.col(k).alias(f"new_{k}") for k in spec.key]).distinct()
    loaded = read_loaded(spark, target, spec)
    same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in spec.key]
    known = written(spark, loaded.select(*spec.key, *[F.col(c).alias(f"in_{c}") for c in spec.partition_by]).join(keys, same, "left_semi").distinct(), "known-keys")
    before = known.select(*[F.col(f"in_{c}").alias(c) for c in spec.partition_by])
    touched = before.union(new.select(*spec.partition_by)).distinct()
    stay = loaded.where(rewrites.in_partitions(touched)).join(keys, same, "left_anti")
    rewrites.replace_partitions_safely(spark, stay.unionByName(new), touched, target, spec.output_schema)
    found = known.select(*spec.key).distinct().withColumn("known", F.lit(True))
    changes = keys.join(found, same, "left")
    return changes.select(*[F.col(f"new_{k}").alias(k) for k in spec.key], F.when(F.col("known"), "updated").otherwise("inserted").alias("change"))


def files_of(spark: SparkSession, target: str, spec: LoadSpec) -> DataFrame:
    """Files with rows and the rows of the largest one, for each partition of a loaded table."""
    rows = read_loaded(spark, target, spec).select(*spec.partition_by, F.col("_metadata.file_path").alias("file"))
    sizes = rows.groupBy(*spec.partition_by, "file").agg(F.count(F.lit(1)).alias("file_rows"))
    return sizes.groupBy(*spec.partition_by).agg(
        F.sum("file_rows").alias("row_cnt"), F.count(F.lit(1)).alias("files"), F.max("file_rows").alias("max_file_rows")
    )


def compact(spark: SparkSession, target: str, spec: LoadSpec) -> DataFrame:
    """Merge the small files of a loaded table, without changing a row.

    Only partitions with more files than their rows need are rewritten, so a second run does nothing.
    Returns the columns of :func:`files_of` as they are afterwards, with ``files_before`` and ``files_after``.
    """
    finish(spark, target, spec)
    before = written(spark, files_of(spark, target, spec), "files-before")
    touched = before.where(F.col("files") > F.ceil(F.col("row_cnt") / (0.5 * DEFAULT_MAX_ROWS_PER_FILE))).select(*spec.partition_by)
    if not touched.isEmpty():
        old = read_loaded(spark, target, spec).where(rewrites.in_partitions(touched))
        rewrites.replace_partitions_safely(spark, old, touched, target, spec.output_schema)
    was = before.select(*[F.col(c).alias(f"was_{c}") for c in spec.partition_by], F.col("files").alias("files_before"))
    same = [F.col(c).eqNullSafe(F.col(f"was_{c}")) for c in spec.partition_by]
    after = files_of(spark, target, spec).withColumnRenamed("files", "files_after").join(was, same)
    return after.select(*spec.partition_by, "row_cnt", "files_before", "files_after", "max_file_rows")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

ERASED_PER_PARTITION_SQL = r"""
WITH gone AS (SELECT DISTINCT customer_id FROM customers WHERE club_member_status = 'LEFT CLUB' AND customer_id IS NOT NULL),
dated AS (
    SELECT customer_id,
        try_strptime(regexp_extract(trim(t_dat), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS sale_day
    FROM transactions),
both_tables AS (
    SELECT 'customers' AS table_name, age, NULL::INTEGER AS year, NULL::INTEGER AS month, customer_id FROM customers
    UNION ALL SELECT 'transactions', NULL, year(sale_day)::INTEGER, month(sale_day)::INTEGER, customer_id FROM dated)
SELECT table_name, age, year, month,
    count(*) FILTER (WHERE customer_id IN (FROM gone)) AS erased_cnt,
    count(*) - count(*) FILTER (WHERE customer_id IN (FROM gone)) AS row_cnt
FROM both_tables GROUP BY ALL
"""

EXPORTED_ROWS_SQL = """
WITH asked AS (SELECT customer_id FROM customers WHERE club_member_status = 'LEFT CLUB')
SELECT 'customers' AS table_name, customer_id, FN, Active, club_member_status, fashion_news_frequency, postal_code, age,
    NULL AS paymentnumber, NULL AS t_dat, NULL AS article_id, NULL AS price, NULL AS sales_channel_id, NULL AS received_at
FROM customers SEMI JOIN asked USING (customer_id)
UNION ALL
SELECT 'transactions', customer_id, NULL, NULL, NULL, NULL, NULL, NULL,
    paymentnumber, t_dat, article_id, price, sales_channel_id, received_at
FROM transactions SEMI JOIN asked USING (customer_id)
"""
