"""Audits of the loads: counts, duplicate keys, verdicts and report messages.

An audit compares the rows of a load's source with the rows read back
from the loaded folder (or its catalog table) and looks for keys that
occur more than once. The verdict fails when counts differ or any key is
duplicated. Report messages render each check as the text posted to the
team: a label, a newline and the result as a JSON array.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.report import report_message, report_message_parts
from lakehold.operators import counts
from lakehold.operators.bloom import possibly_listed
from lakehold.operators.writers import csv_roundtrip
from lakehold.plans.loads import (
    ARTICLES,
    CUSTOMERS,
    SPECS,
    TRANSACTIONS,
    LoadSpec,
    ingest,
    load_table,
    loaded_rows,
    read_loaded,
    run_concurrently,
)
from lakehold.sources.catalog import create_external_table, recover_partitions
from lakehold.sources.readers import read_table_file
from lakehold.workspace import new_run_folder

LOG = logging.getLogger(__name__)

RAW_TABLES = ("transactions", "customers", "articles", "image_files", "prediction_log", "object_listing", "dag_runs")

AUDIT_COLUMNS = ["source_cnt", "partition_cnt", "diff", "matches", "duplicate_key_cnt", "passed"]


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every raw table: one (table_name, row_cnt) row each, 0 when empty."""
    parts = [
        counts.row_count(read_table_file(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "row_cnt")
        for t in RAW_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """paymentnumber values held by two or more transactions rows, with their row count."""
    return counts.duplicate_keys(read_table_file(spark, tables_dir, "transactions"), ["paymentnumber"])


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions rows that occur more than once with every column equal."""
    return counts.duplicate_rows(read_table_file(spark, tables_dir, "transactions"))


def conflicting_key_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids seen with different values in different rows."""
    return counts.conflicting_versions(read_table_file(spark, tables_dir, "customers"), "customer_id")


def null_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the audited keys and reference columns."""
    def t(name: str) -> DataFrame:
        return read_table_file(spark, tables_dir, name)

    return counts.null_counts(
        {
            "articles": (t("articles"), ["article_id"]),
            "customers": (t("customers"), ["customer_id"]),
            "transactions": (t("transactions"), ["paymentnumber", "customer_id", "article_id"]),
        }
    )


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` transactions rows in a repeatable order (all columns, nulls first)."""
    tx = read_table_file(spark, tables_dir, "transactions")
    order = ["paymentnumber", "received_at", "t_dat", "customer_id", "article_id", "price", "sales_channel_id"]
    return tx.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def json_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated product names of the catalogue as one report message."""
    articles = read_table_file(spark, tables_dir, "articles")
    dups = counts.duplicate_keys(articles, ["prod_name"])
    return report_message(dups, "article", ["prod_name"])


def result_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate customer ids stored as CSV in their own run folder and read back."""
    customers = read_table_file(spark, tables_dir, "customers")
    result = counts.duplicate_keys(customers, ["customer_id"])
    return csv_roundtrip(spark, result, new_run_folder(spark, "duplicate-customers-csv"))


def audit_load(spark: SparkSession, tables_dir: str, spec: LoadSpec) -> DataFrame:
    """Load one raw table into a fresh partitioned folder and audit it against its source.

    The source is counted in a scan of its own, which reads no column: a count
    taken while writing can be too high when Spark repeats a lost stage.
    """
    source, target = load_table(spark, tables_dir, spec)
    return counts.audit_counts(source, read_loaded(spark, target, spec), spec.key)


def audit_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_load(spark, tables_dir, CUSTOMERS)


def audit_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_load(spark, tables_dir, ARTICLES)


def audit_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_load(spark, tables_dir, TRANSACTIONS)


def audit_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the three loads in one run; one verdict row per table.

    Each audit runs to completion on its own (its verdict is one row); an
    audit that fails yields a row with null counts and ``passed`` false,
    without hiding the other tables.
    """
    def audit_one(name: str) -> tuple:
        try:
            verdict = audit_load(spark, tables_dir, SPECS[name]).first()
            return (name, *[verdict[c] for c in AUDIT_COLUMNS])
        except Exception:
            LOG.exception("the audit of %s failed", name)
            return (name, None, None, None, None, None, False)

    rows = run_concurrently(audit_one, ["articles", "customers", "transactions"])
    schema = ("table_name string, source_cnt bigint, partition_cnt bigint, diff bigint, matches boolean, "
              "duplicate_key_cnt bigint, passed boolean")
    return spark.createDataFrame(rows, schema)


def audit_drop(spark: SparkSession, drop: DataFrame, spec: LoadSpec, target: str) -> DataFrame:
    """Append one drop to a growing table and audit this run alone.

    Auditing the whole table would compare today's source with all rows loaded so far, and fail for
    duplicates that earlier runs brought. Here ``loaded_cnt`` counts the rows that this run added,
    ``table_cnt`` all rows afterwards, and ``duplicate_key_cnt`` the keys of this drop that now stand
    in more than one row, wherever the others came from. ``passed`` needs equal counts and no such key.
    """
    before = loaded_rows(spark, target, spec)
    ingest(drop, spec, target)
    loaded = read_loaded(spark, target, spec)
    after = loaded.count()
    # Both sides are counted for each key before they meet, so a frequent key is one row of each task.
    # Most keys of the table that this drop doesn't bring are sorted out before the shuffle. The filter is
    # small, since it is sent anew for every drop.
    keys, key_hash = [F.col(k) for k in spec.key], F.xxhash64(*spec.key).alias("key_hash")
    known = possibly_listed(loaded.select(*keys, key_hash), "key_hash", drop.select(key_hash), keys_per_block=16)
    tagged = known.select(*keys, F.lit(1).alias("t"), F.lit(0).alias("d")).unionByName(drop.select(*keys, F.lit(0).alias("t"), F.lit(1).alias("d")))
    per_key = tagged.groupBy(*spec.key).agg(F.sum("t").alias("t"), F.sum("d").alias("d"))
    checked = per_key.agg(F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("source_cnt"), F.count_if((F.col("d") > 0) & (F.col("t") > 1)).alias("duplicate_key_cnt"))
    loaded_cnt = F.lit(after - before).cast("long")
    matches = F.col("source_cnt") == loaded_cnt
    return checked.select(
        "source_cnt", loaded_cnt.alias("loaded_cnt"), F.lit(after).cast("long").alias("table_cnt"), matches.alias("matches"),
        "duplicate_key_cnt", (matches & (F.col("duplicate_key_cnt") == 0)).alias("passed"),
    )


def audit_catalog_tables(spark: SparkSession, table: str, source_table: str, keys: Sequence[str]) -> DataFrame:
    """The load verdict for two catalog tables: the loaded ``table`` against ``source_table``."""
    return counts.audit_counts(spark.table(source_table), spark.table(table), keys)


def audit_messages(
    source: DataFrame,
    output: DataFrame,
    spec: LoadSpec,
    max_records: int | None = None,
) -> DataFrame:
    """The report messages of one audit: (check, report) rows.

    ``partition_cnt`` and ``source_cnt`` are one-record arrays; ``duplicates``
    lists every key held by more than one row with its total count,
    ordered by key (nulls first). By default that list is one message, as
    large as the list; with ``max_records`` it is split into several
    ``duplicates`` messages of at most that many records each (in key order
    of the ``part`` column), so no message or task grows with the table.
    """
    label = spec.label
    # Both the row count and the duplicate list come from one per-key count, so
    # the output's keys are scanned and shuffled once.
    per_key = output.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("duplication_cnt"))
    out_rows = per_key.agg(F.coalesce(F.sum("duplication_cnt"), F.lit(0)).cast("long").alias("partition_cnt"))
    out_cnt = report_message(out_rows, label)
    src_cnt = report_message(counts.row_count(source, "source_cnt"), label)
    duplicates = per_key.where(F.col("duplication_cnt") > 1)
    if max_records:
        dups = report_message_parts(duplicates, label, spec.key, max_records)
    else:
        dups = report_message(duplicates, label, spec.key).select(F.lit(0).cast("long").alias("part"), "report")
    zero = F.lit(0).cast("long").alias("part")
    return (
        out_cnt.select(F.lit("partition_cnt").alias("check"), zero, "report")
        .unionByName(src_cnt.select(F.lit("source_cnt").alias("check"), zero, "report"))
        .unionByName(dups.select(F.lit("duplicates").alias("check"), "part", "report"))
    )


def audit_reports_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report messages of the three loads: one row per (table_name, check)."""
    specs = (ARTICLES, CUSTOMERS, TRANSACTIONS)
    loaded = run_concurrently(lambda spec: load_table(spark, tables_dir, spec), specs)
    parts = []
    for spec, (source, target) in zip(specs, loaded):
        msgs = audit_messages(source, read_loaded(spark, target, spec), spec)
        parts.append(msgs.select(F.lit(spec.table).alias("table_name"), "check", "report"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_columns_ddl(spec: LoadSpec) -> str:
    """Column list of the catalog table of a load: source columns, then partitions."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in spec.output_schema.fields)


def daily_run(
    spark: SparkSession,
    source: DataFrame,
    spec: LoadSpec,
    target: str,
    table: str,
    reports_dir: str,
    report_max_records: int | None = None,
) -> DataFrame:
    """One daily run of a table's load over an existing or new target folder.

    Appends the drop partitioned by the spec's columns, declares the
    catalog table over the folder if missing, recovers its partitions,
    audits the table against the source on the spec's key (both as a whole: give
    all rows loaded so far as the source, or start a new table for a drop), and writes the
    three report messages as JSON lines to ``reports_dir`` (a new folder for
    every run; an existing one is never replaced). Returns the
    audit verdict, counted through the catalog table.
    """
    ingest(source, spec, target)
    create_external_table(
        spark, table, table_columns_ddl(spec), target, list(spec.partition_by), {"classification": "parquet"}
    )
    recover_partitions(spark, table)
    loaded = spark.table(table)
    audit_messages(source, loaded, spec, report_max_records).write.mode("error").json(reports_dir)
    return counts.audit_counts(source, loaded, spec.key)


def _daily(spark: SparkSession, tables_dir: str, spec: LoadSpec) -> DataFrame:
    source = read_table_file(spark, tables_dir, spec.table)
    run = new_run_folder(spark, f"daily-{spec.table}")
    table = f"{spec.table}_{uuid.uuid4().hex[:12]}"
    return daily_run(spark, source, spec, f"{run}/{spec.table}", table, f"{run}/reports")


def daily_customers_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily customers run into a fresh folder and table; returns the audit."""
    return _daily(spark, tables_dir, CUSTOMERS)


def daily_articles_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily articles run (by product group, key article_id); returns the audit."""
    return _daily(spark, tables_dir, ARTICLES)


def daily_transactions_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily transactions run (Parquet drop by year and month, key paymentnumber)."""
    return _daily(spark, tables_dir, TRANSACTIONS)


# Reference SQL (DuckDB, tables as views under their names) for the audits above.

RAW_TABLE_ROWS_SQL = """
SELECT 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_cnt FROM transactions
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'articles', count(*) FROM articles
UNION ALL SELECT 'image_files', count(*) FROM image_files
UNION ALL SELECT 'prediction_log', count(*) FROM prediction_log
UNION ALL SELECT 'object_listing', count(*) FROM object_listing
UNION ALL SELECT 'dag_runs', count(*) FROM dag_runs
"""

DUPLICATE_PAYMENT_NUMBERS_SQL = """
SELECT paymentnumber, CAST(count(*) AS BIGINT) AS duplication_cnt
FROM transactions GROUP BY paymentnumber HAVING count(*) > 1
"""

REPEATED_TRANSACTION_ROWS_SQL = """
SELECT paymentnumber, t_dat, customer_id, article_id, price, sales_channel_id, received_at,
    CAST(count(*) AS BIGINT) AS copies
FROM transactions GROUP BY ALL HAVING count(*) > 1
"""

CUSTOMER_VERSIONS_SQL = """
WITH versions AS (
    SELECT customer_id, FN, Active, club_member_status, fashion_news_frequency, postal_code, age, count(*) AS n
    FROM customers WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS row_cnt
FROM versions GROUP BY customer_id HAVING count(*) >= 2
"""

NULL_KEYS_SQL = """
SELECT 'articles' AS table_name, 'article_id' AS column_name,
    CAST(count(*) FILTER (WHERE article_id IS NULL) AS BIGINT) AS null_cnt, CAST(count(*) AS BIGINT) AS row_cnt
FROM articles
UNION ALL SELECT 'customers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM customers
UNION ALL SELECT 'transactions', 'paymentnumber', count(*) FILTER (WHERE paymentnumber IS NULL), count(*)
    FROM transactions
UNION ALL SELECT 'transactions', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM transactions
UNION ALL SELECT 'transactions', 'article_id', count(*) FILTER (WHERE article_id IS NULL), count(*) FROM transactions
"""

FIRST_20_TRANSACTIONS_SQL = """
SELECT * FROM transactions
ORDER BY paymentnumber NULLS FIRST, received_at NULLS FIRST, t_dat NULLS FIRST, customer_id NULLS FIRST,
    article_id NULLS FIRST, price NULLS FIRST, sales_channel_id NULLS FIRST
LIMIT 20
"""

REPEATED_PRODUCT_NAMES_REPORT_SQL = """
WITH dups AS (SELECT prod_name, count(*) AS n FROM articles GROUP BY prod_name HAVING count(*) > 1)
SELECT 'article' || chr(10) || '[' || coalesce(
    (SELECT string_agg(CAST(json_object('prod_name', prod_name, 'duplication_cnt', n) AS VARCHAR), ','
        ORDER BY prod_name NULLS FIRST) FROM dups), '') || ']' AS report
"""

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS duplication_cnt
FROM customers GROUP BY customer_id HAVING count(*) > 1
"""


def audit_verdict_sql(table: str, key: str) -> str:
    """Reference SQL of the verdict of loading ``table`` once, audited on ``key``."""
    return f"""
WITH per_key AS (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key})
SELECT CAST((SELECT count(*) FROM {table}) AS BIGINT) AS source_cnt,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS partition_cnt,
    CAST(coalesce(sum(n), 0) - (SELECT count(*) FROM {table}) AS BIGINT) AS diff,
    coalesce(sum(n), 0) = (SELECT count(*) FROM {table}) AS matches,
    CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_key_cnt,
    coalesce(sum(n), 0) = (SELECT count(*) FROM {table}) AND count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM per_key
"""


CUSTOMERS_AUDIT_SQL = audit_verdict_sql("customers", "customer_id")
ARTICLES_AUDIT_SQL = audit_verdict_sql("articles", "article_id")
TRANSACTIONS_AUDIT_SQL = audit_verdict_sql("transactions", "paymentnumber")

ALL_AUDITS_SQL = (
    f"SELECT 'articles' AS table_name, * FROM ({ARTICLES_AUDIT_SQL}) "
    f"UNION ALL SELECT 'customers', * FROM ({CUSTOMERS_AUDIT_SQL}) "
    f"UNION ALL SELECT 'transactions', * FROM ({TRANSACTIONS_AUDIT_SQL})"
)


def _report_sql(table: str, label: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'partition_cnt' AS "check",
    '{label}' || chr(10) || '[' || CAST(json_object('partition_cnt', count(*)) AS VARCHAR) || ']' AS report
FROM {table}
UNION ALL
SELECT '{table}', 'source_cnt',
    '{label}' || chr(10) || '[' || CAST(json_object('source_cnt', count(*)) AS VARCHAR) || ']'
FROM {table}
UNION ALL
SELECT '{table}', 'duplicates', '{label}' || chr(10) || '[' || coalesce(
    (SELECT string_agg(CAST(json_object('{key}', {key}, 'duplication_cnt', n) AS VARCHAR), ','
        ORDER BY {key} NULLS FIRST)
     FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key} HAVING count(*) > 1)), '') || ']'
"""


AUDIT_REPORTS_SQL = " UNION ALL ".join(
    f"({_report_sql(t, label, key)})"
    for t, label, key in (
        ("articles", "article", "article_id"),
        ("customers", "customer", "customer_id"),
        ("transactions", "transaction", "paymentnumber"),
    )
)
