"""Partitioned loads of the lake's raw tables.

A :class:`LoadSpec` says how one table is loaded: its partition columns,
its audited key, its declared schema and, for transactions, the text
column from which year and month are derived. One spec feeds the load,
the catalog registration and the audit, so the three never disagree.
"""

from __future__ import annotations

import concurrent.futures
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.functions.dates import with_year_month
from lakehold.operators.rewrites import replace_table_safely
from lakehold.operators.writers import DEFAULT_MAX_ROWS_PER_FILE, write_partitioned
from lakehold.sources.readers import read_csv, read_table_file
from lakehold.sources.schemas import ARTICLES_SCHEMA, CUSTOMERS_SCHEMA, TRANSACTIONS_SCHEMA
from lakehold.workspace import new_run_folder


LOG = logging.getLogger(__name__)

#: Column that holds a damaged CSV record as it was delivered.
RECORD = "record"


@dataclass(frozen=True)
class LoadSpec:
    table: str
    partition_by: tuple[str, ...]
    key: tuple[str, ...]
    schema: T.StructType
    date_col: str | None = None
    label: str = ""
    multiline_csv: bool = False

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the derived partition columns (year and month of the sales date)."""
        return with_year_month(df, self.date_col) if self.date_col else df

    @property
    def output_schema(self) -> T.StructType:
        """Schema of the loaded folder: source columns plus derived partitions."""
        fields = list(self.schema.fields)
        names = {f.name for f in fields}
        for col in self.partition_by:
            if col not in names:
                fields.append(T.StructField(col, T.IntegerType()))
        return T.StructType(fields)


# Article descriptions are free text that may hold newlines, so their CSV drops are parsed multi-line.
ARTICLES = LoadSpec(
    "articles", ("product_group_name",), ("article_id",), ARTICLES_SCHEMA, None, "article", multiline_csv=True
)
CUSTOMERS = LoadSpec("customers", ("age",), ("customer_id",), CUSTOMERS_SCHEMA, None, "customer")
TRANSACTIONS = LoadSpec(
    "transactions", ("year", "month"), ("paymentnumber",), TRANSACTIONS_SCHEMA, "t_dat", "transaction"
)
SPECS = {s.table: s for s in (ARTICLES, CUSTOMERS, TRANSACTIONS)}


def ingest(
    df: DataFrame,
    spec: LoadSpec,
    target: str,
    *,
    mode: str = "append",
    max_rows_per_file: int | None = DEFAULT_MAX_ROWS_PER_FILE,
    replace_present_partitions: bool = False,
) -> None:
    """Load ``df`` into ``target`` as Parquet partitioned by the spec's columns."""
    write_partitioned(
        spec.prepare(df),
        target,
        spec.partition_by,
        mode=mode,
        max_rows_per_file=max_rows_per_file,
        replace_present_partitions=replace_present_partitions,
    )


def load_csv_drop(spark: SparkSession, path: str, spec: LoadSpec, target: str, **options) -> DataFrame:
    """Load a CSV drop, read with the spec's schema, into ``target``; returns the source rows.

    Options are those of :func:`ingest`. Only drops with free text are parsed multi-line.
    """
    source = read_csv(spark, path, spec.schema, multi_line=spec.multiline_csv)
    ingest(source, spec, target, **options)
    return source


def load_csv_by_header(spark: SparkSession, path: str, spec: LoadSpec, target: str, **options) -> None:
    """Append a CSV file whose columns may stand in another order, be missing or be new.

    Columns are matched by their names in the file's header and take the types of the spec; missing ones
    are null, and new ones are kept as text. All files of ``path`` share one layout. Options are those of
    :func:`ingest`.
    """
    text = read_csv(spark, path, multi_line=spec.multiline_csv, inferSchema="false")
    known = [F.col(f.name).cast(f.dataType) if f.name in text.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    ingest(text.select(*known, *[c for c in text.columns if c not in spec.schema.names]), spec, target, **options)


def read_all_layouts(spark: SparkSession, target: str, spec: LoadSpec) -> DataFrame:
    """A folder loaded by :func:`load_csv_by_header`, with every column that any file of it has."""
    known = spec.output_schema
    new = [name for name in spark.read.option("mergeSchema", "true").parquet(target).columns if name not in known.names]
    # Declared types keep partition values such as 010 as text.
    schema = T.StructType([*known.fields, *[T.StructField(name, T.StringType()) for name in new]])
    return spark.read.schema(schema).parquet(target).select(*schema.names)


def load_csv_with_quarantine(spark: SparkSession, path: str, spec: LoadSpec, target: str, quarantine: str) -> None:
    """Load a CSV drop that may hold damaged records: good ones into ``target``, damaged ones aside.

    A record is damaged if it has too few or too many fields or a value that doesn't fit its column.
    It is appended to ``quarantine`` as it stands (``record``), with its file and with the values that
    can be read. A sales date that names no day is no damage.
    """
    schema = T.StructType([*spec.schema.fields, T.StructField(RECORD, T.StringType())])
    # Spark notices damage only in columns that it parses, so both sides take all of them.
    whole = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD, "columnPruning": "false"}
    records = read_csv(spark, path, schema, multi_line=spec.multiline_csv, **whole)
    damaged = records.where(F.col(RECORD).isNotNull())
    damaged.select("*", F.col("_metadata.file_path").alias("file")).write.mode("append").parquet(quarantine)
    ingest(records.where(F.col(RECORD).isNull()).drop(RECORD), spec, target)


def read_quarantine(spark: SparkSession, quarantine: str, spec: LoadSpec) -> DataFrame:
    """The damaged records of :func:`load_csv_with_quarantine`."""
    text = [T.StructField(c, T.StringType()) for c in (RECORD, "file")]
    return spark.read.schema(T.StructType([*spec.schema.fields, *text])).parquet(quarantine)


def read_loaded(spark: SparkSession, target: str, spec: LoadSpec) -> DataFrame:
    """Read a loaded folder back with its declared schema (partition columns typed).

    Reading with the schema keeps partition values such as ``010`` as text
    and works on an empty load, where inference would fail.
    """
    schema = spec.output_schema
    df = spark.read.schema(schema).parquet(target)
    return df.select(*[f.name for f in schema.fields])


def load_table(spark: SparkSession, tables_dir: str, spec: LoadSpec, label: str | None = None) -> tuple[DataFrame, str]:
    """Append the raw table of ``spec`` into a fresh folder; return (source, folder)."""
    source = read_table_file(spark, tables_dir, spec.table)
    target = new_run_folder(spark, label or spec.table)
    ingest(source, spec, target)
    return source, target


def loaded_rows(spark: SparkSession, target: str, spec: LoadSpec) -> int:
    """Rows in a loaded folder, from its files' footers; 0 where nothing was loaded yet."""
    try:
        return read_loaded(spark, target, spec).count()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def run_concurrently(fn, items, max_parallel: int = 4) -> list:
    """Apply ``fn`` to every item in threads, so independent Spark jobs run side by side.

    Results keep the order of ``items``; an exception in one call is raised.
    """
    items = list(items)
    with concurrent.futures.ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(items)))) as pool:
        return list(pool.map(fn, items))


def ingest_many(
    spark: SparkSession,
    jobs: Sequence[tuple[str, DataFrame | Callable[[], DataFrame], LoadSpec, str]],
    max_parallel: int = 4,
) -> DataFrame:
    """Run several loads in one session; a failed load does not stop the others.

    ``jobs`` holds ``(table_name, source, spec, target)``, where ``source`` is a
    DataFrame or a function returning one (so a source that cannot even be
    read counts as a failed load). The loads run as concurrent Spark jobs.
    Rows written are counted in the target after the load, less those that were
    there before. Returns one row per table:
    ``table_name, rows_written, status`` (``ok`` or ``failed``, with 0 rows
    for a failed load).
    """

    def run(item):
        name, source, spec, target = item
        try:
            df = source() if callable(source) else source
            before = loaded_rows(spark, target, spec)
            ingest(df, spec, target)
            return name, loaded_rows(spark, target, spec) - before, "ok"
        except Exception:
            LOG.exception("the load of %s failed", name)
            return name, 0, "failed"

    results = run_concurrently(run, jobs, max_parallel)
    return spark.createDataFrame(results, "table_name string, rows_written bigint, status string")


def ingest_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load articles, customers and transactions in one run, each into its own folder."""

    def reader(table: str) -> Callable[[], DataFrame]:
        return lambda: read_table_file(spark, tables_dir, table)

    jobs = [(s.table, reader(s.table), s, new_run_folder(spark, s.table)) for s in (ARTICLES, CUSTOMERS, TRANSACTIONS)]
    return ingest_many(spark, jobs)


def ingest_transactions_parquet_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the transactions Parquet drop by year and month; rows read back."""
    _, target = load_table(spark, tables_dir, TRANSACTIONS)
    return read_loaded(spark, target, TRANSACTIONS)


def replace_partitions(df: DataFrame, spec: LoadSpec, target: str) -> None:
    """Overwrite only the partitions present in ``df`` (a re-delivery); others stay."""
    ingest(df, spec, target, mode="overwrite", replace_present_partitions=True)


def reload_snapshot(df: DataFrame, spec: LoadSpec, target: str) -> None:
    """Replace the whole folder with ``df``: one copy of the latest snapshot.

    The snapshot is complete in a journal before the old rows go, so a reload that is stopped midway
    can be finished (see :mod:`lakehold.operators.rewrites`).
    """
    replace_table_safely(df.sparkSession, spec.prepare(df), target, spec.output_schema, spec.partition_by)


def month_partition_scan(spark: SparkSession, tables_dir: str, year: int = 2022, month: int = 6) -> DataFrame:
    """Load transactions by month, then read only the folder of one month.

    The filter on the partition columns becomes a ``PartitionFilters``
    entry of the scan, so only ``year=2022/month=6`` is listed and read.
    """
    _, target = load_table(spark, tables_dir, TRANSACTIONS)
    loaded = read_loaded(spark, target, TRANSACTIONS)
    return loaded.where((F.col("year") == year) & (F.col("month") == month))


def partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (year, month) partition of the loaded transactions folder."""
    _, target = load_table(spark, tables_dir, TRANSACTIONS)
    loaded = read_loaded(spark, target, TRANSACTIONS)
    return loaded.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_cnt"))


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read customers Parquet as stored; CSV options given to the reader are ignored."""
    path = f"{tables_dir.rstrip('/')}/customers.parquet"
    return spark.read.option("header", "true").option("inferSchema", "true").parquet(path)


def capped_file_write(
    spark: SparkSession, tables_dir: str, max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE
) -> DataFrame:
    """Write transactions by sales channel with a per-file row cap; rows and files per partition.

    Files and their rows are read from the written folder through the
    ``_metadata.file_path`` column.
    """
    source = read_table_file(spark, tables_dir, "transactions")
    target = new_run_folder(spark, "by-channel")
    write_partitioned(source, target, ["sales_channel_id"], max_rows_per_file=max_rows_per_file)
    schema = T.StructType([f for f in TRANSACTIONS_SCHEMA.fields if f.name != "sales_channel_id"]
                          + [T.StructField("sales_channel_id", T.IntegerType())])
    written = spark.read.schema(schema).parquet(target)
    written = written.select("sales_channel_id", F.col("_metadata.file_path").alias("f"))
    per_file = written.groupBy("sales_channel_id", "f").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("sales_channel_id").agg(
        F.sum("n").cast("long").alias("row_cnt"),
        F.count(F.lit(1)).alias("file_cnt"),
        F.max("n").alias("max_file_rows"),
    )


def partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write articles by index_name then product_group_name; rows per partition read back."""
    source = read_table_file(spark, tables_dir, "articles")
    target = new_run_folder(spark, "articles-by-index")
    write_partitioned(source, target, ["index_name", "product_group_name"])
    loaded = spark.read.schema(ARTICLES_SCHEMA).parquet(target)
    return loaded.groupBy("index_name", "product_group_name").agg(F.count(F.lit(1)).alias("row_cnt"))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """paymentnumber, t_dat and the year and month it names."""
    tx = read_table_file(spark, tables_dir, "transactions").select("paymentnumber", "t_dat")
    return with_year_month(tx)


# Reference SQL (DuckDB, tables as views under their names) for the loads above.

# Sales date of transactions: trimmed 'YYYY-MM-DD' naming a real day, optional 'T'/space and time.
DATED_TRANSACTIONS_CTE = r"""dated AS (
    SELECT *,
        try_strptime(regexp_extract(trim(t_dat), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS sale_day
    FROM transactions),
with_parts AS (
    SELECT paymentnumber, t_dat, customer_id, article_id, price, sales_channel_id, received_at,
        CAST(year(sale_day) AS INTEGER) AS year, CAST(month(sale_day) AS INTEGER) AS month
    FROM dated)"""

TRANSACTIONS_WITH_MONTH_SQL = f"WITH {DATED_TRANSACTIONS_CTE} SELECT * FROM with_parts"

ROWS_PER_MONTH_SQL = (
    f"WITH {DATED_TRANSACTIONS_CTE} SELECT year, month, CAST(count(*) AS BIGINT) AS row_cnt "
    "FROM with_parts GROUP BY year, month"
)

JUNE_2022_ROWS_SQL = f"WITH {DATED_TRANSACTIONS_CTE} SELECT * FROM with_parts WHERE year = 2022 AND month = 6"

DATE_PARTS_SQL = f"WITH {DATED_TRANSACTIONS_CTE} SELECT paymentnumber, t_dat, year, month FROM with_parts"

ALL_TABLES_LOADED_SQL = """
SELECT 'articles' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, 'ok' AS status FROM articles
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT), 'ok' FROM customers
UNION ALL SELECT 'transactions', CAST(count(*) AS BIGINT), 'ok' FROM transactions
"""

CUSTOMERS_AS_STORED_SQL = "SELECT * FROM customers"

FILES_PER_CHANNEL_SQL = """
SELECT sales_channel_id, CAST(count(*) AS BIGINT) AS row_cnt,
    CAST(ceil(count(*) / 100000.0) AS BIGINT) AS file_cnt,
    CAST(least(count(*), 100000) AS BIGINT) AS max_file_rows
FROM transactions GROUP BY sales_channel_id
"""

ROWS_PER_INDEX_AND_GROUP_SQL = """
SELECT nullif(index_name, '') AS index_name, nullif(product_group_name, '') AS product_group_name,
    CAST(count(*) AS BIGINT) AS row_cnt
FROM articles GROUP BY 1, 2
"""
