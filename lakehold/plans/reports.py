"""Planning reports over the raw tables: late rows, estimates, skew and file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.dates import sales_date, utc_date, with_year_month
from lakehold.functions.paths import bucket_of, file_name_of, name_prefix_of, object_key_of
from lakehold.operators import sketches
from lakehold.operators.latest import latest_matching_file
from lakehold.plans.loads import DATED_TRANSACTIONS_CTE
from lakehold.sources.readers import read_table_file
from lakehold.workspace import new_run_folder

# Key prefix under which the query service writes its result files.
RESULTS_PREFIX = "logs/athena/"
# The scan root of an image path: scheme, bucket and the bucket's top-level folder.
SCAN_ROOT_PATTERN = r"^([^:/]+://[^/]*/[^/]*/)"


def late_rows_report(spark: SparkSession, tables_dir: str, nightly_days: int = 1) -> DataFrame:
    """Per sales month: rows, rows received more than ``nightly_days`` after their
    sales date (UTC), and the greatest delay in days. Rows without a valid
    sales date are left out."""
    tx = read_table_file(spark, tables_dir, "transactions").select("t_dat", "received_at")
    d = sales_date("t_dat")
    dated = tx.select(
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.datediff(utc_date("received_at"), d).alias("delay"),
    ).where(F.col("year").isNotNull())
    return dated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("row_cnt"),
        F.count_if(F.col("delay") > nightly_days).alias("late_cnt"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def approx_distinct_customers_per_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct buying customers per sales month."""
    tx = with_year_month(read_table_file(spark, tables_dir, "transactions").select("t_dat", "customer_id"))
    return tx.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("row_cnt"),
        sketches.distinct_estimate("customer_id", rsd).alias("distinct_customers_est"),
    )


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct audited keys of each loaded table."""
    parts = []
    for table, key in (("articles", "article_id"), ("customers", "customer_id"), ("transactions", "paymentnumber")):
        df = read_table_file(spark, tables_dir, table)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_cnt"), sketches.distinct_estimate(key, rsd).alias("distinct_keys_est"))
            .select(F.lit(table).alias("table_name"), "row_cnt", "distinct_keys_est")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heavy_hitter_articles(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Articles holding at least ``min_share`` of the transaction rows with an article."""
    tx = read_table_file(spark, tables_dir, "transactions")
    return sketches.heavy_hitters(tx, "article_id", min_share)


def approx_file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File count and estimated median, p90 and p99 size of non-empty image files per name prefix."""
    files = read_table_file(spark, tables_dir, "image_files").select("path", "length").where(F.col("length") > 0)
    files = files.withColumn("name_prefix", name_prefix_of("path"))
    return sketches.quantiles(files, ["name_prefix"], "length", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def scan_root(path: F.Column) -> F.Column:
    """The folder an image path was scanned from: ``<scheme>://<bucket>/<top folder>/``."""
    return F.regexp_extract(path, SCAN_ROOT_PATTERN, 1)


def scan_skip_reason(path: F.Column, length: F.Column, root: str | None = None) -> F.Column:
    """Why the one-level binary scan of ``root`` skips a file, or null when it reads it.

    ``hidden`` (name starts with ``_`` or ``.``), else ``empty`` (0 bytes),
    else ``too_deep`` (two or more folders below the root). Without
    ``root`` each path's bucket top-level folder is its root.
    """
    name = file_name_of(path)
    root_col = scan_root(path) if root is None else F.lit(root)
    rel = F.when(path.startswith(root_col) & (F.length(root_col) > 0), F.substr(path, F.length(root_col) + 1))
    depth = F.size(F.split(rel, "/")) - 1
    return (
        F.when(name.startswith("_") | name.startswith("."), F.lit("hidden"))
        .when(length == 0, F.lit("empty"))
        .when(depth >= 2, F.lit("too_deep"))
    )


def scanned_rows(image_files: DataFrame, root: str | None = None) -> DataFrame:
    """Rows of a file listing that the one-level binary scan reads (see :func:`scan_skip_reason`)."""
    path = F.col("path")
    root_col = scan_root(path) if root is None else F.lit(root)
    inside = path.startswith(root_col) & (F.length(root_col) > 0)
    return image_files.where(inside & scan_skip_reason(path, F.col("length"), root).isNull())


def unscanned_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image files the classification scan never picks up, with the reason."""
    files = read_table_file(spark, tables_dir, "image_files").select("path", "length")
    reasons = files.select("path", scan_skip_reason(F.col("path"), F.col("length")).alias("reason"))
    return reasons.where(F.col("reason").isNotNull())


def uri_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket and object key of every image URI."""
    files = read_table_file(spark, tables_dir, "image_files").select("path")
    return files.select("path", bucket_of("path").alias("bucket"), object_key_of("path").alias("object_key"))


def name_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name and its three-character routing prefix for every image path."""
    files = read_table_file(spark, tables_dir, "image_files").select("path")
    return files.select("path", file_name_of("path").alias("file_name"), name_prefix_of("path").alias("name_prefix"))


def suffix_filter(spark: SparkSession, tables_dir: str, suffix: str = ".csv") -> DataFrame:
    """Objects whose key ends with ``suffix`` exactly (case-sensitive)."""
    listing = read_table_file(spark, tables_dir, "object_listing")
    return listing.where(F.col("key").endswith(suffix)).select("key", "last_modified", "size")


def latest_result_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest query-result CSV under the results prefix, or no row."""
    listing = read_table_file(spark, tables_dir, "object_listing")
    return latest_matching_file(listing, RESULTS_PREFIX, ".csv").select("key", "last_modified", "size")


# Reference SQL (DuckDB, tables as views under their names) for the reports above.

LATE_ROWS_PER_MONTH_SQL = r"""
WITH dated AS (
    SELECT try_strptime(regexp_extract(trim(t_dat), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS sale_day,
        received_at FROM transactions),
delays AS (
    SELECT CAST(year(sale_day) AS INTEGER) AS year, CAST(month(sale_day) AS INTEGER) AS month,
        date_diff('day', CAST(sale_day AS DATE), CAST(timezone('UTC', received_at) AS DATE)) AS delay
    FROM dated WHERE sale_day IS NOT NULL)
SELECT year, month, CAST(count(*) AS BIGINT) AS row_cnt,
    CAST(count(*) FILTER (WHERE delay > 1) AS BIGINT) AS late_cnt, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM delays GROUP BY year, month
"""

ARTICLE_SHARES_OVER_ONE_PERCENT_SQL = """
WITH counts AS (SELECT article_id, count(*) AS n FROM transactions WHERE article_id IS NOT NULL GROUP BY article_id)
SELECT article_id, n / (SELECT sum(n) FROM counts) AS share_est FROM counts
WHERE n / (SELECT sum(n) FROM counts) >= 0.01
"""

UNSCANNED_FILES_SQL = """
WITH parts AS (
    SELECT path, length, regexp_extract(path, '[^/]*$') AS name,
        CASE WHEN starts_with(path, 's3a://lake-raw-demo/images/')
             THEN substr(path, length('s3a://lake-raw-demo/images/') + 1) END AS rel
    FROM image_files),
reasons AS (
    SELECT path, CASE WHEN starts_with(name, '_') OR starts_with(name, '.') THEN 'hidden'
                      WHEN length = 0 THEN 'empty'
                      WHEN len(string_split(rel, '/')) - 1 >= 2 THEN 'too_deep' END AS reason
    FROM parts)
SELECT path, reason FROM reasons WHERE reason IS NOT NULL
"""

URI_PARTS_SQL = """
SELECT path, regexp_extract(path, '^[^:/]+://([^/]*)/?(.*)$', 1) AS bucket,
    regexp_extract(path, '^[^:/]+://([^/]*)/?(.*)$', 2) AS object_key
FROM image_files
"""

NAME_PREFIXES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, substr(regexp_extract(path, '[^/]*$'), 1, 3) AS name_prefix
FROM image_files
"""

CSV_OBJECTS_SQL = "SELECT key, last_modified, size FROM object_listing WHERE ends_with(key, '.csv')"

NEWEST_RESULT_CSV_SQL = """
SELECT key, last_modified, size FROM object_listing
WHERE starts_with(key, 'logs/athena/') AND ends_with(key, '.csv')
ORDER BY last_modified DESC, key ASC LIMIT 1
"""


def orphan_customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales month: all transactions rows, those whose customer is unknown, and how many such customers.

    Transactions are counted per customer and month before the join, so a frequent customer
    is one row of it. A null ``customer_id`` refers to nobody and is no orphan.
    """
    sales = with_year_month(read_table_file(spark, tables_dir, "transactions").select("t_dat", "customer_id"))
    known = read_table_file(spark, tables_dir, "customers").select("customer_id").where("customer_id is not null").distinct()
    per_customer = sales.groupBy("year", "month", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_customer.join(known.withColumn("known", F.lit(True)), "customer_id", "left")
    orphan = F.col("customer_id").isNotNull() & F.col("known").isNull()
    return joined.groupBy("year", "month").agg(
        F.sum("n").alias("row_cnt"),
        F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_cnt"),
        F.count_if(orphan).alias("orphan_customer_cnt"),
    )


def monthly_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, revenue and buyers per month, product group and channel, written as a table for dashboards.

    Re-delivered rows (equal in every column) count once. An article with several group names
    takes the least of them.
    """
    sales = with_year_month(read_table_file(spark, tables_dir, "transactions").distinct())
    groups = read_table_file(spark, tables_dir, "articles").groupBy("article_id").agg(F.min("product_group_name").alias("product_group_name"))
    keys = ["year", "month", "product_group_name", "sales_channel_id"]
    report = sales.join(groups, "article_id", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sale_cnt"), F.sum("price").alias("revenue"), F.countDistinct("customer_id").alias("customer_cnt")
    )
    target = new_run_folder(spark, "monthly-sales")
    report.write.parquet(target)
    return spark.read.schema(report.schema).parquet(target)


ORPHANS_PER_MONTH_SQL = f"""WITH {DATED_TRANSACTIONS_CTE},
marked AS (
    SELECT *, customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS orphan
    FROM with_parts)
SELECT year, month, CAST(count(*) AS BIGINT) AS row_cnt, CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_cnt,
    CAST(count(DISTINCT customer_id) FILTER (WHERE orphan) AS BIGINT) AS orphan_customer_cnt
FROM marked GROUP BY year, month
"""

MONTHLY_SALES_SQL = f"""WITH {DATED_TRANSACTIONS_CTE},
sales AS (SELECT DISTINCT * FROM with_parts),
names AS (SELECT article_id, min(product_group_name) AS product_group_name FROM articles GROUP BY article_id)
SELECT year, month, product_group_name, sales_channel_id, CAST(count(*) AS BIGINT) AS sale_cnt,
    sum(price) AS revenue, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_cnt
FROM sales LEFT JOIN names USING (article_id) GROUP BY ALL
"""
