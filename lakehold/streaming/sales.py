"""Streams of sales that arrive late or more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.dates import with_year_month
from lakehold.sources.schemas import TRANSACTIONS_SCHEMA
from lakehold.workspace import folder_names, new_run_folder


def once_within(stream: DataFrame, received: str = "received_at", delay: str = "62 days") -> DataFrame:
    """Let every distinct row of a stream through once, however often it is delivered within ``delay``.

    Rows are the same if all columns are, null equal to null. What the stream remembers is bounded: rows
    received longer than ``delay`` before the newest one are forgotten, and such rows are no longer let in.
    """
    columns = stream.columns
    return stream.withWatermark(received, delay).dropDuplicatesWithinWatermark(columns)


def closing_time(days: int = 8) -> Column:
    """When the month of ``year`` and ``month`` closes: midnight (UTC) of that day in the month after."""
    next_month = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    seconds = (F.unix_date(next_month) + days - 1).cast("long") * 86_400
    return F.timestamp_seconds(seconds)


def month_figures(sales: DataFrame, days: int = 8) -> DataFrame:
    """Sales and revenue of each month, those received before it closed apart from later ones.

    Exact repeats count once. Sales without a valid date belong to no month and are left out.
    """
    dated = with_year_month(sales.dropDuplicates()).where("year is not null")
    closed = F.col("received_at") < closing_time(days)
    marked = dated.select("year", "month", "price", F.coalesce(closed, F.lit(False)).alias("closed"))
    return marked.groupBy("year", "month").agg(
        F.count_if("closed").alias("closed_cnt"), F.sum(F.when(F.col("closed"), F.col("price"))).alias("closed_revenue"),
        F.count_if(~F.col("closed")).alias("late_cnt"), F.sum(F.when(~F.col("closed"), F.col("price"))).alias("late_revenue"),
    )


def close_months(spark: SparkSession, sales: DataFrame, target: str, checkpoint: str, days: int = 8) -> DataFrame:
    """Keep the figures of :func:`month_figures` up to date over a stream; returns them as of now.

    A month's closed figures only ever count sales received before its closing time, so later sales
    can't change them. Takes what has arrived and stops; run it again with the same ``checkpoint`` for
    more. Every batch writes all months to a new folder of ``target``, so a repeated batch does no harm.
    Since a sale may be sent again at any time, the stream remembers every distinct sale.
    """
    def write(figures: DataFrame, batch: int) -> None:
        figures.coalesce(1).write.mode("overwrite").parquet(f"{target}/batch-{batch:09d}")

    query = month_figures(sales, days).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(write).start()
    query.awaitTermination()
    finished = [name for name in folder_names(spark, target) if "_SUCCESS" in folder_names(spark, f"{target}/{name}")]
    schema = "year int, month int, closed_cnt long, closed_revenue double, late_cnt long, late_revenue double"
    return spark.read.schema(schema).parquet(f"{target}/{finished[-1]}") if finished else spark.createDataFrame([], schema)


def close_sales_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all transactions and return each month's closed and late figures."""
    work = new_run_folder(spark, "closed-months")
    sales = spark.readStream.schema(TRANSACTIONS_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/transactions.parquet*")
    return close_months(spark, sales, f"{work}/months", f"{work}/checkpoint")


# Reference SQL (DuckDB, tables as views under their names).
CLOSED_MONTHS_SQL = r"""
WITH dated AS (
    SELECT price, received_at AT TIME ZONE 'UTC' AS received,
        try_strptime(regexp_extract(trim(t_dat), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS day
    FROM (SELECT DISTINCT * FROM transactions)),
marked AS (
    SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, price,
        received < date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS closed
    FROM dated WHERE day IS NOT NULL)
SELECT year, month, count(*) FILTER (WHERE closed) AS closed_cnt, sum(price) FILTER (WHERE closed) AS closed_revenue,
    count(*) FILTER (WHERE NOT closed) AS late_cnt, sum(price) FILTER (WHERE NOT closed) AS late_revenue
FROM marked GROUP BY year, month
"""
