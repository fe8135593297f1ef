"""What customers come back for, and how much will be sold next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.dates import sales_date
from lakehold.operators.bloom import rows_of_keys
from lakehold.sources.readers import read_table_file
from lakehold.workspace import written

HORIZON, YEAR = 8, 52  # weeks


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase, how many customers buy again in each later month, and their share.

    Sales without a customer or a valid date are left out.
    """
    day = sales_date("t_dat")
    sales = read_table_file(spark, tables_dir, "transactions").where("customer_id is not null")
    months = sales.select("customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).where("month is not null")
    # A customer has few months, however often they buy.
    bought = months.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    first = F.array_min("months")
    active = bought.select(first.alias("first"), F.explode("months").alias("month"))
    counted = active.groupBy("first", (F.col("month") - F.col("first")).alias("month_no")).agg(F.count(F.lit(1)).alias("customer_cnt"))
    cohorts = counted.where("month_no = 0").select("first", F.col("customer_cnt").alias("cohort_cnt"))
    name = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return counted.join(F.broadcast(cohorts), "first").select(
        name.alias("cohort_month"), "month_no", "customer_cnt", (F.col("customer_cnt") / F.col("cohort_cnt")).alias("customer_share")
    )


def forecast_weeks(weekly: DataFrame) -> DataFrame:
    """Forecast the sales of each group for the next ``HORIZON`` weeks.

    ``weekly`` holds ``week`` (0 is the last week known, earlier ones are negative), ``product_group_name``
    and ``sales``. All sales together are expected to repeat last year's week, scaled by the growth
    since; without such a week, the mean of the last eight. Each group gets its share of the last year,
    as a single group's own weeks say little. Returns ``week`` from 1, the group and ``forecast_cnt``.
    """
    total = weekly.groupBy("week").agg(F.sum("sales").alias("total"))
    year_before = total.select((F.col("week") + YEAR).alias("week"), F.col("total").alias("year_before"))
    both = total.join(year_before, "week")
    growth = both.agg(F.sum("total") / F.sum("year_before")).scalar()
    usual = total.where(F.col("week") > -HORIZON).agg(F.avg("total")).scalar()
    recent = F.when(F.col("week") > -YEAR, F.col("sales")).otherwise(0)
    whole = weekly.agg(F.sum(recent)).scalar()
    groups = weekly.groupBy("product_group_name").agg((F.sum(recent) / whole).alias("part"))
    ahead = groups.select("product_group_name", "part", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("week"))
    expected = F.coalesce(F.col("year_before") * growth, usual, F.lit(0.0)) * F.coalesce("part", F.lit(0.0))
    return ahead.join(year_before, "week", "left").select("week", "product_group_name", expected.alias("forecast_cnt"))


def forecast_weekly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast weekly sales per product group, and prove it on the last eight weeks.

    Returns the weeks held out, each with its sales and what earlier sales alone would have forecast. The
    forecast for the eight weeks after the latest sale is written to a run folder, ``demand-forecast``.
    Exact repeats of a sale count once.
    """
    sales = read_table_file(spark, tables_dir, "transactions").dropDuplicates().select("article_id", sales_date("t_dat").alias("day")).where("day is not null")
    groups = read_table_file(spark, tables_dir, "articles").groupBy("article_id").agg(F.min("product_group_name").alias("product_group_name"))
    # Sales are counted by article and day before they meet the catalogue.
    daily = written(spark, sales.groupBy("article_id", "day").agg(F.count(F.lit(1)).alias("n")).join(groups, "article_id", "left").groupBy("product_group_name", "day").agg(F.sum("n").alias("n")), "daily-sales")
    latest = daily.agg(F.max("day")).scalar()
    week = -F.floor(F.datediff(latest, "day") / 7).cast("int")
    weekly = written(spark, daily.groupBy(week.alias("week"), "product_group_name").agg(F.sum("n").alias("sales")), "weekly-sales")
    starts = lambda w: F.date_add(latest, w * 7 - 6).alias("week_start")
    written(spark, forecast_weeks(weekly).select(starts(F.col("week")), "product_group_name", "forecast_cnt"), "demand-forecast")

    known = weekly.where(F.col("week") <= -HORIZON).withColumn("week", F.col("week") + HORIZON)
    actual = weekly.select((F.col("week") + HORIZON).alias("at"), F.col("product_group_name").alias("of"), "sales")
    same = (F.col("week") == F.col("at")) & F.col("product_group_name").eqNullSafe(F.col("of"))
    proof = forecast_weeks(known).join(actual, same, "left")
    return proof.select(starts(F.col("week") - HORIZON), "product_group_name", F.coalesce("sales", F.lit(0)).cast("long").alias("actual_cnt"), "forecast_cnt")


def sales_to_unfinished_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sales to customers who began to join the club but never finished, for an invitation that suits them.

    The list grows with the customers, so sales are tested against a filter of it, and only those
    that pass are shuffled to be compared with the list itself.
    """
    customers = read_table_file(spark, tables_dir, "customers")
    asked = customers.where("club_member_status = 'PRE-CREATE'").select("customer_id")
    return rows_of_keys(read_table_file(spark, tables_dir, "transactions"), "customer_id", asked)


# Reference SQL (DuckDB, tables as views under their names).
UNFINISHED_MEMBERS_SALES_SQL = """
SELECT * FROM transactions WHERE customer_id IN (SELECT customer_id FROM customers WHERE club_member_status = 'PRE-CREATE')
"""

RETENTION_SQL = r"""
WITH sales AS (
    SELECT DISTINCT customer_id, date_trunc('month', try_strptime(regexp_extract(trim(t_dat), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d')) AS m
    FROM transactions WHERE customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, min(m) AS first FROM sales WHERE m IS NOT NULL GROUP BY customer_id),
counted AS (
    SELECT first, date_diff('month', first, m)::INTEGER AS month_no, count(*) AS customer_cnt
    FROM sales JOIN cohorts USING (customer_id) WHERE m IS NOT NULL GROUP BY ALL)
SELECT strftime(first, '%Y-%m') AS cohort_month, month_no, customer_cnt,
    customer_cnt / max(customer_cnt) FILTER (WHERE month_no = 0) OVER (PARTITION BY first) AS customer_share
FROM counted
"""
