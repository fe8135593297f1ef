"""The monthly reports against their SQL, and on rows made up for the test."""

import pytest

from lakehold.plans import reports
from tests.helpers import duck, same_as_sql

JOBS = [(reports.orphan_customer_rows, reports.ORPHANS_PER_MONTH_SQL), (reports.monthly_sales_report, reports.MONTHLY_SALES_SQL)]


@pytest.mark.parametrize("job, sql", JOBS)
def test_reports_match_their_sql(spark, tables_dir, odd_dir, job, sql):
    for tables in (tables_dir, odd_dir):
        same_as_sql(job(spark, tables), duck(tables), sql)


def test_small_sales(spark, scratch):
    sales = [("2022-01-05", "a", "1", 2.0, 1), ("2022-01-05", "a", "1", 2.0, 1), ("2022-01-06T10:00", "x", "1", None, 1), ("2022-01-07", None, "2", 1.0, 1), ("2022-02-30", "x", "3", None, 2)]
    spark.createDataFrame(sales, "t_dat string, customer_id string, article_id string, price double, sales_channel_id int").write.parquet(f"{scratch}/transactions.parquet")
    spark.createDataFrame([("a",), ("a",), (None,)], "customer_id string").write.parquet(f"{scratch}/customers.parquet")
    spark.createDataFrame([("1", "Shoes"), ("1", "Bags"), ("2", None)], "article_id string, product_group_name string").write.parquet(f"{scratch}/articles.parquet")
    assert {tuple(r) for r in reports.orphan_customer_rows(spark, scratch).collect()} == {(2022, 1, 4, 1, 1), (None, None, 1, 1, 1)}
    assert {tuple(r) for r in reports.monthly_sales_report(spark, scratch).collect()} == {(2022, 1, "Bags", 1, 2, 2.0, 2), (2022, 1, None, 1, 1, 1.0, 0), (None, None, None, 2, 1, None, 1)}
