"""Recommendations, forecasts, bucketed tables and sales streams. All rows are made up for the tests."""

import datetime
import os
import random

from lakehold.plans import audits, loads, sales_analysis
from lakehold.plans.customer_value import purchase_figures, store_bucketed
from lakehold.plans.loads import TRANSACTIONS, read_loaded
from lakehold.streaming import incremental_ingest
from lakehold.streaming.sales import close_months, once_within

from tests.helpers import plan_text


def sale(number, day="2022-05-03", received="2022-05-04", customer="c", price=1.0):
    return (number, day, customer, "0100", price, 1, datetime.datetime.fromisoformat(received))


def test_bucketed_tables_join_without_a_shuffle(spark, tables_dir):
    tables = [store_bucketed(spark, spark.read.parquet(f"{tables_dir}/{t}.parquet"), f"test_{t}", "customer_id", 4) for t in ("customers", "transactions")]
    figures = purchase_figures(*tables)
    assert figures.count() > 0
    assert "Exchange" not in plan_text(figures)


def test_forecast_repeats_last_year_with_growth(spark):
    weeks = [(-w, g, (20 if w % 52 == 50 else 10) * n * (2 if w < 52 else 1)) for w in range(104) for g, n in (("x", 1), (None, 3))]
    got = sales_analysis.forecast_weeks(spark.createDataFrame(weeks, "week int, product_group_name string, sales long"))
    cells = {(r["week"], r["product_group_name"]): r["forecast_cnt"] for r in got.collect()}
    assert len(cells) == 16 and abs(cells[2, "x"] - 80) < 1 and abs(cells[1, None] - 120) < 2
    short = spark.createDataFrame([(0, "x", 4), (-1, "x", 6)], "week int, product_group_name string, sales long")
    assert {r["forecast_cnt"] for r in sales_analysis.forecast_weeks(short).collect()} == {5.0}


def test_forecast_of_held_out_weeks_is_close(spark, data_root):
    proof = sales_analysis.forecast_weekly_demand(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert (proof["actual_cnt"] - proof["forecast_cnt"]).abs().sum() <= 0.25 * proof["actual_cnt"].sum()
    assert proof["week_start"].nunique() == 8 and (proof["forecast_cnt"] >= 0).all()


def test_late_sales_dont_change_closed_months(spark, scratch):
    write = lambda *rows: spark.createDataFrame(rows, TRANSACTIONS.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    figures = lambda: sorted(tuple(r) for r in close_months(spark, spark.readStream.schema(TRANSACTIONS.schema).parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/state").collect())
    write(sale(1), sale(1), sale(2, received="2022-06-07T23:59:59"), sale(3, day="N/A"))
    assert figures() == [(2022, 5, 2, 2.0, 0, None)]
    write(sale(1), sale(4, received="2022-06-08"), sale(5, day="2022-12-31", received="2023-01-07", price=None))
    expected = [(2022, 5, 2, 2.0, 1, 1.0), (2022, 12, 1, None, 0, None)]
    assert figures() == expected
    assert figures() == expected  # nothing new has arrived


def test_redelivered_sales_load_once_across_a_restart(spark, scratch):
    def run(*rows):
        spark.createDataFrame(rows, TRANSACTIONS.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        incremental_ingest(
            spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/state", TRANSACTIONS.schema, TRANSACTIONS.partition_by,
            file_format="parquet", prepare=lambda stream: TRANSACTIONS.prepare(once_within(stream)),
        )
        return sorted((r["paymentnumber"], r["price"]) for r in read_loaded(spark, f"{scratch}/table", TRANSACTIONS).collect())

    assert run(sale(1), sale(1), sale(1, price=2.0)) == [(1, 1.0), (1, 2.0)]
    assert run(sale(1), sale(2, received="2022-06-20")) == [(1, 1.0), (1, 2.0), (2, 1.0)]
    assert run(sale(2, received="2022-06-20"), sale(3, received="2022-07-01")) == [(1, 1.0), (1, 2.0), (2, 1.0), (3, 1.0)]


def test_each_drop_is_audited_on_its_own_rows(spark, scratch):
    run = lambda *rows: tuple(audits.audit_drop(spark, spark.createDataFrame(rows, TRANSACTIONS.schema), TRANSACTIONS, f"{scratch}/table").first())
    assert run(sale(1), sale(2), sale(2)) == (3, 3, 3, True, 1, False)
    assert run(sale(3), sale(4, day=None)) == (2, 2, 5, True, 0, True)
    assert run(sale(1)) == (1, 1, 6, True, 1, False)
    assert run() == (0, 0, 6, True, 0, True)


def test_keys_of_earlier_drops_meet_a_filter_before_the_shuffle(spark, scratch):
    drop = lambda *numbers: spark.createDataFrame([sale(n) for n in numbers], TRANSACTIONS.schema)
    audits.audit_drop(spark, drop(*range(100)), TRANSACTIONS, f"{scratch}/table")
    verdict = audits.audit_drop(spark, drop(99, 100), TRANSACTIONS, f"{scratch}/table")
    assert verdict.first()["duplicate_key_cnt"] == 1
    assert "bloom_bits" in plan_text(verdict)


def test_damaged_records_are_kept_whole(spark, scratch):
    # Deliberately damaged records: a field missing, a field too many, a price that is no number.
    good = ['1,2022-05-03,c,0100,1.5,1,2022-05-04T00:00:00Z', '2,N/A,"a, ""b""",,,,2022-05-04T00:00:00Z']
    bad = ["3,2022-05-03,c,0100,1.5,1", "4,2022-05-03,c,0100,1.5,1,2022-05-04T00:00:00Z,x", "5,2022-05-03,c,0100,n/a,1,2022-05-04T00:00:00Z", "six,,,,,,"]
    with open(f"{scratch}/drop.csv", "w") as f:
        f.write("\n".join([",".join(TRANSACTIONS.schema.names), *good, *bad]))
    loads.load_csv_with_quarantine(spark, f"{scratch}/drop.csv", TRANSACTIONS, f"{scratch}/table", f"{scratch}/aside")
    assert sorted((r["paymentnumber"], r["customer_id"], r["year"]) for r in read_loaded(spark, f"{scratch}/table", TRANSACTIONS).collect()) == [(1, "c", 2022), (2, 'a, "b"', None)]
    aside = loads.read_quarantine(spark, f"{scratch}/aside", TRANSACTIONS).collect()
    assert sorted(r["record"] for r in aside) == sorted(bad)
    assert {r["paymentnumber"] for r in aside} == {3, 4, 5, None}
