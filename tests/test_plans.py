"""Physical plans: pruning, bounded top-k and map-side aggregation reach the scans."""

import re

from lakehold.plans import audits, reports, runs

from tests.helpers import plan_text


def scan_schemas(plan):
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_duplicate_keys_read_only_the_key(spark, tables_dir):
    plan = plan_text(audits.duplicate_keys(spark, tables_dir))
    assert scan_schemas(plan) == ["struct<paymentnumber:bigint>"]
    assert "partial_count" in plan


def test_row_counts_read_no_column(spark, tables_dir):
    plan = plan_text(audits.row_count(spark, tables_dir))
    assert set(scan_schemas(plan)) == {"struct<>"}


def test_newest_result_file_is_a_bounded_top_one(spark, tables_dir):
    plan = plan_text(reports.latest_result_file(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan and "limit=1" in plan
    assert "PushedFilters: [IsNotNull(key), StringStartsWith(key,logs/" in plan


def test_newest_run_per_job_aggregates_without_a_window(spark, tables_dir):
    plan = plan_text(runs.latest_per_key(spark, tables_dir))
    assert "Window" not in plan and "partial_max" in plan


def test_late_rows_read_two_columns(spark, tables_dir):
    plan = plan_text(reports.late_rows_report(spark, tables_dir))
    assert scan_schemas(plan) == ["struct<t_dat:string,received_at:timestamp>"]
