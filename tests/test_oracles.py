"""Each job over the raw tables equals its reference SQL, on the small tables
and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from lakehold.plans import audits, catalog_jobs, customer_value, loads, maintenance, predictions, reports, runs, sales_analysis
from lakehold.streaming import sales as sales_streams

from tests.helpers import duck, same_as_sql

CASES = [
    (audits.row_count, audits.RAW_TABLE_ROWS_SQL),
    (audits.duplicate_keys, audits.DUPLICATE_PAYMENT_NUMBERS_SQL),
    (audits.duplicate_rows, audits.REPEATED_TRANSACTION_ROWS_SQL),
    (audits.conflicting_key_versions, audits.CUSTOMER_VERSIONS_SQL),
    (audits.null_key_counts, audits.NULL_KEYS_SQL),
    (audits.json_report, audits.REPEATED_PRODUCT_NAMES_REPORT_SQL),
    (audits.result_csv_roundtrip, audits.DUPLICATE_CUSTOMER_IDS_SQL),
    (audits.preview_rows, audits.FIRST_20_TRANSACTIONS_SQL),
    (audits.audit_customers, audits.CUSTOMERS_AUDIT_SQL),
    (audits.audit_articles, audits.ARTICLES_AUDIT_SQL),
    (audits.audit_transactions, audits.TRANSACTIONS_AUDIT_SQL),
    (audits.audit_all_tables, audits.ALL_AUDITS_SQL),
    (audits.audit_reports_json, audits.AUDIT_REPORTS_SQL),
    (audits.daily_customers_run, audits.CUSTOMERS_AUDIT_SQL),
    (audits.daily_articles_run, audits.ARTICLES_AUDIT_SQL),
    (audits.daily_transactions_run, audits.TRANSACTIONS_AUDIT_SQL),
    (loads.ingest_transactions_parquet_by_month, loads.TRANSACTIONS_WITH_MONTH_SQL),
    (loads.ingest_all_tables, loads.ALL_TABLES_LOADED_SQL),
    (loads.month_partition_scan, loads.JUNE_2022_ROWS_SQL),
    (loads.partition_row_counts, loads.ROWS_PER_MONTH_SQL),
    (loads.parquet_scan, loads.CUSTOMERS_AS_STORED_SQL),
    (loads.capped_file_write, loads.FILES_PER_CHANNEL_SQL),
    (loads.partitioned_write, loads.ROWS_PER_INDEX_AND_GROUP_SQL),
    (loads.date_parts, loads.DATE_PARTS_SQL),
    (catalog_jobs.create_external_table_job, catalog_jobs.CUSTOMERS_TABLE_COLUMNS_SQL),
    (catalog_jobs.recover_partitions_job, catalog_jobs.ROWS_PER_AGE_SQL),
    (catalog_jobs.register_customers_table, catalog_jobs.CUSTOMERS_TABLE_REGISTRATION_SQL),
    (catalog_jobs.duplicate_customers_by_sql, audits.DUPLICATE_CUSTOMER_IDS_SQL),
    (reports.late_rows_report, reports.LATE_ROWS_PER_MONTH_SQL),
    (reports.heavy_hitter_articles, reports.ARTICLE_SHARES_OVER_ONE_PERCENT_SQL),
    (reports.unscanned_image_files, reports.UNSCANNED_FILES_SQL),
    (reports.uri_split, reports.URI_PARTS_SQL),
    (reports.name_prefix, reports.NAME_PREFIXES_SQL),
    (reports.suffix_filter, reports.CSV_OBJECTS_SQL),
    (reports.latest_result_file, reports.NEWEST_RESULT_CSV_SQL),
    (runs.latest_per_key, runs.NEWEST_RUN_PER_JOB_SQL),
    (runs.latest_dag_run, runs.NEWEST_CUSTOMERS_LOAD_SQL),
    (runs.latest_successful_run_per_dag, runs.NEWEST_SUCCESS_PER_JOB_SQL),
    (predictions.latest_prediction_per_image, predictions.NEWEST_CLASS_PER_IMAGE_SQL),
    (predictions.class_changes_between_runs, predictions.IMAGES_WITH_CHANGED_CLASS_SQL),
    (predictions.class_counts_per_run, predictions.FILES_PER_CLASS_AND_RUN_SQL),
    (predictions.repeated_predictions, predictions.REPEATED_PREDICTIONS_SQL),
    (predictions.route_plan, predictions.LOGGED_DESTINATIONS_SQL),
    (predictions.predicted_classes_by_product_group, predictions.CLASSES_BY_GROUP_SQL),
    (predictions.predictor_accuracy, predictions.ACCURACY_PER_CLASS_SQL),
    (sales_analysis.sales_to_unfinished_members, sales_analysis.UNFINISHED_MEMBERS_SALES_SQL),
    (maintenance.erase_customers, maintenance.ERASED_PER_PARTITION_SQL),
    (maintenance.export_customer_data, maintenance.EXPORTED_ROWS_SQL),
    (customer_value.bucketed_customer_value, customer_value.CUSTOMER_VALUE_SQL),
    (sales_streams.close_sales_months, sales_streams.CLOSED_MONTHS_SQL),
    (sales_analysis.customer_retention, sales_analysis.RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql):
    same_as_sql(job(spark, tables_dir), duck(tables_dir), sql)


ODD_CASES = [c for c in CASES if c[0] in (
    audits.duplicate_keys, audits.duplicate_rows, audits.conflicting_key_versions, audits.null_key_counts,
    audits.json_report, audits.result_csv_roundtrip, audits.audit_transactions, audits.audit_reports_json,
    loads.ingest_transactions_parquet_by_month, reports.late_rows_report, runs.latest_per_key,
    predictions.latest_prediction_per_image, predictions.route_plan, predictions.predicted_classes_by_product_group,
    predictions.predictor_accuracy, maintenance.erase_customers, maintenance.export_customer_data,
    customer_value.bucketed_customer_value, sales_streams.close_sales_months, sales_analysis.customer_retention,
)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    same_as_sql(job(spark, odd_dir), duck(odd_dir), sql)


DATED = r"""
WITH d AS (SELECT *, try_strptime(regexp_extract(trim(t_dat), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS day
           FROM transactions)
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS n,
       count(DISTINCT customer_id) AS exact
FROM d GROUP BY 1, 2
"""


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_distinct_customers_per_month_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {(y, m): (n, e) for y, m, n, e in duck(folder).execute(DATED).fetchall()}
    got = {(r.year, r.month): (r.row_cnt, r.distinct_customers_est)
           for r in reports.approx_distinct_customers_per_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (n, est) in got.items():
        assert n == exact[k][0]
        assert abs(est - exact[k][1]) <= 0.05 * exact[k][1]


def test_distinct_keys_within_five_percent(spark, tables_dir):
    con = duck(tables_dir)
    got = {r.table_name: r for r in reports.approx_distinct_keys(spark, tables_dir).collect()}
    for table, key in (("articles", "article_id"), ("customers", "customer_id"), ("transactions", "paymentnumber")):
        n, exact = con.execute(f"SELECT count(*), count(DISTINCT {key}) FROM {table}").fetchone()
        assert got[table].row_cnt == n
        assert abs(got[table].distinct_keys_est - exact) <= 0.05 * exact


def test_file_size_quantiles_within_rank_error(spark, tables_dir):
    sizes = duck(tables_dir).execute(
        "SELECT substr(regexp_extract(path, '[^/]*$'), 1, 3), length FROM image_files WHERE length > 0").fetchall()
    groups = {}
    for prefix, length in sizes:
        groups.setdefault(prefix, []).append(length)
    got = reports.approx_file_size_quantiles(spark, tables_dir).collect()
    assert {r.name_prefix for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.name_prefix])
        assert r.file_cnt == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in values) / len(values) >= q - 0.01
            assert sum(x < v for x in values) / len(values) <= q + 0.01


def test_audit_counts_the_source_without_its_columns(spark, tables_dir):
    from tests.helpers import plan_text

    verdict = audits.audit_transactions(spark, tables_dir)
    verdict.collect()
    scans = [line for line in plan_text(verdict).splitlines() if "FileScan" in line and "transactions.parquet" in line]
    assert scans and all("FileScan parquet []" in line or "ReadSchema: struct<>" in line for line in scans)
