"""Partitioned loads, CSV reads, run folders and catalog tables on small made-up rows."""

import collections
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakehold.operators.writers import csv_roundtrip, write_partitioned
from lakehold.plans import loads
from lakehold.plans.catalog_jobs import declare_customers_table
from lakehold.sources import read_csv, recover_partitions, table_columns
from lakehold.sources.schemas import ARTICLES_SCHEMA, CUSTOMERS_SCHEMA, TRANSACTIONS_SCHEMA
from lakehold.workspace import new_run_folder, shared_root

from tests.helpers import plan_text

# A made-up articles drop: quoted commas, doubled quotes, a newline, trailing spaces, empty and
# missing groups, repeated rows and non-ASCII text.
ARTICLE_CSV = (
    'article_id,product_code,prod_name,product_type_name,product_group_name,colour_group_name,'
    'department_name,index_name,garment_group_name,detail_desc\n'
    '0100000001,100000,"Tee, basic",T-shirt,Upper body,Black,D,Ladieswear,Jersey,"Soft ""cotton"" tee\n"\n'
    '0100000002,100000,Socks,Socks,Socks/Tights,White,D,Menswear,Socks,\n'
    '0100000003,100000,Bag,Bag,Accessories ,Red,D,Menswear,Acc,"  leading spaces"\n'
    '0100000004,100000,Bag,Bag,Accessories,Red,D,Menswear,Acc,Café crème\n'
    '0100000005,100000,Bag,Bag,"",Red,D,Menswear,Acc,x\n'
    '0100000006,100000,Bag,Bag,,Red,D,Menswear,Acc,x\n'
    '0100000006,100000,Bag,Bag,,Red,D,Menswear,Acc,x\n'
    '0100000007,100000,Ring,Ring,upper garments & Co,Gold,D,Menswear,Acc,Ça\n'
)


def _write(scratch, name, text):
    path = os.path.join(scratch, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_ingest_by_group_keeps_values_and_rows(spark, scratch):
    path = _write(scratch, "articles.csv", ARTICLE_CSV)
    source = read_csv(spark, path, ARTICLES_SCHEMA, multi_line=True)
    target = os.path.join(scratch, "out")
    loads.ingest(source, loads.ARTICLES, target)
    back = loads.read_loaded(spark, target, loads.ARTICLES)
    assert back.columns == [f.name for f in ARTICLES_SCHEMA.fields]
    got = collections.Counter(tuple(r) for r in back.collect())
    want = collections.Counter(
        tuple(None if (c == "product_group_name" and v == "") else v for c, v in zip(back.columns, r))
        for r in source.collect()
    )
    assert got == want
    groups = {r.product_group_name for r in back.collect()}
    assert {"Accessories ", "Accessories", "Socks/Tights", "upper garments & Co", None} <= groups
    tee = [r for r in back.collect() if r.article_id == "0100000001"][0]
    assert tee.detail_desc == 'Soft "cotton" tee\n' and tee.prod_name == "Tee, basic"


def test_inferred_csv_drops_leading_zeros(spark, scratch):
    path = _write(scratch, "a.csv", "article_id,product_code\n0100008009,100008\n0100008010,\n")
    df = read_csv(spark, path)
    assert dict(df.dtypes)["article_id"] == "int"
    assert [r.article_id for r in df.collect()] == [100008009, 100008010]


def test_declared_csv_keeps_empty_text_apart_from_null(spark, scratch):
    path = _write(scratch, "t.csv", 'paymentnumber,t_dat,customer_id\n1,"",c\n2,,c\n3," 2022-01-01 ",\n')
    df = read_csv(spark, path, "paymentnumber long, t_dat string, customer_id string")
    assert [(r.paymentnumber, r.t_dat, r.customer_id) for r in df.collect()] == [
        (1, "", "c"), (2, None, "c"), (3, " 2022-01-01 ", None)]


def test_month_load_puts_bad_dates_in_null_partition(spark, scratch):
    rows = [(1, "2019-12-31"), (2, "2020-01-01"), (3, "2020-02-29"), (3, "2020-02-01"), (4, None), (5, "not-a-date")]
    df = spark.createDataFrame(rows, "paymentnumber long, t_dat string")
    target = os.path.join(scratch, "tx")
    spec = loads.LoadSpec("t", ("year", "month"), ("paymentnumber",), df.schema, "t_dat")
    loads.ingest(df, spec, target)
    back = loads.read_loaded(spark, target, spec)
    per = collections.Counter((r.year, r.month) for r in back.collect())
    assert per == {(2019, 12): 1, (2020, 1): 1, (2020, 2): 2, (None, None): 2}
    assert os.path.isdir(os.path.join(target, "year=2020", "month=2"))


def test_file_row_cap(spark, scratch):
    df = spark.range(2500).select(F.col("id"), (F.col("id") % 2).alias("g"))
    target = os.path.join(scratch, "capped")
    write_partitioned(df.repartition(1), target, ["g"], max_rows_per_file=1000)
    for g, n in ((0, 1250), (1, 1250)):
        files = glob.glob(os.path.join(target, f"g={g}", "*.parquet"))
        sizes = sorted(pq.ParquetFile(f).metadata.num_rows for f in files)
        assert sum(sizes) == n and max(sizes) <= 1000 and len(files) >= 2


def test_append_keeps_copies_and_overwrites_replace(spark, scratch):
    df = spark.createDataFrame([("c1", 20), ("c2", 30), ("c3", None)], "customer_id string, age int")
    spec = loads.LoadSpec("c", ("age",), ("customer_id",), df.schema)
    target = os.path.join(scratch, "c")
    loads.ingest(df, spec, target)
    loads.ingest(df, spec, target)
    assert loads.read_loaded(spark, target, spec).count() == 6
    newer = spark.createDataFrame([("c1", 21)], "customer_id string, age int")
    loads.reload_snapshot(newer, spec, target)
    loads.reload_snapshot(newer, spec, target)
    assert [tuple(r) for r in loads.read_loaded(spark, target, spec).collect()] == [("c1", 21)]


def test_replace_present_partitions_only(spark, scratch):
    df = spark.createDataFrame([(1, "2023-01-05"), (2, "2023-02-01"), (3, "2023-02-02")], "paymentnumber long, t_dat string")
    spec = loads.LoadSpec("t", ("year", "month"), ("paymentnumber",), df.schema, "t_dat")
    target = os.path.join(scratch, "t")
    loads.ingest(df, spec, target)
    loads.replace_partitions(df.where(F.col("t_dat").startswith("2023-02")), spec, target)
    per = collections.Counter((r.year, r.month) for r in loads.read_loaded(spark, target, spec).collect())
    assert per == {(2023, 1): 1, (2023, 2): 2}


def test_month_scan_prunes_partitions(spark, tables_dir):
    df = loads.month_partition_scan(spark, tables_dir)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 2022)" in plan


def test_ingest_many_reports_a_failed_table_and_loads_the_rest(spark, scratch):
    good = spark.createDataFrame([("c1", 20), ("c2", None)], "customer_id string, age int")
    spec = loads.LoadSpec("c", ("age",), ("customer_id",), good.schema)
    bad = good.select(F.raise_error(F.lit("boom")).cast("string").alias("customer_id"), "age")
    def unreadable():
        return spark.read.parquet(os.path.join(scratch, "no-such-table.parquet"))

    report = loads.ingest_many(
        spark,
        [("good", good, spec, os.path.join(scratch, "g")), ("bad", bad, spec, os.path.join(scratch, "b")),
         ("missing", unreadable, spec, os.path.join(scratch, "m"))],
    )
    assert {tuple(r) for r in report.collect()} == {("good", 2, "ok"), ("bad", 0, "failed"), ("missing", 0, "failed")}
    assert loads.read_loaded(spark, os.path.join(scratch, "g"), spec).count() == 2


def test_csv_result_roundtrip_keeps_nulls_and_types(spark, scratch):
    df = spark.createDataFrame([(None, 2), (" c1 ", 3), ("", 2)], "customer_id string, duplication_cnt bigint")
    back = csv_roundtrip(spark, df, os.path.join(scratch, "res"))
    assert back.dtypes == df.dtypes
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    empty = spark.createDataFrame([], df.schema)
    back_empty = csv_roundtrip(spark, empty, os.path.join(scratch, "res-empty"))
    assert back_empty.count() == 0 and back_empty.dtypes == df.dtypes


def test_catalog_table_over_existing_folder(spark, scratch):
    rows = [("c1", 1.0, None, "ACTIVE", "NONE", "p", 24), ("c2", None, None, None, "None", "p", None)]
    df = spark.createDataFrame(rows, CUSTOMERS_SCHEMA)
    target = os.path.join(scratch, "customers")
    loads.ingest(df, loads.CUSTOMERS, target)
    name = "customers_catalog_test"
    declare_customers_table(spark, name, target)
    declare_customers_table(spark, name, target)
    assert spark.table(name).count() == 0
    recover_partitions(spark, name)
    recover_partitions(spark, name)
    assert spark.table(name).count() == 2
    cols = [(r.position, r.col_name, r.data_type, r.is_partition) for r in table_columns(spark, name).collect()]
    assert cols[0] == (1, "customer_id", "string", False) and cols[-1] == (7, "age", "int", True)


def test_run_folders_live_under_the_checkpoint_dir(spark):
    root = shared_root(spark)
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_transactions_schema_is_declared():
    assert [f.name for f in TRANSACTIONS_SCHEMA.fields] == [
        "paymentnumber", "t_dat", "customer_id", "article_id", "price", "sales_channel_id", "received_at"]


def test_audit_queries_over_catalog_tables(spark, scratch):
    from lakehold.sources import table_checks

    rows = [("c1", None, None, None, None, "p", 24), ("c1", None, None, None, None, "p", 25),
            (None, None, None, None, None, "p", None), (None, None, None, None, None, "p", None)]
    df = spark.createDataFrame(rows, CUSTOMERS_SCHEMA)
    target = os.path.join(scratch, "customers")
    loads.ingest(df, loads.CUSTOMERS, target)
    declare_customers_table(spark, "customers_checks_test", target)
    recover_partitions(spark, "customers_checks_test")
    df.createOrReplaceTempView("customers_checks_source")
    checks = table_checks(spark, "customers_checks_test", "customers_checks_source", "customer_id")
    assert checks["partition_cnt"].first()[0] == 4 and checks["source_cnt"].first()[0] == 4
    assert {tuple(r) for r in checks["duplicates"].collect()} == {("c1", 2), (None, 2)}
    from lakehold.plans.audits import audit_catalog_tables

    verdict = audit_catalog_tables(spark, "customers_checks_test", "customers_checks_source", ["customer_id"]).first()
    assert (verdict.source_cnt, verdict.partition_cnt, verdict.duplicate_key_cnt, verdict.passed) == (4, 4, 2, False)


def test_empty_load_reads_back_with_its_schema(spark, scratch):
    empty = spark.createDataFrame([], "paymentnumber long, t_dat string")
    spec = loads.LoadSpec("t", ("year", "month"), ("paymentnumber",), empty.schema, "t_dat")
    target = os.path.join(scratch, "empty")
    loads.ingest(empty, spec, target)
    back = loads.read_loaded(spark, target, spec)
    assert back.count() == 0 and back.columns == ["paymentnumber", "t_dat", "year", "month"]
    verdict = counts_of(spark, empty, back)
    assert (verdict.source_cnt, verdict.partition_cnt, verdict.passed) == (0, 0, True)


def counts_of(spark, source, output):
    from lakehold.operators.counts import audit_counts

    return audit_counts(source, output, ["paymentnumber"]).first()


def test_daily_run_writes_chunked_duplicate_reports(spark, scratch, tables_dir):
    import json

    from lakehold.operators.counts import duplicate_keys
    from lakehold.plans.audits import daily_run
    from lakehold.sources import read_table_file

    source = read_table_file(spark, tables_dir, "customers")
    verdict = daily_run(
        spark, source, loads.CUSTOMERS, os.path.join(scratch, "customers"), "customers_chunked_test",
        os.path.join(scratch, "reports"), report_max_records=2,
    ).first()
    assert verdict.partition_cnt == source.count()
    reports = spark.read.json(os.path.join(scratch, "reports")).collect()
    counts_msgs = {r.check: json.loads(r.report.split("\n", 1)[1]) for r in reports if r.check != "duplicates"}
    assert counts_msgs["partition_cnt"] == [{"partition_cnt": verdict.partition_cnt}]
    assert counts_msgs["source_cnt"] == [{"source_cnt": verdict.source_cnt}]
    parts = sorted((r.part, r.report) for r in reports if r.check == "duplicates")
    records = [rec for _, text in parts for rec in json.loads(text.split("\n", 1)[1])]
    assert all(len(json.loads(text.split("\n", 1)[1])) <= 2 for _, text in parts)
    expected = sorted(
        ({"customer_id": r.customer_id, "duplication_cnt": r.duplication_cnt}
         for r in duplicate_keys(source, ["customer_id"]).collect()),
        key=lambda d: (d["customer_id"] is not None, d["customer_id"] or ""),
    )
    assert records == expected
