"""Rewrites of loaded tables, also when they are stopped midway. All rows are made up for the tests."""

import glob
import os

import pytest

from lakehold.operators import rewrites
from lakehold.plans import loads, maintenance
from lakehold.plans.loads import CUSTOMERS, LoadSpec, ingest, read_loaded
from tests.helpers import plan_text


def customer(key, age, status="ACTIVE"):
    return (key, None, 1.0, status, "NONE", "p", age)


ROWS = [customer("a", 20), customer("a", 30), customer("b", 20), customer("c", 30), customer("d", None), customer(None, 20), customer("e", 40)]


def loaded(spark, rows, folder):
    ingest(spark.createDataFrame(rows, CUSTOMERS.schema), CUSTOMERS, folder)
    return folder


def held(spark, folder):
    return sorted(((r["customer_id"], r["age"]) for r in read_loaded(spark, folder, CUSTOMERS).collect()), key=str)


def ids_on_disk(spark, *folders):
    files = [f for folder in folders for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)]
    return {r[0] for f in files for r in spark.read.parquet(f).select("customer_id").collect()} if files else set()


def test_erased_customers_are_in_no_file(spark, scratch):
    table = loaded(spark, ROWS, f"{scratch}/customers")
    untouched = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/age=__HIVE*/*.parquet")}
    report = maintenance.erase_rows(spark, spark.createDataFrame([("a",), ("e",), ("A",)], "customer_id string"), table, CUSTOMERS)
    assert {(r["age"], r["erased_cnt"], r["row_cnt"]) for r in report.collect()} == {(20, 1, 2), (30, 1, 1), (40, 1, 0), (None, 0, 1)}
    assert held(spark, table) == [("b", 20), ("c", 30), ("d", None), (None, 20)]
    copies = [f"{p}/rows" for p in glob.glob(f"{rewrites.journal_of(table)}/*")]
    assert copies and ids_on_disk(spark, table) == {"b", "c", "d", None} and ids_on_disk(spark, *copies) == set()
    assert {f: os.stat(f).st_mtime_ns for f in untouched} == untouched


class Stopped(Exception):
    pass


def stop(*_, **__):
    raise Stopped


def test_a_rewrite_stopped_before_its_journal_is_complete_changes_nothing(spark, scratch, monkeypatch):
    table = loaded(spark, ROWS, f"{scratch}/customers")
    gone = spark.createDataFrame([("a",)], "customer_id string")
    with monkeypatch.context() as m, pytest.raises(Stopped):
        m.setattr(rewrites, "write_partitioned", stop)
        maintenance.erase_rows(spark, gone, table, CUSTOMERS)
    assert len(held(spark, table)) == len(ROWS)
    assert maintenance.finish(spark, table, CUSTOMERS) == 0
    maintenance.erase_rows(spark, gone, table, CUSTOMERS)
    assert len(held(spark, table)) == len(ROWS) - 2


def test_a_rewrite_stopped_while_it_replaces_files_can_be_finished(spark, scratch, monkeypatch):
    table = loaded(spark, ROWS, f"{scratch}/customers")

    def stop_after_delete(rows, target, partition_by, **options):
        # What a killed overwrite leaves: the old files of a partition are gone, the new ones not yet there.
        for file in glob.glob(f"{target}/age=20/*.parquet"):
            os.remove(file)
        raise Stopped

    with monkeypatch.context() as m, pytest.raises(Stopped):
        m.setattr(rewrites, "write_filled", stop_after_delete)
        maintenance.erase_rows(spark, spark.createDataFrame([("a",)], "customer_id string"), table, CUSTOMERS)
    assert maintenance.finish(spark, table, CUSTOMERS) == 1
    assert held(spark, table) == sorted([(r[0], r[6]) for r in ROWS if r[0] != "a"], key=str)
    assert maintenance.finish(spark, table, CUSTOMERS) == 0


def test_a_stopped_snapshot_reload_can_be_finished(spark, scratch, monkeypatch):
    table = loaded(spark, ROWS, f"{scratch}/customers")
    snapshot = spark.createDataFrame([customer("x", 20), customer("x", 20)], CUSTOMERS.schema)
    with monkeypatch.context() as m, pytest.raises(Stopped):
        m.setattr(rewrites, "write_filled", stop)
        loads.reload_snapshot(snapshot, CUSTOMERS, table)
    assert maintenance.finish(spark, table, CUSTOMERS) == 1
    assert held(spark, table) == [("x", 20), ("x", 20)] and not os.path.exists(f"{table}/age=30")


def test_repeated_loads_are_repaired_where_rows_repeat(spark, scratch):
    table = loaded(spark, ROWS, f"{scratch}/customers")
    loaded(spark, [r for r in ROWS if r[6] != 30], table)
    before = glob.glob(f"{table}/age=30/*.parquet")
    for _ in range(2):
        maintenance.remove_repeated_rows(spark, table, CUSTOMERS)
        assert held(spark, table) == sorted([(r[0], r[6]) for r in ROWS], key=str)
    assert glob.glob(f"{table}/age=30/*.parquet") == before


def test_a_delivery_replaces_known_keys_and_adds_new_ones(spark, scratch):
    table = loaded(spark, ROWS, f"{scratch}/customers")
    delivery = spark.createDataFrame([customer("a", 50), customer("n", None), customer(None, 30)], CUSTOMERS.schema)
    for expected in ({"a": "updated", "n": "inserted", None: "updated"}, {"a": "updated", "n": "updated", None: "updated"}):
        changes = maintenance.merge_delivery(spark, delivery, table, CUSTOMERS)
        assert {r["customer_id"]: r["change"] for r in changes.collect()} == expected
        assert held(spark, table) == sorted([("a", 50), ("b", 20), ("c", 30), ("d", None), ("e", 40), ("n", None), (None, 30)], key=str)


def test_text_partitions_with_special_characters_are_emptied(spark, scratch):
    groups = LoadSpec("groups", ("product_group_name",), ("article_id",), loads.ARTICLES.schema)
    names = ["Home & déco/r", "Bags", None, "100% wool = fine"]
    rows = [(str(i), i, "p", "t", g, "c", "d", "i", "g", "x") for i, g in enumerate(names)]
    ingest(spark.createDataFrame(rows, groups.schema), groups, f"{scratch}/groups")
    maintenance.erase_rows(spark, spark.createDataFrame([("0",), ("2",), ("3",)], "article_id string"), f"{scratch}/groups", groups)
    assert [r["article_id"] for r in read_loaded(spark, f"{scratch}/groups", groups).collect()] == ["1"]


def test_compacting_keeps_every_row(spark, scratch):
    table = f"{scratch}/customers"
    for _ in range(3):
        loaded(spark, ROWS, table)
    files = {(r["age"], r["row_cnt"], r["files_before"], r["files_after"]) for r in maintenance.compact(spark, table, CUSTOMERS).collect()}
    assert files == {(20, 9, 3, 1), (30, 6, 3, 1), (40, 3, 3, 1), (None, 3, 3, 1)}
    assert held(spark, table) == sorted([(r[0], r[6]) for r in ROWS] * 3, key=str)


def test_filled_files_are_copied_as_they_are(spark, scratch):
    from lakehold.operators.writers import write_filled

    spark.range(20).selectExpr("id", "id div 10 as part").repartition(1).write.partitionBy("part").parquet(f"{scratch}/stored")
    stored = spark.read.schema("id long, part long").parquet(f"{scratch}/stored")
    write_filled(stored, f"{scratch}/copy", ["part"], max_rows_per_file=10)
    assert len(glob.glob(f"{scratch}/copy/part=*/*.parquet")) == 2
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/copy").collect()) == list(range(20))


def test_rows_that_stay_are_not_shuffled_when_others_are_erased(spark, scratch, monkeypatch):
    table = loaded(spark, ROWS, f"{scratch}/customers")
    plans, write = [], rewrites.write_partitioned
    monkeypatch.setattr(rewrites, "write_partitioned", lambda rows, *a, **k: plans.append((plan_text(rows), k["rebalance"])) or write(rows, *a, **k))
    maintenance.erase_rows(spark, spark.createDataFrame([("a",)], "customer_id string"), table, CUSTOMERS)
    (plan, rebalance), = plans
    first_branch = plan[plan.index("Union"):].split("FileScan")[0]
    assert not rebalance and "LeftAnti" in first_branch and "Exchange hashpartitioning(customer_id" not in first_branch
