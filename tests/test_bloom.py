"""Lookups through a Bloom filter equal plain semi-joins, and shuffle little. All rows are made up for the tests."""

from pyspark.sql import functions as F

from lakehold.operators import bloom
from tests.helpers import plan_text


def test_every_listed_hash_passes_and_few_others(spark):
    hashes = lambda a, b: spark.range(a, b).select("id", F.xxhash64("id").alias("h"))
    listed = hashes(0, 20_000).select("h")
    passed = bloom.possibly_listed(hashes(0, 220_000), "h", listed.union(listed))
    kept = passed.agg(F.count_if(F.col("id") < 20_000), F.count_if(F.col("id") >= 20_000)).first()
    assert kept[0] == 20_000 and kept[1] < 2_000


def test_a_full_filter_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 4)
    rows = spark.range(2_000).select(F.col("id").cast("string").alias("k"))
    assert bloom.rows_of_keys(rows, "k", rows.where("k % 3 = 0")).count() == 667


def test_lookups_equal_a_semi_join(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("", 4)], "k string, key_hash int")
    keys = lambda *ks: spark.createDataFrame([(k,) for k in ks], "other string")
    found = lambda *ks: sorted(tuple(r) for r in bloom.rows_of_keys(rows, "k", keys(*ks)).collect())
    assert found("a", "a", None, "z") == [("a", 1), ("a", 1)]
    assert found("") == [("", 4)]
    assert found() == found(None) == []
    assert bloom.rows_of_keys(rows.limit(0), "k", keys("a")).columns == ["k", "key_hash"]


def test_rows_meet_the_filter_before_any_shuffle(spark, tables_dir):
    sales = spark.read.parquet(f"{tables_dir}/transactions.parquet")
    keys = spark.read.parquet(f"{tables_dir}/customers.parquet").select("customer_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a list too long to broadcast
    try:
        plan = plan_text(bloom.rows_of_keys(sales, "customer_id", keys))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.index("Exchange hashpartitioning(customer_id") < plan.index("BroadcastHashJoin") < plan.index("paymentnumber", plan.index("FileScan"))


def test_rows_without_listed_keys_equal_an_anti_join(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, 3), ("", 4)], "k string, key_hash int")
    keys = lambda *ks: spark.createDataFrame([(k,) for k in ks], "other string")
    kept = lambda *ks: sorted((tuple(r) for r in bloom.rows_without_keys(rows, "k", keys(*ks)).collect()), key=str)
    expected = [("", 4), ("b", 2), ("b", 2), (None, 3)]
    assert kept("a", "a", "z") == expected
    assert len(kept()) == 6
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)  # a full filter can't tell most keys
    assert kept("a", *[str(i) for i in range(500)]) == expected
