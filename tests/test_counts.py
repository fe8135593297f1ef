"""Counts, duplicate checks, reconciliation, newest rows and sketches on small
made-up rows, checked against brute force."""

import collections
import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakehold.operators import counts, latest, sketches

from tests.helpers import plan_text

ROWS = "k string, v int"


def verdict(spark, source_rows, output_rows):
    src = spark.createDataFrame(source_rows, ROWS)
    out = spark.createDataFrame(output_rows, ROWS)
    return counts.audit_counts(src, out, ["k"]).first().asDict()


def test_audit_seeded_faults(spark):
    source = [("a", 1), ("b", 2), ("c", 3), (None, 4)]
    copy = verdict(spark, source, source)
    assert copy == dict(source_cnt=4, partition_cnt=4, diff=0, matches=True, duplicate_key_cnt=0, passed=True)
    lowest_removed = verdict(spark, source, source[1:])
    assert (lowest_removed["diff"], lowest_removed["duplicate_key_cnt"], lowest_removed["passed"]) == (-1, 0, False)
    twice = verdict(spark, source, source + source)
    assert (twice["diff"], twice["duplicate_key_cnt"], twice["passed"]) == (4, 4, False)
    swap = verdict(spark, source, source[1:] + [("c", 3)])
    assert (swap["diff"], swap["matches"], swap["duplicate_key_cnt"], swap["passed"]) == (0, True, 1, False)
    empty = verdict(spark, source, [])
    assert (empty["partition_cnt"], empty["diff"], empty["duplicate_key_cnt"], empty["passed"]) == (0, -4, 0, False)


def test_duplicate_keys_groups_nulls(spark):
    df = spark.createDataFrame([("c1", 1), ("c1", 2), (None, 3), (None, 4), ("c3", 5)], ROWS)
    got = {tuple(r) for r in counts.duplicate_keys(df, ["k"]).collect()}
    assert got == {("c1", 2), (None, 2)}


def test_duplicate_rows_need_every_column_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", 1), (None, None), (None, None), (None, None)], ROWS)
    got = {tuple(r) for r in counts.duplicate_rows(df).collect()}
    assert got == {("a", None, 2), (None, None, 3)}


def test_conflicting_versions(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", 1), (None, 1), (None, 2), ("c", None), ("c", 3)], ROWS
    )
    got = {tuple(r) for r in counts.conflicting_versions(df, "k").collect()}
    assert got == {("a", 2, 3), ("c", 2, 2)}


def test_reconcile_by_counts_both_sides(spark):
    src = spark.createDataFrame([("x", 1), ("x", 1), ("y", 1), (None, 1)], ROWS)
    out = spark.createDataFrame([("x", 1), ("z", 1), (None, 1)], ROWS)
    got = {tuple(r) for r in counts.reconcile_by(src, out, ["k"]).collect()}
    assert got == {("x", 2, 1, -1, False), ("y", 1, 0, -1, False), ("z", 0, 1, 1, False), (None, 1, 1, 0, True)}


def test_audit_plan_has_no_join_or_python(spark):
    src = spark.range(100).select(F.col("id").alias("k"))
    plan = plan_text(counts.audit_counts(src, src, ["k"]))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin", "BatchEvalPython"):
        assert bad not in plan


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3)), max_size=30))
def test_duplicate_keys_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, ROWS)
    expected = {(k, n) for k, n in collections.Counter(k for k, _ in rows).items() if n > 1}
    assert {tuple(r) for r in counts.duplicate_keys(df, ["k"]).collect()} == expected


def test_latest_per_key_ties_and_nulls(spark):
    t1, t2 = datetime.datetime(2023, 1, 1), datetime.datetime(2023, 1, 2)
    df = spark.createDataFrame(
        [(1, "a", t1, "x"), (2, "a", t2, "y"), (3, "a", t2, "z"), (4, "b", None, "n"), (5, "b", t1, "m")],
        "id long, dag_id string, execution_date timestamp, state string",
    )
    got = {r.dag_id: r.id for r in latest.latest_per_key(df, ["dag_id"], ["execution_date", "id"]).collect()}
    assert got == {"a": 3, "b": 5}
    plan = plan_text(latest.latest_per_key(df, ["dag_id"], ["execution_date", "id"]))
    assert "Window" not in plan


def test_latest_matching_file(spark):
    t = datetime.datetime(2023, 1, 1)
    listing = spark.createDataFrame(
        [("results/q/b.csv", t), ("results/q/a.csv", t), ("results/q/z.CSV", datetime.datetime(2024, 1, 1)),
         ("results/q/tmp/c.csv.metadata", datetime.datetime(2024, 1, 1)), ("raw/x.csv", datetime.datetime(2025, 1, 1))],
        "key string, last_modified timestamp",
    )
    got = latest.latest_matching_file(listing, "results/q/", ".csv").collect()
    assert [r.key for r in got] == ["results/q/a.csv"]
    none = latest.latest_matching_file(listing, "nothing/", ".csv").collect()
    assert none == []


def test_heavy_hitters_match_brute_force(spark):
    values = ["hot"] * 300 + ["warm"] * 12 + [f"c{i}" for i in range(700)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "article_id string")
    got = {r.article_id: r.share_est for r in sketches.heavy_hitters(df, "article_id", 0.01).collect()}
    total = sum(1 for v in values if v is not None)
    assert set(got) == {"hot", "warm"}
    assert got["hot"] == pytest.approx(300 / total) and got["warm"] == pytest.approx(12 / total)


def test_distinct_estimate_within_five_percent(spark):
    df = spark.range(20000).select((F.col("id") % 7919).cast("string").alias("k"))
    est = df.agg(sketches.distinct_estimate("k")).first()[0]
    assert abs(est - 7919) / 7919 < 0.05


def test_quantiles_within_rank_error(spark):
    lengths = [(f"p{i % 3}", (i * 7919) % 1000 + 1) for i in range(3000)]
    df = spark.createDataFrame(lengths, "g string, length long")
    out = sketches.quantiles(df, ["g"], "length", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()
    for r in out:
        values = sorted(v for g, v in lengths if g == r.g)
        assert r.file_cnt == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_most = sum(1 for x in values if x <= v) / len(values)
            below = sum(1 for x in values if x < v) / len(values)
            assert at_most >= q - 0.01 and below <= q + 0.01


def test_null_counts_long_form(spark):
    df = spark.createDataFrame([("a", None), (None, 1), ("", None)], ROWS)
    got = {tuple(r) for r in counts.null_counts({"t": (df, ["k", "v"])}).collect()}
    assert got == {("t", "k", 1, 3), ("t", "v", 2, 3)}
