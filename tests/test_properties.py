"""Properties of loads and checks over generated rows, including awkward partition values
and a key that holds a third of all rows."""

import collections
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakehold.operators import counts, latest, sketches
from lakehold.operators.writers import write_partitioned
from lakehold.plans import loads

from tests.helpers import plan_text

GROUPS = st.one_of(
    st.none(),
    st.sampled_from(["", "Accessories", "Accessories ", "upper garments", "Socks/Tights", "A & B", "Café", "x=y", "50%"]),
)
ROW = st.tuples(st.text(alphabet="0123456789", min_size=1, max_size=3), GROUPS, st.integers(-5, 5) | st.none())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=25))
def test_load_keeps_the_multiset_and_appends_double_it(spark, rows):
    df = spark.createDataFrame(rows, "article_id string, product_group_name string, n int")
    spec = loads.LoadSpec("t", ("product_group_name",), ("article_id",), df.schema)
    target = os.path.join(tempfile.mkdtemp(prefix="lakehold-prop-", dir="/tmp"), "out")
    loads.ingest(df, spec, target, max_rows_per_file=3)
    expected = collections.Counter((a, None if g == "" else g, n) for a, g, n in rows)
    if rows:
        once = collections.Counter(tuple(r) for r in loads.read_loaded(spark, target, spec).collect())
        assert once == expected
        loads.ingest(df, spec, target, max_rows_per_file=3)
        twice = collections.Counter(tuple(r) for r in loads.read_loaded(spark, target, spec).collect())
        assert twice == collections.Counter({k: 2 * v for k, v in expected.items()})
        sizes = (
            spark.read.parquet(target).groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0]
        )
        assert sizes <= 3


def hot_key_rows(spark, n=3000):
    """A third of the rows share key 0; the rest spread over many keys."""
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("ts"),
        (F.col("id") % 7).alias("v"),
    )


def test_hot_key_results_and_plans(spark):
    df = hot_key_rows(spark)
    dups = {r.k: r.duplication_cnt for r in counts.duplicate_keys(df, ["k"]).collect()}
    assert dups == {0: 1000}
    newest = {r.k: r.ts for r in latest.latest_per_key(df, ["k"], ["ts"]).collect()}
    assert newest[0] == 2997 and len(newest) == 2001
    hh = {r.k: r.share_est for r in sketches.heavy_hitters(df, "k", 0.01).collect()}
    assert list(hh) == [0] and abs(hh[0] - 1 / 3) < 1e-9
    verdict = counts.audit_counts(df, df, ["k"]).first()
    assert verdict.duplicate_key_cnt == 1 and not verdict.passed
    for out in (counts.duplicate_keys(df, ["k"]), latest.latest_per_key(df, ["k"], ["ts"])):
        plan = plan_text(out)
        assert "partial_" in plan or "Partial" in plan
        assert "Window" not in plan and "SortMergeJoin" not in plan


def test_rebalance_hint_reaches_the_write(spark):
    df = hot_key_rows(spark).withColumn("g", (F.col("k") == 0).cast("int"))
    target = os.path.join(tempfile.mkdtemp(prefix="lakehold-prop-", dir="/tmp"), "out")
    write_partitioned(df, target, ["g"])
    back = spark.read.parquet(target)
    assert back.count() == 3000 and back.where("g = 1").count() == 1000


def reference_sales_date(text):
    """Brute-force reading of a sales date: trim spaces, take a leading
    YYYY-MM-DD naming a real day, optionally followed by 'T' or a space and anything."""
    import datetime
    import re

    if text is None:
        return None
    m = re.match(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ].*)?$", text.strip(" "))
    if not m:
        return None
    try:
        return datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


DATE_TEXT = st.builds(
    lambda pad_l, y, mo, d, tail, pad_r: f"{pad_l}{y:04d}-{mo:02d}-{d:02d}{tail}{pad_r}",
    st.sampled_from(["", " ", "  "]),
    st.integers(1000, 9999),
    st.integers(0, 13),
    st.integers(0, 32),
    st.sampled_from(["", "T14:03:00", " 10:00", "T", "x", "-01", "Z", "\t"]),
    st.sampled_from(["", " ", "  "]),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DATE_TEXT | st.text(max_size=12) | st.none(), min_size=50, max_size=200))
def test_sales_date_matches_brute_force(spark, texts):
    from lakehold.functions.dates import sales_date

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(sales_date("t")).collect()]
    assert got == [reference_sales_date(t) for t in texts]


SEGMENT = st.text(alphabet=st.sampled_from(list("ab0_. -()%#é😀Ü")), min_size=1, max_size=6).filter(lambda s: "/" not in s)
URI = st.builds(
    lambda scheme, bucket, parts: f"{scheme}://{bucket}/" + "/".join(parts),
    st.sampled_from(["s3a", "s3", "gs", "hdfs"]),
    st.text(alphabet="abc-1", min_size=1, max_size=5),
    st.lists(SEGMENT, min_size=1, max_size=4),
)


RUN = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3) | st.none(), st.integers(0, 50))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RUN, min_size=1, max_size=40, unique_by=lambda r: r[2]))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "dag_id string, execution_date int, id int")
    got = {r.dag_id: r.id for r in latest.latest_per_key(df, ["dag_id"], ["execution_date", "id"]).collect()}

    def order(r):
        return (r[1] is not None, r[1] if r[1] is not None else 0, r[2])

    want = {}
    for r in rows:
        if r[0] not in want or order(r) > order(want[r[0]]):
            want[r[0]] = r
    assert got == {k: r[2] for k, r in want.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from(["x", "y", None]), max_size=20), st.lists(st.sampled_from(["x", "z", None]), max_size=20))
def test_reconcile_by_matches_brute_force(spark, source_keys, output_keys):
    src = spark.createDataFrame([(k,) for k in source_keys], "k string")
    out = spark.createDataFrame([(k,) for k in output_keys], "k string")
    got = {r.k: (r.source_cnt, r.partition_cnt, r.diff, r.matches) for r in counts.reconcile_by(src, out, ["k"]).collect()}
    s, o = collections.Counter(source_keys), collections.Counter(output_keys)
    want = {k: (s[k], o[k], o[k] - s[k], o[k] == s[k]) for k in set(s) | set(o)}
    assert got == want


def test_hot_partition_value_is_split_over_several_writers(spark):
    import glob

    hot = spark.range(60000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("g"),
        F.sha2(F.col("id").cast("string"), 256).alias("pad"),
    )
    target = os.path.join(tempfile.mkdtemp(prefix="lakehold-prop-", dir="/tmp"), "out")
    saved = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(256 << 10))
        write_partitioned(hot.repartition(8), target, ["g"], max_rows_per_file=None)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", saved)
    hot_files = glob.glob(os.path.join(target, "g=0", "*.parquet"))
    cold_files = glob.glob(os.path.join(target, "g=7", "*.parquet"))
    assert len(hot_files) > 1 and len(cold_files) == 1
    expected = sum(1 for i in range(60000) if i % 3 == 0 or i % 50 == 0)
    assert spark.read.parquet(target).where("g = 0").count() == expected
