"""Empty tables, emptied folders, interrupted and blocked moves, long backlogs."""

import os

import pytest
from lakehold.plans import audits, catalog_jobs, loads
from lakehold.streaming.images import classify_and_route_stream
from lakehold.streaming.incremental import incremental_ingest

TABLES = ("transactions", "customers", "articles")


def one_class():
    return lambda content: "3"


@pytest.fixture(scope="module")
def empty_dir(spark, tables_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        spark.read.parquet(f"{tables_dir}/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    return folder


def write_files(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(f"{folder}/{name}", "wb") as f:
            f.write(name.encode())


def test_empty_tables_load_and_audit(spark, empty_dir):
    zero = dict(source_cnt=0, partition_cnt=0, diff=0, matches=True, duplicate_key_cnt=0, passed=True)
    for audit in (audits.audit_customers, audits.audit_articles, audits.audit_transactions, audits.daily_transactions_run):
        assert [r.asDict() for r in audit(spark, empty_dir).collect()] == [zero]
    assert {tuple(r) for r in loads.ingest_all_tables(spark, empty_dir).collect()} == {(t, 0, "ok") for t in TABLES}
    assert {tuple(r)[1:] for r in audits.audit_all_tables(spark, empty_dir).collect()} == {tuple(zero.values())}
    for job in (loads.ingest_transactions_parquet_by_month, loads.month_partition_scan, loads.partition_row_counts, catalog_jobs.recover_partitions_job, catalog_jobs.duplicate_customers_by_sql):
        assert job(spark, empty_dir).count() == 0
    assert audits.audit_reports_json(spark, empty_dir).count() == 9


def test_rows_written_leave_out_earlier_loads(spark, tables_dir, scratch):
    articles = spark.read.parquet(f"{tables_dir}/articles.parquet")
    jobs = [("articles", articles, loads.ARTICLES, f"{scratch}/articles")]
    first, second = (loads.ingest_many(spark, jobs).first() for _ in range(2))
    assert first == second and first["rows_written"] == articles.count()


def test_csv_drops_load_by_spec(spark, tables_dir, scratch):
    articles = spark.read.parquet(f"{tables_dir}/articles.parquet")
    articles.write.option("header", "true").option("escape", '"').csv(f"{scratch}/drop")
    loads.load_csv_drop(spark, f"{scratch}/drop", loads.ARTICLES, f"{scratch}/loaded")
    assert loads.loaded_rows(spark, f"{scratch}/loaded", loads.ARTICLES) == articles.count()


def test_a_blocked_move_is_made_by_the_next_stream_run(spark, scratch):
    write_files(f"{scratch}/images/abc", ["abc1.jpg"])
    write_files(scratch, ["out"])  # a file where the output folder should be
    run = lambda: classify_and_route_stream(spark, f"{scratch}/images", f"{scratch}/out", f"{scratch}/logs", f"{scratch}/state", one_class)
    with pytest.raises(Exception, match="could not be moved"):
        run()
    assert os.path.exists(f"{scratch}/images/abc/abc1.jpg")
    os.rename(f"{scratch}/out", f"{scratch}/elsewhere")
    run()
    assert os.listdir(f"{scratch}/out/abc/3") == ["abc1.jpg"]


def test_batches_are_counted_beyond_the_progress_window(spark, scratch):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    os.makedirs(f"{scratch}/drops")
    load = lambda: incremental_ingest(spark, f"{scratch}/drops", f"{scratch}/loaded", f"{scratch}/state", "k int, v string", ["k"], max_files_per_trigger=1)
    for i in range(4):
        with open(f"{scratch}/drops/{i}.csv", "w") as f:
            f.write("k,v\n" + "1,a\n2,b\n" * 50)
    assert load() == 4
    assert load() == 0
    spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    loaded = spark.read.parquet(f"{scratch}/loaded")
    assert loaded.count() == 400
    assert len(loaded.inputFiles()) == 8  # one for each partition value and batch
