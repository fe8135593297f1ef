"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from lakehold.llm import queries


def test_stages_pass_documents_on(spark, tables_dir):
    docs = queries.table(spark, tables_dir, "documents")
    columns, rows = docs.columns, docs.count()
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.stored(spark, stage(spark, docs, tables_dir), f"test-{k}")
        assert docs.columns[: len(columns)] == columns, name
        n = docs.count()
        assert n > 0.5 * rows if name != "mixing" else n > 0, name
        rows = n
    assert docs.columns == [*columns, "shard", "shard_bytes"]


def test_odd_and_empty_documents(spark, odd_dir):
    docs = queries.table(spark, odd_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0, name
        assert stage(spark, docs, odd_dir).count() > 0, name


def test_benchmark_texts_go_whatever_their_key(spark, tables_dir):
    item = queries.table(spark, tables_dir, "benchmark").first()["text"]
    docs = spark.createDataFrame([(1, item), (1, "a text of its own"), (None, item), (None, "another one")], "doc_id long, text string")
    kept = corpus_pipeline.without_benchmark(spark, docs, tables_dir).collect()
    assert sorted(r["text"] for r in kept) == ["a text of its own", "another one"]
