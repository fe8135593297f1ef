"""From raw documents to training shards, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next one's ``docs``. All but the last keep the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm import contamination, mixing, near_duplicates, queries, sharding, toxicity
from lakehold.llm.text import stored, unused


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    model = queries.toxicity_model(spark, tables_dir, docs)
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    # Keys can be missing or have several texts, so each text is judged by itself.
    text_id = unused(docs, "text_id")[0]
    texts = docs.withColumn(text_id, F.xxhash64("doc_id", "text"))
    leaks = contamination.find_contained(texts, queries.table(spark, tables_dir, "benchmark"), key=text_id)
    return texts.join(leaks.select(text_id).distinct(), text_id, "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source to its target: documents repeat, and are cut or left out, as their quota says."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign every document to a shard under the byte limit."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the sharded corpus."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
