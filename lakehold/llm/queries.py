"""The corpus operators over their tables, each ``query(spark, tables_dir) -> DataFrame``.

Tables are read from ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm import contamination, languages, licenses, main_text, near_duplicates, sharding, toxicity, url_rules, vectors, whitening
from lakehold.llm.text import stored

#: Which sites the corpus takes pages from.
SITE_RULES = (
    url_rules.UrlRule("org", "/", "allow"),
    url_rules.UrlRule("example.org", "/es/", "block"),
    url_rules.UrlRule("example.org", "/en/1", "block"),
    url_rules.UrlRule("com", "/fr/", "allow"),
    url_rules.UrlRule("com", "/de/", "block"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence mentions of every document."""
    found = licenses.scan_licenses(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return contamination.find_contained(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return vectors.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), cosine=0.93)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.shard_documents(table(spark, tables_dir, "documents")).select("doc_id", "shard", "shard_bytes")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the site rules let in."""
    return url_rules.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def toxicity_model(spark: SparkSession, tables_dir: str, documents: DataFrame) -> toxicity.Model:
    return toxicity.train(toxicity.sampled_labels(table(spark, tables_dir, "labels"), documents))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out labels."""
    documents = table(spark, tables_dir, "documents")
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), toxicity_model(spark, tables_dir, documents))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def vector_whitening(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """The embeddings on their principal components, one row for each vector and component.

    Entries are counted in 64ths. ``deviation`` is the squared distance from the mean times the
    squared number of vectors: a whole number, null where it is too large for one.
    """
    usable = whitening.usable_vectors(table(spark, tables_dir, "embeddings"), "embedding")
    entries = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = stored(spark, usable.select("vec_id", entries.alias("x")), "whole-vectors")
    model = whitening.fit(rows, "x", components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    coordinates = whitening.whitened(rows, "x", model)
    n, sums = F.lit(model.rows).cast("long"), F.array(*[F.lit(s).cast("long") for s in model.sums])
    apart = F.zip_with("x", sums, lambda x, s: n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    # The deviation stands before the explosion, which would otherwise repeat it for each component.
    each = coordinates.select("vec_id", deviation.alias("deviation"), "whitened").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    error = whitening.identity_error(coordinates, "whitened")
    return each.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from documents that aren't held out."""
    documents = table(spark, tables_dir, "documents")
    samples = languages.learn(documents.where(~languages.held_out(F.col("doc_id"))))
    found = languages.identify_languages(documents.select("doc_id", "text"), samples)
    return found.select("doc_id", languages.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
