"""Benchmark items inside documents: size-partitioned MinHash containment search.

An item is short and a document may be long, so their Jaccard similarity says
little. The search estimates containment instead. Items are partitioned by the
size of their shingle sets, and each partition has as many MinHash coordinates
as its smallest sets can feed. A coordinate keeps the item's shingle with the
smallest hash. The share of these shingles that a document holds estimates how
much of the item it contains, however long the document is. Candidates are then
confirmed on all shingles of the item, compared as text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehold.llm.licenses import GAPS
from lakehold.llm.text import stored
from lakehold.operators.bloom import possibly_listed

#: Coordinates of the largest partition; they are bits of one long.
COORDINATES = 32
#: Items of fewer shingles are looked up by all of them: so few coordinates could name only missing ones.
FEW = 8
#: Rows up to which the items' coordinates (about 100 bytes each) are broadcast.
BROADCAST_ROWS = 200_000


def _words(text: Column) -> Column:
    clean = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), GAPS, " "))
    return F.when(clean != "", F.split(clean, " ")).otherwise(F.array().cast("array<string>"))


def _shingles(df: DataFrame, keep: list[str], lengths: list[int]) -> DataFrame:
    """One row per place of ``df.words`` where a shingle of one of ``lengths`` starts, with its hash ``h``.

    :func:`_with_text` adds its text, which few places need.
    """
    # The outer form keeps Spark from adding a filter that would split every text twice.
    shortest = min(lengths)
    at = df.select(*keep, "words", F.explode_outer(F.when(F.size("words") >= shortest, F.sequence(F.lit(0), F.size("words") - shortest))).alias("i"))
    if len(lengths) == 1:
        each = at.where(F.col("i").isNotNull()).select(*keep, "words", "i", F.lit(shortest).alias("n"))
    else:
        each = at.select(*keep, "words", "i", F.explode(F.array(*map(F.lit, lengths))).alias("n")).where(F.col("i") + F.col("n") <= F.size("words"))
    return each.select(*keep, "words", "i", "n", F.xxhash64(*_parts(max(lengths))).alias("h"))


def _parts(longest: int) -> list[Column]:
    """The ``n`` words from place ``i``; hashing and joining skip the nulls behind them."""
    return [F.when(F.col("n") > k, F.get("words", F.col("i") + k)) for k in range(longest)]


def _with_text(places: DataFrame, keep: list[str], lengths: list[int]) -> DataFrame:
    return places.select(*keep, "h", F.concat_ws(" ", *_parts(max(lengths))).alias("shingle"))


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def find_contained(documents: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text", shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """Find the documents that contain a benchmark item.

    Returns one row per pair with ``key, item_key, n_shingles`` (distinct shingles of the item),
    ``n_found`` (those that the document holds) and ``containment`` (their share, at least the
    parameter). Words are runs of letters, digits and non-ASCII characters, lower-cased. An item
    with fewer words than a shingle is searched as one phrase. Items and documents without words,
    and rows without a key, match nothing. If an item key has several texts, each is searched and the
    one found best is reported; the texts of a repeated document key count as one document.

    Documents are read once, whatever the number and length of the items. Only places whose shingle
    passes a filter of all the items' shingles are stored and searched further.
    """
    spark = documents.sparkSession
    docs = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("_doc"), _words(F.col(text)).alias("words"))
    bench = items.where(F.col(item_key).isNotNull()).select(F.struct(F.col(item_key).alias("key"), F.xxhash64(_words(F.col(text))).alias("text")).alias("_item"), _words(F.col(text)).alias("words"))
    length = F.least(F.size("words"), F.lit(shingle_words))
    # At most shingle_words rows: the phrase lengths in use.
    lengths = sorted(r[0] for r in bench.select(length.alias("n")).where("n > 0").distinct().collect())
    if not lengths:
        lengths = [shingle_words]
    own = _shingles(bench, ["_item"], lengths).where(F.col("n") == length)
    known = stored(spark, _with_text(own, ["_item"], lengths).distinct(), "benchmark-shingles")
    listed = possibly_listed(_shingles(docs, ["_doc"], lengths), "h", known.select("h"))
    places = stored(spark, _with_text(listed, ["_doc"], lengths), "benchmark-places")

    sizes = known.groupBy("_item").agg(F.count(F.lit(1)).alias("n_shingles"))
    hits = (
        places.select("_doc", "h").join(_maybe_broadcast(stored(spark, _sketch(known, sizes), "benchmark-sketch")), "h")
        .groupBy("_doc", "_item", "used").agg(F.bit_count(F.expr("bit_or(bits)")).alias("hits"))
    )
    # Four standard deviations below the threshold: an item at the threshold is missed once in 10,000 times.
    slack = F.lit(4 * math.sqrt(containment * (1 - containment))) / F.sqrt("used")
    candidates = hits.where(F.col("hits") >= F.col("used") * (F.lit(containment) - slack)).select("_doc", "_item")

    # Joined by document and shingle, so that neither a frequent shingle nor a frequent item gathers in one task.
    found = candidates.join(known, "_item").join(places, ["_doc", "h", "shingle"], "left_semi").groupBy("_doc", "_item").agg(F.count(F.lit(1)).alias("n_found"))
    share = F.col("n_found") / F.col("n_shingles")
    pairs = found.join(sizes, "_item").select("_doc", "_item.key", F.struct(share.alias("containment"), "n_shingles", "n_found").alias("best")).where(F.col("best.containment") >= containment)
    best = pairs.groupBy("_doc", "key").agg(F.max("best").alias("best"))
    return best.select(F.col("_doc").alias(key), F.col("key").alias(item_key), "best.n_shingles", "best.n_found", "best.containment")


def _sketch(known: DataFrame, sizes: DataFrame) -> DataFrame:
    """The MinHash coordinates of every item: the shingles to look up, ``bits`` telling which coordinates name them."""
    coordinates = [F.min_by("h", F.xxhash64("h", F.lit(j))).alias(f"c{j}") for j in range(COORDINATES)]
    # Partition p holds the items with 2^p to 2^(p+1) - 1 shingles and uses 2^p coordinates, COORDINATES at most.
    used = F.expr(f"least({COORDINATES}, shiftleft(1, int(floor(log2(n_shingles)))))")
    sketch = (
        known.groupBy("_item").agg(F.count(F.lit(1)).alias("n_shingles"), *coordinates).where(F.col("n_shingles") >= FEW)
        .select("_item", used.alias("used"), F.posexplode(F.array(*[f"c{j}" for j in range(COORDINATES)])).alias("j", "h")).where("j < used")
        .groupBy("_item", "used", "h").agg(F.expr("bit_or(shiftleft(1L, j))").alias("bits"))
    )
    few = known.select("_item", "h").join(sizes.where(F.col("n_shingles") < FEW), "_item")
    numbered = few.withColumn("j", F.row_number().over(Window.partitionBy("_item").orderBy("h")) - 1)
    return sketch.union(numbered.select("_item", F.col("n_shingles").cast("int").alias("used"), "h", F.expr("shiftleft(1L, j)").alias("bits")))
