"""Shards under a byte limit by extendible hashing.

A directory is indexed by the first bits of a row's hash. All rows start in one
bucket. A bucket over the limit splits on one more bit, and only it, so shards
come near the limit while a shard that fits is never touched again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.llm.text import stored, unused

#: Bits of a hash. Its sign bit is left out, so that prefixes are plain shifts.
BITS = 63
#: Directory entries (about 50 bytes each) up to which the directory is broadcast.
BROADCAST_ROWS = 200_000


def shard_documents(documents: DataFrame, max_bytes: int = 64 << 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every row to a shard with at most ``max_bytes`` bytes of text.

    Adds ``shard``, the bits that its rows' hashes begin with (``all`` if one shard holds
    everything), and ``shard_bytes``. Rows that agree in key and text can't be told apart by any
    bit; if they alone exceed the limit, they fill numbered pages (``<bits>-<input split>-<page>``) instead. A
    single text over the limit is a shard of its own. Null and empty texts have 0 bytes. Input
    columns named like the new ones are replaced.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c.lower() not in ("shard", "shard_bytes")]
    code = F.shiftrightunsigned(F.xxhash64(key, text), 1)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    sizes = documents.select(code.alias("code"), size.alias("bytes"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = min(BITS, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + 4)
    over = (F.col("bytes") > max_bytes) & (F.col("low") < F.col("high"))
    measures = [F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high")]
    while True:
        cells = sizes.groupBy(F.shiftright("code", BITS - depth).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.min("code").alias("low"), F.max("code").alias("high"))
        cells = stored(spark, cells, "hash-cells")
        if depth == BITS or cells.where(over).isEmpty():
            break
        depth = min(BITS, depth + 4)

    # Every cell lies in one bucket of each depth; its shard is the first of them that needn't split.
    levels = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")).withColumn("prefix", F.expr(f"shiftright(cell, {depth} - depth)"))
    buckets = levels.groupBy("depth", "prefix").agg(*measures).where(~over | (F.col("depth") == depth))
    first = F.min(F.struct("depth", "prefix", "bytes")).alias("s")
    directory = levels.select("cell", "depth", "prefix").join(buckets, ["depth", "prefix"]).groupBy("cell").agg(first)
    bits = F.when(F.col("s.depth") == 0, F.lit("all")).otherwise(F.lpad(F.bin("s.prefix"), F.col("s.depth"), F.lit("0")))
    directory = stored(spark, directory.select("cell", bits.alias("shard"), F.col("s.bytes").alias("shard_bytes")), "shard-directory")

    cell, split, own, number = unused(documents, "cell", "split", "own", "number")
    columns = [F.col(f"`{c}`") for c in kept]
    small = directory.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    located = documents.select(*columns, F.shiftright(code, BITS - depth).alias(cell))
    directory = directory.withColumnRenamed("cell", cell)
    placed = located.join(F.broadcast(directory) if small else directory, cell)
    full = F.col("shard_bytes") > max_bytes
    if directory.where(full).isEmpty():
        return placed.select(*columns, "shard", "shard_bytes")
    # Equal rows over the limit: each input split numbers its own, so that no task gets them all.
    apart = placed.where(full).withColumns({split: F.spark_partition_id(), own: size})
    place = F.row_number().over(Window.partitionBy("shard", split).orderBy(F.lit(0)))
    page = F.floor((place - 1) / F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest(F.lit(1), F.col(own)))))
    paged = apart.withColumn(number, page).withColumn("shard", F.concat_ws("-", "shard", split, number))
    paged = paged.withColumn("shard_bytes", F.sum(own).over(Window.partitionBy("shard")))
    return placed.where(~full).select(*columns, "shard", "shard_bytes").unionByName(paged.select(*columns, "shard", "shard_bytes"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard into its own folder ``shard=<name>`` under ``folder``."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(folder)
