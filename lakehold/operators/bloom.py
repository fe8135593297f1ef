"""Lookups of listed keys in large tables, tested against a compact filter before any shuffle.

A join with a key list that is too long to broadcast shuffles the whole large table. A Bloom filter of
the list can be broadcast however long the list is: each key sets three bits of one 64-bit block. A row
whose key finds its three bits unset is in no list and goes no further; the few others are joined exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the largest filter, about 100 MB as a broadcast. Longer lists let more rows pass, but lose none.
MAX_BLOCKS = 1 << 22
#: Keys for each block: 32 bits a key, so that about 1 in 500 unlisted keys pass.
KEYS_PER_BLOCK = 2


def _bits(h: Column) -> Column:
    """The bits of a key in its block, from parts of the hash that don't choose the block."""
    bit = lambda shift: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, shift).bitwiseAND(F.lit(63)).cast("int"))
    return bit(28).bitwiseOR(bit(34)).bitwiseOR(bit(40))


def possibly_listed(rows: DataFrame, hashed: str, listed: DataFrame, *, others: bool = False, keys_per_block: int = KEYS_PER_BLOCK) -> DataFrame:
    """The ``rows`` whose 64-bit hash in column ``hashed`` may be in ``listed``, a one-column table of hashes.

    Every row whose hash is listed stays, with few others. Null hashes are dropped. Nothing of ``rows``
    is shuffled. ``listed`` is read twice, so store it if it is costly; repeated hashes do no harm.
    With ``others`` it returns all the other rows instead, null hashes among them. More ``keys_per_block``
    make the filter smaller, but let more rows pass: with 16, about one in six.
    """
    keys = listed.count()
    blocks = 1
    while blocks < MAX_BLOCKS and blocks * keys_per_block < keys:
        blocks *= 2
    block_of = lambda h: h.bitwiseAND(F.lit(blocks - 1).cast("long"))
    h = F.col(listed.columns[0])
    table = listed.where(h.isNotNull()).groupBy(block_of(h).alias("bloom_block")).agg(F.bit_or(_bits(h)).alias("bloom_bits"))
    own = rows[hashed]
    set_here = table["bloom_bits"].bitwiseAND(_bits(own)) == _bits(own)
    return rows.join(F.broadcast(table), (block_of(own) == table["bloom_block"]) & set_here, "left_anti" if others else "left_semi")


def _with_hash(rows: DataFrame, key: str) -> tuple[DataFrame, str]:
    """Add the hash of ``key``, null for null keys, under a name that the rows don't have."""
    hashed = "key_hash"
    while hashed.lower() in {c.lower() for c in rows.columns}:
        hashed += "_"
    return rows.withColumn(hashed, F.when(F.col(key).isNotNull(), F.xxhash64(key))), hashed


def _hashes(keys: DataFrame) -> DataFrame:
    name = keys.columns[0]
    return keys.where(F.col(name).isNotNull()).select(F.xxhash64(name).alias("h"))


def rows_of_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in the one-column table ``keys``, for lists of any length.

    Equals a left semi-join, null keys matching nothing, but only rows that pass the filter are shuffled.
    """
    marked, hashed = _with_hash(rows.where(F.col(key).isNotNull()), key)
    passed = possibly_listed(marked, hashed, _hashes(keys))
    return passed.join(keys.toDF(key), key, "left_semi").select(*rows.columns)


def rows_without_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is not in the one-column table ``keys``; those with a null key stay.

    Equals a left anti-join, but only the few rows that the filter can't tell are shuffled. The others keep
    their order and their tasks. ``rows`` is read twice.
    """
    marked, hashed = _with_hash(rows, key)
    unlisted = possibly_listed(marked, hashed, _hashes(keys), others=True)
    unsure = possibly_listed(marked, hashed, _hashes(keys)).join(keys.toDF(key), key, "left_anti")
    return unlisted.select(*rows.columns).unionAll(unsure.select(*rows.columns))
