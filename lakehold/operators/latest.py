"""Newest-row lookups.

``latest_per_key`` keeps, for every key, the row with the greatest
ordering values. It is an aggregation of ``max(struct(order..., row))``,
which Spark pre-aggregates map-side, so a key holding a large share of
the rows never lands whole in one task (a window partitioned by the key
would). Global top-1 lookups use ``orderBy().limit(1)``, which Spark runs
as a bounded ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """For each key, the row with the greatest ``order_by`` values (compared in
    order, nulls lowest); remaining ties go to the greatest other columns.
    All columns are returned in their original order."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
        F.struct(*[F.col(c) for c in others]).alias("_row"),
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best._row.{c}").alias(c) for c in df.columns])


def newest_value(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Greatest ``value`` per key; no rows when the input has none."""
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def top_one(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """The first row in the given order, or no row for an empty input."""
    return df.orderBy(*order_by).limit(1)


def latest_matching_file(
    listing: DataFrame,
    prefix: str,
    suffix: str,
    key_col: str = "key",
    time_col: str = "last_modified",
) -> DataFrame:
    """Newest object whose key starts with ``prefix`` and ends with ``suffix``
    (both case-sensitive); ties go to the smallest key."""
    candidates = listing.where(F.col(key_col).startswith(prefix) & F.col(key_col).endswith(suffix))
    return top_one(candidates, [F.col(time_col).desc_nulls_last(), F.col(key_col).asc()])
