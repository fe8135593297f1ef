"""Cheap estimates for planning: distinct counts, heavy hitters, quantiles.

All are aggregations with map-side partial state (HyperLogLog++ and
Greenwald-Khanna sketches, or partial counts), so they scale with the
data and are unaffected by hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(c: str | Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the number of distinct non-null values."""
    return F.approx_count_distinct(c, rsd).cast("double")


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of the rows with a non-null ``col``.

    Counts are exact (one partially aggregated group-by). The total is a
    scalar subquery summing those same counts, so Spark reuses their
    shuffle instead of scanning the table again, and no join or
    single-partition window is needed.
    """
    present = df.where(F.col(col).isNotNull()).select(col)
    counts = present.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    shares = counts.select(col, (F.col("_n") / total).alias("share_est"))
    return shares.where(F.col("share_est") >= min_share)


def quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: dict[str, float],
    accuracy: int = 10_000,
    count_col: str = "file_cnt",
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value_col`` per group.

    Relative rank error is at most ``1 / accuracy``.
    """
    names = list(probabilities)
    probs = F.array(*[F.lit(probabilities[n]) for n in names])
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias(count_col),
        F.percentile_approx(value_col, probs, accuracy).alias("_q"),
    )
    return agg.select(*group_cols, count_col, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
