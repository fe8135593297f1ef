"""Row counts, duplicate checks and source/output reconciliation.

Every check is an aggregation with a map-side partial step, so a key
that holds a large share of the rows collapses to one partial row per
task before the shuffle. Results that combine several counts are built
by a union of tagged partial counts followed by one aggregation, never
by joining count tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F




def row_count(df: DataFrame, alias: str = "row_cnt") -> DataFrame:
    """One row holding the number of rows of ``df`` (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "duplication_cnt") -> DataFrame:
    """One row per key value held by two or more rows, with its total row count.

    Null keys form one group like any value.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return counts.where(F.col(count_col) > 1)


def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Rows that occur more than once with every column equal (null equals null)."""
    return duplicate_keys(df, df.columns, count_col)


def conflicting_versions(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur with two or more distinct rows.

    ``versions`` counts distinct rows of the key (all columns compared,
    null equal to null); ``row_cnt`` counts all its rows. Null keys are
    left out.
    """
    keyed = df.where(F.col(key).isNotNull())
    distinct_rows = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_copies").cast("long").alias("row_cnt")
    )
    return per_key.where(F.col("versions") >= 2)


def null_counts(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Null counts of selected columns, one row per (table_name, column_name).

    Each table is scanned once; ``row_cnt`` is its row count.
    """
    parts = []
    for table_name, (df, columns) in tables.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("row_cnt"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
        )
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_cnt"))
                for i, c in enumerate(columns)
            ]
        )
        parts.append(
            agg.select(F.lit(table_name).alias("table_name"), F.inline(entries), "row_cnt")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("null_cnt").cast("long"), F.col("row_cnt").cast("long"))


def partition_row_counts(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rows per partition value; nulls form one group."""
    return df.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("row_cnt"))


def reconcile_by(source: DataFrame, output: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per group of ``cols``: source_cnt, partition_cnt, diff and matches.

    Groups present on one side only get 0 on the other. One shuffle: both
    sides are tagged, unioned and aggregated together.
    """
    tagged = source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_o")).unionByName(
        output.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_o"))
    )
    counts = tagged.groupBy(*cols).agg(
        F.sum("_s").cast("long").alias("source_cnt"), F.sum("_o").cast("long").alias("partition_cnt")
    )
    return _with_verdict(counts)


def _with_verdict(counts: DataFrame) -> DataFrame:
    diff = F.col("partition_cnt") - F.col("source_cnt")
    return counts.withColumn("diff", diff).withColumn("matches", diff == 0)


def reconcile_counts(source: DataFrame, outputs: Mapping[str, DataFrame], label: str = "case_name") -> DataFrame:
    """One row per named output: its row count against the source's.

    The source is counted once, as a scalar subquery.
    """
    source_cnt = source.agg(F.count(F.lit(1))).scalar()
    rows = [out.agg(F.count(F.lit(1)).alias("partition_cnt")).select(F.lit(name).alias(label), "partition_cnt")
            for name, out in outputs.items()]
    counts = rows[0]
    for r in rows[1:]:
        counts = counts.unionByName(r)
    counts = counts.select(label, source_cnt.cast("long").alias("source_cnt"), F.col("partition_cnt").cast("long"))
    return _with_verdict(counts)


def audit_counts(source: DataFrame, output: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The load verdict: one row of source_cnt, partition_cnt, diff, matches,
    duplicate_key_cnt and passed.

    ``duplicate_key_cnt`` counts distinct key values (null as one value) in
    more than one output row. The output is scanned once: its row count is
    the sum of the per-key counts. Equal counts can hide one lost and one doubled row, so
    ``passed`` needs both checks.
    """
    per_key = output.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    out_side = per_key.agg(
        F.lit(0).cast("long").alias("source_cnt"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("partition_cnt"),
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_key_cnt"),
    )
    src_rows = source.agg(F.count(F.lit(1)).cast("long").alias("source_cnt"))
    src_side = src_rows.select(
        "source_cnt", F.lit(0).cast("long").alias("partition_cnt"), F.lit(0).cast("long").alias("duplicate_key_cnt")
    )
    combined = src_side.unionByName(out_side).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("source_cnt", "partition_cnt", "duplicate_key_cnt")]
    )
    verdict = _with_verdict(combined)
    return verdict.select(
        "source_cnt",
        "partition_cnt",
        "diff",
        "matches",
        "duplicate_key_cnt",
        (F.col("matches") & (F.col("duplicate_key_cnt") == 0)).alias("passed"),
    )
