"""Replacing loaded rows so that an interrupted run loses none.

Spark's overwrite deletes a partition's files before the new ones take their place, so a run that is
stopped in between loses rows. Here the new content is first written in full to a journal beside the
table (``_rewrites/<table folder>/<id>``), and only then does an overwrite copy it into the table.
Once the journal entry is complete, :func:`finish_rewrites` can repeat that copy as often as needed;
before, the table is untouched. Every rewrite first finishes what an earlier run left open. Finished
entries are emptied, so that no second copy of the rows stays behind.

One job at a time may write to a table. The price of safety is that the replaced partitions (never
the others) are written twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.operators.writers import write_filled, write_partitioned
from lakehold.workspace import folder_names

WHOLE, PARTITIONS = "whole", "partitions"


def journal_of(target: str) -> str:
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_rewrites/{name}"


def in_partitions(partitions: DataFrame) -> Column:
    """A filter on partition columns for the listed partitions, which Spark turns into pruning.

    The list comes to the driver: one row for each partition folder.
    """
    found = F.lit(False)
    for row in partitions.distinct().collect():
        same = F.lit(True)
        for name, value in row.asDict().items():
            same = same & F.col(name).eqNullSafe(F.lit(value).cast(partitions.schema[name].dataType))
        found = found | same
    return found


def replace_partitions_safely(
    spark: SparkSession, rows: DataFrame, partitions: DataFrame, target: str, schema: T.StructType, *, rebalance: bool = True
) -> None:
    """Make ``rows`` the whole content of the listed partitions of ``target``.

    ``partitions`` holds the partition columns, in order, of every partition to replace; those without a
    row in ``rows`` end up empty. ``rows`` may be computed from the table itself. ``schema`` is that of
    the whole table. Without ``rebalance`` the rows are written by the tasks that hold them, which suits
    rows that come straight from the table's files.
    """
    finish_rewrites(spark, target, schema, partitions.columns)
    entry = f"{journal_of(target)}/{uuid.uuid4().hex}-{PARTITIONS}"
    names = [f.name for f in schema.fields]
    write_partitioned(rows.select(*names), f"{entry}/rows", partitions.columns, mode="error", rebalance=rebalance)
    partitions.distinct().coalesce(1).write.parquet(f"{entry}/listed")
    _apply(spark, entry, target, schema, partitions.columns)


def replace_table_safely(
    spark: SparkSession, rows: DataFrame, target: str, schema: T.StructType, partition_by: Sequence[str]
) -> None:
    """Make ``rows`` the whole content of ``target``; partitions that they lack are gone."""
    finish_rewrites(spark, target, schema, partition_by)
    entry = f"{journal_of(target)}/{uuid.uuid4().hex}-{WHOLE}"
    write_partitioned(rows.select(*[f.name for f in schema.fields]), f"{entry}/rows", partition_by, mode="error")
    rows.select(*partition_by).limit(0).write.parquet(f"{entry}/listed")
    _apply(spark, entry, target, schema, partition_by)


def finish_rewrites(spark: SparkSession, target: str, schema: T.StructType, partition_by: Sequence[str]) -> int:
    """Complete the rewrites of ``target`` that were stopped; returns how many there were.

    Entries that were stopped before they were complete never touched the table and are only emptied.
    """
    finished = 0
    for name in folder_names(spark, journal_of(target)):
        entry = f"{journal_of(target)}/{name}"
        if "done" in folder_names(spark, entry) and "_SUCCESS" in folder_names(spark, f"{entry}/done"):
            continue
        if "_SUCCESS" in folder_names(spark, f"{entry}/listed"):
            _apply(spark, entry, target, schema, partition_by)
            finished += 1
        else:
            _close(spark, entry, schema)
    return finished


def _apply(spark: SparkSession, entry: str, target: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    rows = spark.read.schema(schema).parquet(f"{entry}/rows").select(*[f.name for f in schema.fields])
    if entry.endswith(WHOLE):
        write_filled(rows, target, partition_by, mode="overwrite")
    else:
        write_filled(rows, target, partition_by, mode="overwrite", replace_present_partitions=True)
        _empty_partitions(spark, entry, rows, target, schema, partition_by)
    _close(spark, entry, schema)


def _empty_partitions(
    spark: SparkSession, entry: str, rows: DataFrame, target: str, schema: T.StructType, partition_by: Sequence[str]
) -> None:
    """Overwrite the files of listed partitions that have no new rows by an empty one."""
    listed = spark.read.schema(T.StructType([schema[c] for c in partition_by])).parquet(f"{entry}/listed")
    present = rows.select(*partition_by).distinct().withColumnsRenamed({c: f"{c}_new" for c in partition_by})
    same = [F.col(c).eqNullSafe(F.col(f"{c}_new")) for c in partition_by]
    left_empty = in_partitions(listed.join(present, same, "left_anti"))
    files = spark.read.schema(schema).parquet(target).where(left_empty).select(F.col("_metadata.file_path").alias("file"))
    folders = files.select(F.regexp_extract("file", "^(.*)/[^/]*$", 1).alias("folder")).distinct()
    nothing = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in partition_by]))
    for row in folders.collect():
        nothing.write.mode("overwrite").parquet(unquote(row["folder"]))


def _close(spark: SparkSession, entry: str, schema: T.StructType) -> None:
    """Empty the entry's copy of the rows, then mark it as done."""
    nothing = spark.createDataFrame([], schema)
    nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{entry}/rows")
    nothing.write.mode("overwrite").parquet(f"{entry}/done")
