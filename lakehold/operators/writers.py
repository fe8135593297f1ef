"""Parquet and CSV sinks.

``write_partitioned`` is the load step of every ingest job. Before
writing it asks Spark to rebalance rows by the partition columns, so each
partition value is written by few tasks instead of every task writing a
small file for every value it sees; adaptive execution splits a value
that holds many rows over several tasks. ``maxRecordsPerFile`` caps the
rows of each file. Tables are compressed with zstd: ids are often hexadecimal
text, which it stores in half the bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.tuning import SMALL_FILES, session_settings

DEFAULT_MAX_ROWS_PER_FILE = 100_000
COMPRESSION = "zstd"


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    mode: str = "append",
    max_rows_per_file: int | None = DEFAULT_MAX_ROWS_PER_FILE,
    replace_present_partitions: bool = False,
    rebalance: bool = True,
) -> None:
    """Write ``df`` as Parquet under ``path``, partitioned by ``partition_by``.

    ``mode`` is ``append`` (keep earlier rows; repeated loads add copies),
    ``overwrite`` (replace the whole folder) or ``error``. With
    ``replace_present_partitions`` an overwrite replaces only the partition
    folders present in ``df`` and leaves the others untouched.
    """
    data = df.hint("rebalance", *partition_by) if (rebalance and partition_by) else df
    writer = data.write.mode(mode).option("compression", COMPRESSION)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic" if replace_present_partitions else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_filled(
    df: DataFrame, path: str, partition_by: Sequence[str], *, max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE, **options
) -> None:
    """Write the rows of stored files into few, well-filled ones.

    Partitions that lie in few files already are copied as they are, without a shuffle. Others get files
    of about three quarters of ``max_rows_per_file``. ``df`` has to read files. Other options are those
    of :func:`write_partitioned`.
    """
    stored = df.select(*partition_by, F.col("_metadata.file_path").alias("stored_in")).groupBy(*partition_by, "stored_in").agg(F.count(F.lit(1)).alias("stored_rows"))
    rows = F.sum("stored_rows")
    sizes = stored.groupBy(*partition_by).agg(
        F.ceil(rows / (0.75 * max_rows_per_file)).alias("files"),
        (F.count(F.lit(1)) <= F.ceil(rows / (0.5 * max_rows_per_file))).alias("filled"),
    )
    sizes = sizes.withColumnsRenamed({c: f"{c}_of" for c in partition_by})
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in partition_by]
    # The list of partitions is small; the file of a row depends on nothing but its values.
    kept = df.join(F.broadcast(sizes.where("filled")), same).select(*df.columns)
    dealt = df.join(F.broadcast(sizes.where("not filled")), same).withColumn("file_no", F.pmod(F.xxhash64(*df.columns), "files"))
    placed = kept.unionAll(dealt.repartition(*partition_by, "file_no").select(*df.columns))
    write_partitioned(placed, path, partition_by, max_rows_per_file=max_rows_per_file, rebalance=False, **options)


def run_log_path(log_root: str, run_date: str, run_id: str, folder: str = "predicted_images_log") -> str:
    """``<log_root>/<folder>/<yyyyMMdd>/<run id>``: a new folder for every run."""
    return f"{log_root.rstrip('/')}/{folder}/{run_date}/{run_id}"


def write_run_log(df: DataFrame, log_root: str, run_date: str, run_id: str) -> str:
    """Write one run's log as unpartitioned Parquet to its own folder.

    Earlier runs' folders are never touched: the write fails if the run's
    folder already exists, so give every run a new id. Returns the folder.
    A log is usually computed from many small files, so they are read several hundred to a task.
    """
    path = run_log_path(log_root, run_date, run_id)
    with session_settings(df.sparkSession, SMALL_FILES):
        df.write.mode("error").parquet(path)
    return path


def store_result_csv(df: DataFrame, folder: str) -> None:
    """Write a result as CSV with a header, keeping spaces around text."""
    (
        df.write.mode("error")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )


def load_result_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a stored CSV result back with the result's own schema.

    Empty unquoted fields (how nulls are written) read as null; an empty
    string, written as ``""``, reads back as empty text.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .csv(folder)
    )


def csv_roundtrip(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Store ``df`` as CSV in ``folder`` and return it read back with its schema."""
    store_result_csv(df, folder)
    return load_result_csv(spark, folder, df.schema)
