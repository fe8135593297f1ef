"""Incremental ingest of drop files.

Instead of re-appending a whole source every day (which leaves N copies
after N runs), a file stream with a checkpoint loads each new drop file
exactly once. Each run processes what has arrived and stops
(``availableNow``), so it can be scheduled like a batch job; a run that
finds no new file adds nothing. The sink is the partitioned Parquet
folder itself, whose commit log makes a restarted batch idempotent.

Files must arrive under new names: a file rewritten in place is not read
again. Read the target through its path (the sink's log lists exactly the
committed files); do not add batch appends to the same folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakehold.operators.writers import COMPRESSION


def incremental_ingest(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    *,
    file_format: str = "csv",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    max_files_per_trigger: int | None = 1000,
    multi_line: bool = False,
    options: dict[str, str] | None = None,
    timeout_s: float | None = None,
    max_file_age: str = "36500d",
) -> int:
    """Load the files of ``source_dir`` not loaded by earlier runs; return the batches run.

    ``prepare`` derives columns (for example year and month) before the
    write. ``max_files_per_trigger`` bounds each micro-batch, so a large
    backlog is loaded in several bounded batches. CSV drops are read with a
    header and the declared ``schema`` (no
    inference pass); quoted empty fields stay empty text, and
    ``multi_line`` allows newlines inside quoted fields.

    The driver remembers the files it has seen for ``max_file_age``, counted
    back from the newest one; older files are ignored. Set it to the age that
    drops can have, so that this memory stays bounded.
    """
    reader = spark.readStream.format(file_format).schema(schema).option("maxFileAge", max_file_age)
    if file_format == "csv":
        reader = reader.option("header", "true").option("multiLine", str(multi_line).lower()).option("escape", '"')
        reader = reader.option("nullValue", "\u0000")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    stream = reader.load(source_dir)
    if prepare is not None:
        stream = prepare(stream)
    if partition_by:
        stream = stream.repartition(*partition_by)  # one file for each partition value and micro-batch
    before = _last_batch(spark, checkpoint)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("compression", COMPRESSION)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"incremental load of {source_dir} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return _last_batch(spark, checkpoint) - before


def _last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The number of the last committed batch, from 0; -1 before the first."""
    jvm = spark._jvm
    commits = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/commits")
    fs = commits.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(commits)] if fs.exists(commits) else []
    return max((int(n) for n in names if n.isdigit()), default=-1)
