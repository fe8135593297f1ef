"""Run folders for jobs that write data.

Jobs that load, log or stage data write under a folder shared by the
whole cluster: the session's ``spark.checkpoint.dir`` (or the
SparkContext checkpoint directory). When neither is configured the
session's warehouse directory is used, which is shared storage on a
cluster as well. Every run takes a fresh sub-folder, so concurrent or
repeated runs never see each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the cluster-shared folder under which run folders are made."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_lakehold"
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a fresh, not yet existing folder path for one run of a job."""
    return f"{shared_root(spark)}/lakehold-runs/{label}-{uuid.uuid4().hex[:12]}"


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as it is now to a run folder and return a DataFrame that reads it.

    Later steps read the files instead of computing it again, also after executors are lost or the
    tables behind it have changed.
    """
    folder = new_run_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def local_path(uri: str) -> str:
    """Turn a ``file:`` URI or plain path into a local filesystem path."""
    if uri.startswith("file://"):
        rest = uri[len("file://"):]
        return rest if rest.startswith("/") else "/" + rest
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
