"""CSV and Parquet readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    *,
    multi_line: bool = False,
    keep_empty_text: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV with a header row.

    With ``schema`` the columns take the declared types and no inference
    pass runs; without it types are inferred from the data, as a raw
    exploratory load does (identifiers such as ``0100008009`` then become
    integers). Quoted fields may hold commas and quotes (doubled); with
    ``multi_line`` they may also hold newlines, at the price of parsing each
    file in one task (Spark cannot split such files), so keep it for drops
    with free text.
    Empty unquoted fields read as null. With ``keep_empty_text`` a quoted
    empty field (``""``) reads as empty text, so null and empty text stay
    apart; otherwise both read as null.
    """
    reader = spark.read.option("header", "true").option("multiLine", str(multi_line).lower())
    reader = reader.option("escape", '"')
    if keep_empty_text:
        # No field equals this null marker, so only unquoted empty fields read as null.
        reader = reader.option("nullValue", "\u0000")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read Parquet; with ``schema``, partition columns keep their declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table_file(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
