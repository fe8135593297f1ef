"""Report messages: a label, a newline and a JSON array of records.

This is the text an audit posts to chat. Records are rendered by
Spark's JSON writer with null fields kept, ordered by the given columns
(ascending, nulls first), and joined into one array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_records(df: DataFrame, order_by: Sequence[str] = ()) -> Column:
    """Aggregate expression: every row of ``df`` as one JSON array text.

    The rows are sorted by ``order_by`` (ascending, nulls first) and then by
    the record text, so the array is repeatable. The array is built in one
    aggregate whose partial steps run map-side; its size is the size of the
    result being reported.
    """
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTIONS)
    keys = [F.col(c) for c in order_by]
    ordered = F.sort_array(F.collect_list(F.struct(*keys, record.alias("_record"))))
    return F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda r: r["_record"]), ","), F.lit("]"))


def report_message(df: DataFrame, label: str, order_by: Sequence[str] = ()) -> DataFrame:
    """One-row DataFrame with ``report`` = label, newline, JSON array of ``df``'s rows.

    No rows gives ``label + '\\n[]'``.
    """
    body = json_records(df, order_by)
    return df.agg(F.concat(F.lit(label + "\n"), F.coalesce(body, F.lit("[]"))).alias("report"))


def report_message_parts(
    df: DataFrame,
    label: str,
    order_by: Sequence[str],
    max_records: int = 1000,
    range_parts: int | None = None,
) -> DataFrame:
    """The report of ``df`` split into messages of at most ``max_records`` records.

    Rows are range-partitioned by ``order_by`` and sorted inside each range,
    so no task ever holds more than one range, and each message is built
    from at most ``max_records`` rows. ``part`` orders the messages:
    reading them by ascending ``part`` gives the records in key order
    (ascending, nulls first). No rows gives no message.
    """
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(range_parts, *keys) if range_parts else df.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys)
    pos = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTIONS)
    numbered = ordered.select(
        F.spark_partition_id().cast("long").alias("_range"),
        F.floor(pos / max_records).cast("long").alias("_chunk"),
        pos.alias("_pos"),
        record.alias("_record"),
    )
    parts = numbered.groupBy("_range", "_chunk").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "_record"))).alias("_records")
    )
    body = F.array_join(F.transform(F.col("_records"), lambda r: r["_record"]), ",")
    return parts.select(
        (F.col("_range") * F.lit(1 << 31) + F.col("_chunk")).alias("part"),
        F.concat(F.lit(label + "\n["), body, F.lit("]")).alias("report"),
    )
