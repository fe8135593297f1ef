"""Column helpers that several corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.workspace import new_run_folder

#: White space as the corpus contracts it: the blank and the ASCII controls tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def blank_separated(text: Column) -> Column:
    """The words of ``text`` between runs of white space; null or blank text has none."""
    parts = F.split(F.coalesce(text, F.lit("")), BLANKS)
    return F.filter(parts, lambda w: w != "")


def word_count(text: Column) -> Column:
    """How many white-space separated words ``text`` has (null: 0), without building them."""
    # Each word becomes one letter, so the length that is left is their number.
    return F.length(F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w"), BLANKS, "")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of ``numbers`` the combination of all up to it, such as a running sum or maximum.

    An aggregate that collects results copies them at every step, which takes time with the square of
    their number. Here the reach of every entry doubles with each of a few passes.
    """
    reaches = lambda a: F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(a) + 1)).cast("int")), lambda j: F.pow(F.lit(2), j).cast("int"))
    wider = lambda a, reach: F.transform(a, lambda x, i: F.when(i < reach, x).otherwise(combine(x, F.get(a, i - reach))))
    return let(numbers, lambda a: F.aggregate(reaches(a), a, wider))


def unused(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` doesn't have, for columns of an operator's own."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        free.append(name)
    return free


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return a DataFrame that reads it.

    Later steps read the files instead of recomputing, also after executors are lost.
    """
    folder = new_run_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
