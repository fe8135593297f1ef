"""Sales-date parsing and calendar parts.

Sales dates arrive as text. A value counts as a date when, after
trimming spaces, it is ``YYYY-MM-DD`` naming a real day, optionally
followed by ``T`` or a space and a time that is ignored. Anything else
(null, empty text, ``N/A``, ``2022-02-30``, month 13) gives a null date,
so such rows land in the null partition instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A date at the start of the trimmed text, then nothing or a 'T'/space and a time.
SALES_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ].*)?$"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sales_date(c: str | Column) -> Column:
    """Parse a sales-date column (text, date or timestamp) into a DateType column.

    Text is parsed with the rule of this module; dates pass through and
    timestamps are truncated to their date in the session time zone.
    ``try_to_date`` keeps impossible days null under ANSI mode too.
    """
    text = F.regexp_extract(F.trim(_as_col(c).cast("string")), SALES_DATE_PATTERN, 1)
    return F.try_to_date(text, "yyyy-MM-dd")


def with_year_month(df: DataFrame, date_col: str = "t_dat") -> DataFrame:
    """Add integer ``year`` and ``month`` (1-12) derived from ``date_col``."""
    d = sales_date(date_col)
    return df.withColumns({"year": F.year(d).cast("int"), "month": F.month(d).cast("int")})


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_as_col(ts)) / micros_per_day).cast("int"))
