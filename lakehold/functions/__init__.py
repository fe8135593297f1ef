"""Column expressions used across the jobs; all run inside Spark's codegen."""

from lakehold.functions.dates import sales_date, with_year_month, utc_date
from lakehold.functions.report import json_records, report_message, report_message_parts

__all__ = [
    "sales_date",
    "with_year_month",
    "utc_date",
    "json_records",
    "report_message",
    "report_message_parts",
]
