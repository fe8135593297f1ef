"""Declared schemas of the lake's raw tables.

Loading with a declared schema keeps identifiers as delivered (article
ids keep their leading zero, dates stay text) and skips the extra pass
that type inference makes over a CSV drop.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("paymentnumber", T.LongType()),
        T.StructField("t_dat", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("sales_channel_id", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("FN", T.DoubleType()),
        T.StructField("Active", T.DoubleType()),
        T.StructField("club_member_status", T.StringType()),
        T.StructField("fashion_news_frequency", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("product_code", T.IntegerType()),
        T.StructField("prod_name", T.StringType()),
        T.StructField("product_type_name", T.StringType()),
        T.StructField("product_group_name", T.StringType()),
        T.StructField("colour_group_name", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("garment_group_name", T.StringType()),
        T.StructField("detail_desc", T.StringType()),
    ]
)

# The fixed schema of Spark's binaryFile source (needed to stream it).
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)
