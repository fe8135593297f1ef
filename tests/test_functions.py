"""Column functions on small made-up values, including odd ones."""

import datetime

from lakehold.functions import (
    report_message,
    sales_date,
    utc_date,
    with_year_month,
)


def test_sales_date_accepts_only_real_days(spark):
    values = [
        ("2022-06-15", datetime.date(2022, 6, 15)),
        (" 2021-05-10 ", datetime.date(2021, 5, 10)),
        ("2022-05-01T14:03:00", datetime.date(2022, 5, 1)),
        ("2022-05-01 14:03", datetime.date(2022, 5, 1)),
        ("2020-02-29", datetime.date(2020, 2, 29)),
        ("2022-02-30", None),
        ("2022-13-01", None),
        ("N/A", None),
        ("not-a-date", None),
        ("", None),
        (None, None),
        ("2022-5-1", None),
        ("x2022-05-01", None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "t string")
    got = [r[0] for r in df.select(sales_date("t")).collect()]
    assert got == [d for _, d in values]


def test_year_month_are_integers_and_null_together(spark):
    df = spark.createDataFrame([("2023-02-09T19:29:00",), ("2022-02-30",)], "t_dat string")
    out = with_year_month(df)
    assert dict(out.dtypes)["year"] == "int" and dict(out.dtypes)["month"] == "int"
    assert [(r.year, r.month) for r in out.collect()] == [(2023, 2), (None, None)]


def test_utc_date_ignores_session_time_zone(spark):
    ts = datetime.datetime(2022, 3, 1, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        assert df.select(utc_date("ts")).first()[0] == datetime.date(2022, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_report_message_keeps_nulls_and_orders_nulls_first(spark):
    import json

    df = spark.createDataFrame([("b", 2), (None, 3), ("Ä/&", 2)], "prod_name string, duplication_cnt bigint")
    text = report_message(df, "article", ["prod_name"]).first()["report"]
    label, body = text.split("\n", 1)
    assert label == "article"
    assert json.loads(body) == [
        {"prod_name": None, "duplication_cnt": 3},
        {"prod_name": "b", "duplication_cnt": 2},
        {"prod_name": "Ä/&", "duplication_cnt": 2},
    ]


def test_report_message_of_nothing_is_empty_array(spark):
    empty = spark.createDataFrame([], "k string, duplication_cnt bigint")
    assert report_message(empty, "customer", ["k"]).first()["report"] == "customer\n[]"


def test_recommended_settings_scale_with_input():
    from lakehold.tuning import recommended_settings

    small = recommended_settings(50 << 20, 8)
    huge = recommended_settings(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "8"
    # Tasks of 1 GiB at most, and shuffle blocks of over 1 KiB for a tenth of the input.
    maps = (100 << 40) // int(huge["spark.sql.files.maxPartitionBytes"])
    assert maps <= 16 * 8000 and (10 << 40) // (maps * int(huge["spark.sql.shuffle.partitions"])) > 1024
    more = recommended_settings(100 << 40, 8000, shuffled_bytes=100 << 40)
    assert int(more["spark.sql.shuffle.partitions"]) > 8 * int(huge["spark.sql.shuffle.partitions"])
    assert int(huge["spark.sql.shuffle.partitions"]) % 8000 == 0
    assert huge["spark.speculation"] == "false" and huge["spark.sql.adaptive.enabled"] == "true"


def test_report_parts_keep_every_record_in_key_order(spark):
    import json

    from lakehold.functions import report_message_parts

    rows = [(None, 2)] + [(f"k{i:04d}", 2 + i % 3) for i in range(2500)]
    df = spark.createDataFrame(rows, "customer_id string, duplication_cnt bigint")
    parts = report_message_parts(df, "customer", ["customer_id"], max_records=300, range_parts=4).collect()
    records = []
    for p in sorted(parts, key=lambda r: r.part):
        label, body = p.report.split("\n", 1)
        chunk = json.loads(body)
        assert label == "customer" and 0 < len(chunk) <= 300
        records.extend(chunk)
    assert records == [{"customer_id": k, "duplication_cnt": n} for k, n in rows]
    empty = spark.createDataFrame([], "customer_id string, duplication_cnt bigint")
    assert report_message_parts(empty, "customer", ["customer_id"]).collect() == []
