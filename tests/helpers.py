import datetime
import decimal
import math

import duckdb

TABLES = ("transactions", "customers", "articles", "image_files", "prediction_log", "object_listing", "dag_runs", "image_labels")


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(values):
    return sorted((tuple(norm(v) for v in r) for r in values), key=_key)


def same_as_sql(df, con, sql):
    res = con.execute(sql)
    want = rows(res.fetchall())
    cols = [d[0] for d in res.description]
    got = rows(tuple(r) for r in df.collect())
    assert df.columns == cols
    assert got == want


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()
