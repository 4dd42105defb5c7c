"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCE_TABLES = ["sale_records", "sale_corrections", "erasure_requests", "quality_rules", "sale_file_lines"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))


def spark_rows(df) -> list[tuple]:
    """Collect with UTC-naive timestamps, whatever the session or process time zone."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    epoch = dt.datetime(1970, 1, 1)
    is_ts = [isinstance(f.dataType, TimestampType) for f in df.schema.fields]
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if t else F.col(f.name) for f, t in zip(df.schema.fields, is_ts)]
    return [
        tuple(epoch + dt.timedelta(microseconds=v) if t and v is not None else v for v, t in zip(r, is_ts))
        for r in df.select(*cols).collect()
    ]


def diff(expected: list[tuple], got: list[tuple], limit: int = 5) -> str:
    e, g = normalized(expected), normalized(got)
    if e == g:
        return ""
    from collections import Counter

    ce, cg = Counter(e), Counter(g)
    missing = list((ce - cg).elements())[:limit]
    extra = list((cg - ce).elements())[:limit]
    return f"expected {len(e)} rows, got {len(g)}; missing {missing}; extra {extra}"
