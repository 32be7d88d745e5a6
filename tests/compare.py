"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["observaciones", "areas", "catalogo", "catalogo_revisiones", "censos", "provincia_ccaa",
          "estado_conservacion", "tipo_amenaza"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "as_tuple"):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, d = rows_of_duck(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    s = rows_of_spark(spark_df)
    if s == d:
        return None
    from collections import Counter
    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    return f"rows spark={len(s)} duckdb={len(d)}; only spark {only_s}; only duckdb {only_d}"
