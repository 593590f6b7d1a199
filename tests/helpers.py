"""Comparison helpers: rows as hashable, normalised tuples."""

from __future__ import annotations

import collections
import datetime
import decimal
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(root: str):
    """A DuckDB connection with the tables under ``root`` as views (UTC)."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["visit_actions", "user_profiles", "order_messages", "text_lines", "stop_words",
              "packed_metrics"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con
