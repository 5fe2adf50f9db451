"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

GRID_TABLES = ["grid_nodes", "nominal_voltages", "region_capacity", "power_readings",
               "grid_events", "delivery_log", "reading_csv_lines", "alert_history"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in GRID_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two row lists are equal as multisets (floats within ``rel``)."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    na = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for ra, rb in zip(na, nb):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and x is not None:
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"{ra} != {rb}"
            elif x != y:
                return f"{ra} != {rb}"
    return None
