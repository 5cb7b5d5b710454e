"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(Path(source_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(x, y) -> bool:
    if isinstance(x, (float, decimal.Decimal)) and isinstance(y, (float, decimal.Decimal)):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    return _norm(x, 9) == _norm(y, 9)


def _close_rows(srows, drows) -> bool:
    """Equal up to floating-point summation order: sort by the exact columns first, then by the
    numbers, and compare the numbers with a relative tolerance."""
    def key(r):
        exact = tuple((v is None, str(_norm(v, 9))) for v in r if not isinstance(v, (float, decimal.Decimal)))
        approx = tuple((v is None, float(v) if v is not None else 0.0) for v in r
                       if isinstance(v, (float, decimal.Decimal)) or v is None)
        return exact, approx
    return all(all(_close(x, y) for x, y in zip(r, s))
               for r, s in zip(sorted(srows, key=key), sorted(drows, key=key)))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(r) for r in df.collect()]
    rows = [tuple(v.asDict(recursive=True) if hasattr(v, "asDict") else v for v in r) for r in rows]
    return df.columns, rows


def compare(df, source_dir: str, sql: str, places: int = 6) -> list[str]:
    """Problems found comparing ``df`` with ``sql`` as multisets of rows (empty when equal)."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(source_dir, sql)
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: spark {scols} vs sql {dcols}")
        return problems
    a, b = normalized(srows, places), normalized(drows, places)
    if len(a) != len(b):
        problems.append(f"row count differs: spark {len(a)} vs sql {len(b)}")
    if a != b and len(a) == len(b) and _close_rows(srows, drows):
        return problems
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:3]
        only_b = [r for r in b if r not in sa][:3]
        if only_a or only_b:
            problems.append(f"spark-only rows {only_a}; sql-only rows {only_b}")
        elif len(a) == len(b):
            problems.append("rows differ in multiplicity")
    return problems
