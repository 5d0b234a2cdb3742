"""Helpers comparing a Spark result with expected rows as multisets.

Integers and decimals must be equal to the last digit, floating-point numbers to six.
"""

import math
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return ("", None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", None)
        return ("n", Decimal(f"{v:.6g}"))
    if isinstance(v, (Decimal, int)) and not isinstance(v, bool):
        return ("n", Decimal(v))
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat()[:26].replace("T", " "))
    return (type(v).__name__, v)


def rows_of(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(sql: str, tables_dir: str, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql).fetchall()
    out = []
    for r in rel:
        fixed = []
        for v in r:
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            fixed.append(v)
        out.append(tuple(_norm(v) for v in fixed))
    return sorted(out)
