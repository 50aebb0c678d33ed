"""Compare query results as multisets of rows, with tolerance for doubles."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("products", "deals", "trades", "composition", "product_nodes")


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()[:10]
    if isinstance(value, dict):
        return tuple(sorted((_norm(k, digits), _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return _norm(tuple(value), digits)
    return value


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duckdb_rows(sql: str, tables_dir: str, digits: int = 9) -> Counter:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def same_rows(left: Counter, right: Counter, rel: float = 1e-7) -> bool:
    """Equal multisets, allowing doubles to differ in their last digits.

    Rows equal after rounding match first; each remaining row must then pair
    with a remaining row whose doubles agree within ``rel``.
    """
    if left == right:
        return True
    only_left = list((left - right).elements())
    only_right = list((right - left).elements())
    if len(only_left) != len(only_right):
        return False
    for row in only_left:
        for i, other in enumerate(only_right):
            if _close(row, other, rel):
                del only_right[i]
                break
        else:
            return False
    return True


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return (f"{sum(left.values())} vs {sum(right.values())} rows; "
            f"only left: {only_left}; only right: {only_right}")
