import math

import duckdb

TABLES = ["users", "flights", "hotels", "flight_requests", "tracked_runs", "price_holdout", "gender_holdout"]


def norm(v, digits=6):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    return v


def canon(rows, digits=6):
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def duck_rows(rows):
    """DuckDB returns tuples of Python values; lists come back as lists."""
    return [tuple(r) for r in rows]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same_rows(got, want) -> None:
    """Same multiset of rows, floats equal within 1e-9 (relative)."""
    a, b = canon(got, 3), canon(want, 3)
    assert len(a) == len(b), (len(a), len(b))
    ga = sorted(got, key=lambda r: repr(tuple(norm(x, 3) for x in r)))
    wb = sorted(want, key=lambda r: repr(tuple(norm(x, 3) for x in r)))
    for x, y in zip(ga, wb):
        assert _close(tuple(x), tuple(y)), (x, y)
