"""Helpers to run reference SQL in DuckDB and compare result frames."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(folder: str, sql: str) -> pd.DataFrame:
    return duckdb_over(folder).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "ndim") and v.ndim > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def normalized(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Multiset equality of a Spark result and a pandas frame; floats within tolerance."""
    cols = list(spark_df.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in expected.columns], (cols, list(expected.columns))
    got = normalized([r.asDict() for r in spark_df.collect()], cols)
    exp_records = expected.to_dict("records")
    want = normalized([{c: rec[e] for c, e in zip(cols, expected.columns)} for rec in exp_records], cols)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"row {i} column {c}: {a} != {b}"
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), \
                        f"row {i} column {c}: {a} != {b}"
            else:
                if isinstance(a, bool) or isinstance(b, bool):
                    a, b = (None if a is None else bool(a)), (None if b is None else bool(b))
                assert a == b, f"row {i} column {c}: {a!r} != {b!r}"
