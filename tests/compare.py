"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("f", "nan") if math.isnan(v) else ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if v is None:
        return ("n", None)
    return ("v", v)


def _key(row):
    out = []
    for tag, v in row:
        if tag == "f" and v != "nan":
            out.append((tag, round(v, 6)))
        elif tag == "n":
            out.append(("", ""))
        else:
            out.append((tag, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    for (ta, va), (tb, vb) in zip(a, b):
        if ta == "f" and tb == "f" and va != "nan" and vb != "nan":
            if not math.isclose(va, vb, rel_tol=rel, abs_tol=abs_):
                return False
        elif ta == "f" and tb == "v" and isinstance(vb, int):
            if not math.isclose(va, vb, rel_tol=rel, abs_tol=abs_):
                return False
        elif (ta, va) != (tb, vb) and not (ta in ("v", "f") and tb in ("v", "f") and va == vb):
            return False
    return True


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-9) -> int:
    """The Spark result and the DuckDB statement hold the same multiset of rows."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, rows = duckdb_rows(folder, sql)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    want = [tuple(_norm(v) for v in r) for r in rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
