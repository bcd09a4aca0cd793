"""Comparison helpers shared by the tests."""

import datetime
import math

import duckdb

from pollspark.plans import first_round, runoff

SOURCE_TABLES = ["first_round_polls", "runoff_polls", "policy_measures",
                 "macro_indicators", "change_log", "candidate_aliases", "contests"]


def duck(root):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def canonical(rows, digits=6):
    """Rows as a sorted list of tuples with floats rounded and dates as text."""
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def collect(df):
    return [tuple(r) for r in df.collect()]
