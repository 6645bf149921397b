"""Comparing the rows of a job with those of SQL over the same tables."""

from __future__ import annotations

import duckdb

from casework.schema import FEEDS, TABLES


def duck_for(root: str):
    con = duckdb.connect()
    for t in (*TABLES, *FEEDS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalise(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
