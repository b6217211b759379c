"""Order-insensitive comparison of a Spark result with a SQL statement run in DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ("play_counts", "song_catalogue", "stored_events", "listen_messages")


def run_sql(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, result.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalized(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches_sql(df, sql: str, tables_dir: str):
    names, expected = run_sql(sql, tables_dir)
    assert df.columns == names, (df.columns, names)
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = normalized(actual), normalized(expected)
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, diffs[:5]
