"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from oddsboard.session import local_session

TABLES = [
    "sport_events",
    "odds_payloads",
    "snapshot_manifest",
    "book_pages",
    "match_responses",
    "board_files",
    "curve_docs",
    "threshold_ladders",
    "name_aliases",
    "feed_quotes",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="oddsboard-test-")
    session = local_session("*", app="oddsboard-tests", **{"spark__checkpoint__dir": ckpt})
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    """A fresh folder for files a test writes (pytest makes a new one per test)."""
    return str(tmp_path)


T0 = dt.datetime(2026, 10, 4, 17, 0)


def payload(payload_id, event_id, books, sport="americanfootball_nfl", snapshot=T0, received=None, status=200):
    """One odds payload row: ``books`` is a list of (key, title, [(market, [(name, description, price, point)])])."""
    bookmakers = None
    if books is not None:
        bookmakers = [
            (key, title, snapshot, [(mk, [tuple(o) for o in outs]) for mk, outs in markets])
            for key, title, markets in books
        ]
    return (payload_id, event_id, sport, snapshot, received or snapshot + dt.timedelta(seconds=30), status, bookmakers)


def payload_frame(spark, rows):
    from oddsboard.sources.schemas import TABLES

    return spark.createDataFrame(rows, TABLES["odds_payloads"])


def table_frame(spark, name, rows):
    from oddsboard.sources.schemas import TABLES

    return spark.createDataFrame(rows, TABLES[name])


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    """(exact part, float part) of a normalised row: floats are compared with a tolerance."""
    exact = tuple(("f",) if isinstance(x, float) else x for x in row)
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def _close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(a, b))


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def same_rows(got, want):
    """Compare two row multisets; None when equal, else a description of the first difference.

    Rows are grouped by their non-float values; within a group the float values
    are matched in sorted order with a relative tolerance of 1e-9, so results that
    differ only in the last bits of a mean or a ratio are equal.
    """
    if len(got) != len(want):
        return f"{len(got)} rows from Spark, {len(want)} from SQL"
    groups: dict = {}
    for row in got:
        e, f = _split(row)
        groups.setdefault(e, [[], []])[0].append(f)
    for row in want:
        e, f = _split(row)
        groups.setdefault(e, [[], []])[1].append(f)
    for e, (g, w) in groups.items():
        if len(g) != len(w):
            return f"rows {e}: {len(g)} from Spark, {len(w)} from SQL"
        for a, b in zip(sorted(g), sorted(w)):
            if not _close(a, b):
                return f"rows {e}: Spark floats {a}, SQL floats {b}"
    return None


def assert_same_rows(df, con, sql, columns=None):
    cols = columns or df.columns
    problem = same_rows(rows_of_spark(df, cols), rows_of_sql(con, sql, cols))
    assert problem is None, problem
