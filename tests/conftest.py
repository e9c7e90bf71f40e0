"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from closewise.session import build_session

FEED_TABLES = ("gl_postings", "loan_sheet0", "loan_sheet1", "loan_sheet2", "scorecard_feed", "staff_roster",
               "areas", "provinces", "report_lines", "account_rules")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="closewise-tests-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in FEED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) if abs(value) < 1e9 else float(f"{value:.12g}")
    if hasattr(value, "as_tuple"):  # Decimal
        return float(value)
    return value


def rows_of(records, columns) -> list:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-9) -> None:
    """The Spark result equals the DuckDB result as a multiset (floats to tolerance)."""
    columns = spark_df.columns
    got = [r.asDict() for r in spark_df.collect()]
    con = duck(folder)
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    want = [dict(zip(names, r)) for r in cursor.fetchall()]
    assert set(columns) <= set(names), f"columns {columns} vs {names}"
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    g = rows_of(got, columns)
    w = rows_of(want, columns)
    mismatches = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(a, b, rel) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
