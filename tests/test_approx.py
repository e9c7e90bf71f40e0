"""Approximate loan-book measures stay within their stated error of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from closewise.plans import queries
from tests.conftest import data_dir


def test_distinct_loans_within_five_percent(spark):
    path = data_dir("sf0.01")
    loans = queries.conform_loans(spark, path)
    exact = {(r.month_key, r.area_key): (r.n, r.rows) for r in loans.groupBy("month_key", "area_key").agg(
        F.countDistinct("application_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    got = queries.approx_distinct_loans(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[(r.month_key, r.area_key)]
        assert r.rows == rows
        assert abs(r.approx_loans - n) <= 0.05 * n


def test_quantiles_within_rank_band(spark):
    path = data_dir("sf0.01")
    loans = queries.conform_loans(spark, path).where(
        F.col("area_key").isNotNull() & F.col("outstanding_principal").isNotNull())
    groups: dict = {}
    for r in loans.select("month_key", "area_key", F.col("outstanding_principal").cast("double").alias("p")).collect():
        groups.setdefault((r.month_key, r.area_key), []).append(r.p)
    for r in queries.approx_balance_quantiles(spark, path).collect():
        values = sorted(groups[(r.month_key, r.area_key)])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
