"""Views that explain the statement add up to it; cohorts, roll rates, peer bands and the calendar by hand."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from closewise import schemas
from closewise.operators import analysis
from closewise.plans import queries
from closewise.plans.close import Close
from closewise.session import materialize
from tests.conftest import data_dir
from tests.golden import POSTINGS, golden_feeds

MONTH = 202505


@pytest.fixture(scope="module")
def path():
    return data_dir("sf0.01")


def _amounts(rows, column="amt_dist_ytm_from_gl_final"):
    out = defaultdict(list)
    for r in rows:
        if r.report_id in (6, *range(10, 23)):
            out[r.area_key, r.report_id].append(r[column])
    return {k: None if None in v else sum(v) for k, v in out.items()}


def test_drilldown_adds_up_to_the_statement(spark, path):
    close = Close.from_folder(spark, path, through_month=MONTH)
    summary = close.summary([MONTH]).collect()
    parts = close.statement_parts([MONTH])
    rows = analysis.statement_drilldown(close.ledger, parts["_leaves"], parts["_shares"], MONTH).collect()
    assert len({(r.area_key, r.report_id, r.account_code) for r in rows}) == len(rows)
    for column, source in (("amount_before", "amt_dist_ytm_from_gl"), ("amount_after", "amt_dist_ytm_from_gl_final")):
        expected, got = _amounts(summary, source), _amounts(rows, column)
        assert set(got) == set(expected)
        assert all(math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-4) for k in got)


def test_bridge_effects_add_up_to_the_change(spark, path):
    before, now = (_amounts(queries.summary_report(spark, path, m).collect()) for m in (202504, MONTH))
    rows = {(r.area_key, r.report_id): r for r in queries.profit_bridge(spark, path, MONTH).collect()}
    assert set(rows) == {k for k in now if k in before and k[0] != 0}
    for key, r in rows.items():
        assert math.isclose(r.own_effect + r.pool_effect + r.share_effect, now[key] - before[key], abs_tol=0.02)


def test_funding_cost_excess_counts_repeated_rows(spark):
    close = Close(spark, golden_feeds(spark, postings=POSTINGS + [(801000000001, {"B": -100})]))
    parts = close.statement_parts([202502])
    row, = analysis.funding_cost_excess(close.ledger_to_date([202502]), parts["spread_funding_cost"]).collect()
    # two areas were booked, so each of the two regions is charged -458 and -100
    assert (row.report_id, row.posted_amount, row.repeated_rows) == (15, -558, 2)
    assert (row.excess_before, row.excess_after) == (-558, 0)


def test_roll_rates_and_vintages(spark):
    loans = spark.createDataFrame([
        # application, month, group, principal, month and amount written off; made up for the test
        (1, 202501, 1, 100, None, None), (1, 202501, 2, 90, None, None), (1, 202502, 3, 80, None, None),
        (2, 202501, 2, 50, None, None), (2, 202503, 2, 40, 202503, 5),
        (3, 202502, 1, None, 202501, 7), (3, 202503, 1, 10, None, None),
    ], "application_id long, month_key int, max_bucket int, outstanding_principal int, write_off_month int, "
       "write_off_balance_principal int").withColumns(
           {c: F.col(c).cast("decimal(24,2)") for c in ("outstanding_principal", "write_off_balance_principal")})
    moves = {tuple(r)[:3]: tuple(r)[3:] for r in analysis.debt_group_migration(loans).collect()}
    assert moves == {(202501, 2, 3): (1, 100, 0.5), (202501, 2, None): (1, 50, 0.5), (202502, 3, None): (1, 80, 1.0),
                     (202502, 1, 1): (1, None, 1.0)}
    cohorts = {(r.cohort, r.month_key): (r.loans, r.start_principal, r.cumulative_write_off, r.loss_rate)
               for r in analysis.vintage_write_offs(loans, materialize).collect()}
    assert cohorts == {(202501, 202501): (2, 240, 0, 0), (202501, 202502): (2, 240, 0, 0),
                       (202501, 202503): (2, 240, 5, 5 / 240), (202502, 202502): (1, 0, 0, None),
                       (202502, 202503): (1, 0, 0, None)}


def test_peer_bands_use_values_that_occur(spark):
    people = [(202501, f"m{i}", "B", float(v) if v is not None else None, 1.0, None)
              for i, v in enumerate([1, 2, 2, 3, 4, 5, 6, 9, None])]
    managers = spark.createDataFrame(people, "month_key int, email string, area_cde string, ltn_avg double, "
                                             "psdn_avg double, approval_rate_avg double")
    rows = {(r.email, r.metric): r for r in analysis.manager_peer_bands(managers, materialize).collect()}
    first = rows["m0", "ltn_avg"]
    assert (first.q1, first.median, first.q3) == (2, 3, 5)
    assert [rows[f"m{i}", "ltn_avg"].band for i in range(9)] == [1, 1, 1, 2, 3, 3, 4, 4, None]
    assert rows["m3", "psdn_avg"].band == 1 and rows["m3", "approval_rate_avg"].q1 is None


def test_calendar_takes_the_last_closing_run_and_counts_later_postings(spark):
    close = Close(spark, golden_feeds(spark))  # all postings are for 202501 and arrived on 1 February at 9:00
    at = [dt.datetime(2023, 2, 1, 8), dt.datetime(2023, 2, 1, 10), dt.datetime(2023, 2, 2)]
    runs = spark.createDataFrame([
        (1, "monthly_close", 202301, "INFO", "", at[0]), (2, "monthly_close", 202301, "ERROR", "", at[2]),
        (3, "monthly_close", 202302, "WARN", "", at[1]), (4, "monthly_close", 202302, "INFO", "", at[1]),
        (5, "monthly_close", 202303, "ERROR", "", at[2]), (6, "prepare_facts", None, "INFO", "", at[2]),
    ], schemas.CLOSE_RUNS)
    rows = {tuple(r) for r in analysis.close_calendar(runs, close.ledger, 2).collect()}
    n = close.ledger.count()
    assert rows == {(202501, at[0], 1, n, True), (202502, at[1], 4, 0, False), (202503, None, None, None, None)}
