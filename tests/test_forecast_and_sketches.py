"""Debt-group forecast by hand, loan sketches against exact counts, ledger figures of a past day, dated headcount."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from closewise.config import CloseRules
from closewise.operators import ledger
from closewise.operators.analysis import forecast
from closewise.plans import queries
from closewise.plans.close import Close
from tests.conftest import data_dir


def test_forecast_by_hand():
    months = forecast({1: 100, 2: 40, 7: 5}, {(1, 1): 0.5, (1, 2): 0.25, (1, None): 0.25, (2, 1): 1.0}, 2)
    assert months[0] == {1: 100, 2: 40, 3: 0, 4: 0, 5: 0, 7: 5, None: 0}
    assert months[1] == {1: 90, 2: 25, 3: 0, 4: 0, 5: 0, 7: 5, None: 25}
    assert months[2] == {1: 70, 2: 22.5, 3: 0, 4: 0, 5: 0, 7: 5, None: 47.5}


def test_forecast_keeps_the_total(spark):
    rows = queries.debt_group_forecast(spark, data_dir("sf0.01"), horizon=14).collect()
    totals = {}
    for r in rows:
        totals[r.months_ahead, r.month_key] = totals.get((r.months_ahead, r.month_key), 0) + r.principal
    assert sorted(totals)[7:9] == [(7, 202512), (8, 202601)] and len(totals) == 15
    assert list(totals.values()) == pytest.approx([totals[0, 202505]] * 15)


def test_spans_are_estimated_from_sketches_within_five_percent(spark):
    path = data_dir("sf0.01")
    exact = {}
    for r in Close.from_folder(spark, path).loans.select("month_key", "area_key", "application_id").distinct().collect():
        for first in range(202501, r.month_key + 1):
            for last in range(r.month_key, 202506):
                exact.setdefault((first, last, r.area_key), set()).add(r.application_id)
    found = {tuple(r)[:3]: r.approx_loans for r in queries.distinct_loans_by_period(spark, path).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(ids)) <= 0.05 * len(ids) for k, ids in exact.items())


def test_figures_of_a_past_day_equal_a_fresh_calculation(spark):
    path, day = data_dir("sf0.001"), dt.date(2023, 4, 3)
    close = Close.from_folder(spark, path)
    then = close.ledger.where(F.to_date("posted_at") <= F.lit(day))
    months = [202501, 202502, 202503]
    fresh = {tuple(r)[:3]: r.value for r in ledger.ledger_to_date(ledger.ledger_movements(then), months).collect()}
    known = ledger.known_at(queries.ledger_as_known(spark, path), day).where(F.col("month_key").isin(months)).collect()
    assert {tuple(r)[:3]: None if r.amount is None else float(r.amount) for r in known} == pytest.approx(fresh)


def test_a_close_can_count_managers_from_the_day_they_joined(spark):
    path = data_dir("sf0.001")
    dated = Close.from_folder(spark, path, CloseRules(dated_headcount=True)).drivers([202501, 202505])
    heads = {(r.month_key, r.area_key): r.amount_sm for r in queries.headcount_by_month(spark, path).collect()}
    found = {(r.month_key, r.area_key): r.amount_sm for r in dated.collect()}
    assert found.items() <= heads.items() and found[202501, 0] < found[202505, 0]
