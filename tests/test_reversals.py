"""Reversal pairs against the rule followed posting by posting."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from closewise import schemas
from closewise.operators.reversals import match_reversals, open_postings
from closewise.session import materialize


def postings(spark, rows):
    """Ledger rows from (entry_id, day of 2023 or None, account, analysis code, amount)."""
    return spark.createDataFrame(
        [(entry, day if day is None else dt.date(2023, 1, 1) + dt.timedelta(day), account, code,
          None if amount is None else Decimal(amount), dt.datetime(2023, 1, 1), None)
         for entry, day, account, code, amount in rows], schemas.GL_POSTINGS)


def expected(rows, days):
    pairs, single = set(), []
    distinct = {row[0]: row for row in rows}.values()
    for row in sorted((r for r in distinct if None not in r[1:] and r[4]), key=lambda r: (r[1], r[0])):
        for other in single:
            if other[2:4] == row[2:4] and other[4] == -row[4] and row[1] - other[1] <= days:
                single.remove(other)
                pairs.add((other[0], row[0], row[2], Decimal(other[4]), row[1] - other[1]))
                break
        else:
            single.append(row)
    return pairs


@pytest.mark.parametrize("days", [0, 5, 31])
def test_pairs_equal_the_rule_applied_in_order(spark, days):
    r = random.Random(days)
    # one account takes most postings, all of one amount
    rows = [(i, r.randrange(90), r.choice([7, 7, 7, 8]), r.choice(["x", "x", "y"]), r.choice([5, -5, 5, -5, 9, -9, 0]))
            for i in r.sample(range(-5000, 5000), 1500)]
    rows += [(9001, None, 7, "x", 5), (9002, 3, None, "x", 5), (9003, 3, 7, None, -5), (9004, 3, 7, "x", None)] + rows[:40]
    gl = postings(spark, rows)
    pairs = match_reversals(gl, days)
    found = [tuple(x) for x in pairs.collect()]
    assert set(found) == expected(rows, days) and len(found) == len(set(found))
    ids = [i for pair in found for i in pair[:2]]
    assert len(ids) == len(set(ids))
    assert {x.entry_id for x in open_postings(gl, pairs).collect()} == {row[0] for row in rows} - set(ids)


def test_a_ledger_is_read_and_counted_once(spark):
    rows = [(i, i % 40, i % 9, "x", 5 if i % 2 else -5) for i in range(400)] + [(None, 50, 7, "z", 5), (None, 50, 7, "z", 5), (900, 51, 7, "z", -5)]
    pairs = match_reversals(materialize(postings(spark, rows)))
    assert {tuple(x) for x in pairs.collect()} == expected(rows, 31)
    plan = pairs._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)


def test_no_postings(spark):
    assert match_reversals(postings(spark, [])).count() == 0
