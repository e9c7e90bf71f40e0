"""The close over whole tables equals the statement worked out in plain Python."""

from __future__ import annotations

import math

import pytest

from closewise.operators.portfolio import DRIVER_COLUMNS
from closewise.plans.close import Close
from tests import statement_model as model
from tests.conftest import data_dir

MEASURES = dict(zip(("all", "group1", "group2", "late", "exposure", "cards", "staff", "npl", "lost", "closing"),
                    DRIVER_COLUMNS[2:], strict=True))


def _near(a, b) -> bool:
    return a is b is None or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.fixture(scope="module", params=[("sf0.01", 202505), ("odd", 202505), ("odd", 202502)],
                ids=lambda p: f"{p[0]}-{p[1]}")
def case(request, spark):
    folder, month = request.param
    close = Close.from_folder(spark, data_dir(folder), through_month=month)
    f = close.feeds
    feeds = {name: [r.asDict() for r in getattr(f, name).collect()]
             for name in ("gl_postings", "scorecard_feed", "staff_roster", "areas", "provinces", "account_rules", "loans")}
    return close, feeds, month


def test_drivers(case):
    close, feeds, month = case
    expected = model.drivers(feeds, month)
    got = {r.area_key: r for r in close.drivers([month]).collect()}
    assert set(got) == set(expected)
    for area, measures in expected.items():
        for name, column in MEASURES.items():
            a, b = measures[name], got[area][column]
            assert _near(a, b), (area, column, a, b)


def test_statement(case):
    close, feeds, month = case
    def by_line(rows):
        return sorted(rows, key=lambda r: (r[:2], *[(v is None, round(v or 0, 2)) for v in r[2:]]))

    expected = by_line(model.statement(feeds, month))
    got = by_line([tuple(r)[1:] for r in close.summary([month]).collect()])
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert not [(a, b) for a, b in zip(got, expected, strict=True) if not (_near(a[2], b[2]) and _near(a[3], b[3]))]


def test_ranking(case):
    close, feeds, month = case
    columns = ("rank_ltn", "rank_psdn", "rank_approval_rate", "rank_npl_truoc_wo_luy_ke", "rank_cir", "rank_margin",
               "rank_hs_von", "rank_hsbq_nhan_su", "scale_score", "rank_ptkd", "fin_score", "rank_fin", "final_score",
               "rank_final")
    got = {r.email: tuple(r[c] for c in columns) for r in close.ranking([month]).collect()}
    assert got == model.ranking(feeds, month)
