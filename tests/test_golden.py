"""The hand-built close and one change to it per edge case of the statement."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closewise.config import CloseRules
from closewise.plans.close import Close
from closewise.operators import dimensions, portfolio
from tests.golden import (CITIES, EXPECTED_DRIVERS, EXPECTED_RANKING, EXPECTED_SUMMARY, LOANS, MANAGERS, MONTH,
                          POSTINGS, golden_feeds)


def _summary_map(close: Close, month: int = MONTH) -> dict:
    out: dict = {}
    for r in close.summary([month]).collect():
        out.setdefault((r.area_key, r.report_id), []).append((r.amt_dist_ytm_from_gl, r.amt_dist_ytm_from_gl_final))
    return out


def _near(a, b, places=4) -> bool:
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, abs_tol=0.5 * 10 ** -places)


@pytest.fixture(scope="module")
def golden(spark):
    return Close(spark, golden_feeds(spark))


def test_drivers(golden):
    rows = {r.area_key: r for r in golden.drivers([MONTH]).collect()}
    assert sorted(rows) == [0, 1, 2]
    for measure, expected in EXPECTED_DRIVERS.items():
        for area, value in zip((0, 1, 2), expected):
            assert _near(float(rows[area][measure]), value), (measure, area, rows[area][measure])


def test_summary(golden):
    got = _summary_map(golden)
    assert sum(len(v) for v in got.values()) == 65
    for line, values in EXPECTED_SUMMARY.items():
        for i, area in enumerate((0, 1, 2)):
            (pre, post), = got[(area, line)]
            assert _near(pre, values[2 * i]) and _near(post, values[2 * i + 1]), (line, area, pre, post)
    for area in range(8):
        assert got[(area, 3)] == [(0.0, 0.0)]


def test_ranking(golden):
    rows = {r.email: r for r in golden.ranking([MONTH]).collect()}
    assert sorted(rows) == sorted(EXPECTED_RANKING)
    for email, (avgs, scale, (ss, sr), fin, (fs, fr), (final, frank)) in EXPECTED_RANKING.items():
        r = rows[email]
        assert all(_near(a, b) for a, b in zip((r.ltn_avg, r.psdn_avg, r.approval_rate_avg), avgs))
        assert (r.rank_ltn, r.rank_psdn, r.rank_approval_rate, r.rank_npl_truoc_wo_luy_ke) == scale
        assert (r.scale_score, r.rank_ptkd) == (ss, sr)
        assert (r.rank_cir, r.rank_margin, r.rank_hs_von, r.rank_hsbq_nhan_su) == fin
        assert (r.fin_score, r.rank_fin) == (fs, fr)
        assert (r.final_score, r.rank_final) == (final, frank)


def test_month_keys_shift_two_years_but_dates_do_not(spark, golden):
    assert {r.month_key for r in golden.ledger.collect()} == {202501}
    assert {r.month_key for r in dimensions.dim_date(golden.feeds.gl_postings).collect()} == {202301}


def test_first_matching_rule_wins_and_unmatched_is_minus_one(spark):
    extra = POSTINGS + [(790000050101, {"B": 5}), (999999999999, {"B": 7})]
    close = Close(spark, golden_feeds(spark, postings=extra))
    lines = {r.account_code: r.funding_id for r in close.ledger.collect()}
    assert lines[790000050101] == 19 and lines[999999999999] == -1


def test_cumulative_amounts_have_no_january_reset(spark):
    feeds = golden_feeds(spark)
    early = spark.createDataFrame([(999, dt.date(2022, 12, 31), 702000030001, "UNIT.00.B", Decimal("5.00"),
                                    None, None)], feeds.gl_postings.schema)
    close = Close(spark, feeds.replace(gl_postings=feeds.gl_postings.unionByName(early)))
    assert _summary_map(close)[(1, 10)][0][0] == 1005


def test_prior_write_off_skips_months_without_write_offs(spark):
    moved = [(202303 if m == 202302 else m, c, p, 202303 if w == 202302 else w, wo, ps, b)
             for (m, c, p, w, wo, ps, b) in LOANS]
    close = Close(spark, golden_feeds(spark, loans=moved))
    prior = {(r.month_key, r.area_key): r.prior_wo
             for r in portfolio.prior_write_offs(close.cells, 202503).collect()}
    assert prior[(202503, 1)] == 10


def test_cell_without_group_two_row_drops_out(spark):
    loans = [row for row in LOANS if not (row[0] == 202301 and row[1] == "Sơn La" and row[6] == 2)]
    close = Close(spark, golden_feeds(spark, loans=loans))
    rows = {r.area_key: r for r in close.drivers([MONTH]).collect()}
    assert rows[2].debt_aft_wo == 530 and rows[2].debt_bef_wo_grp2345 == 380


def test_empty_roster_counts_nobody(spark):
    feeds = golden_feeds(spark)
    close = Close(spark, feeds.replace(staff_roster=feeds.staff_roster.where(F.lit(False))))
    assert [(r.area_key, r.amount_sm) for r in close.drivers([MONTH]).collect()] == [(0, 0)]


def test_many_provinces_and_rules_change_nothing(spark, golden):
    feeds = golden_feeds(spark)
    ids = spark.range(12_000).select(F.col("id").cast("int"))
    towns = ids.select((F.col("id") + 100).alias("city_id"), F.concat(F.lit("Town "), "id").alias("city_name"),
                       F.lit(3).alias("area_key"))
    rules = ids.select(F.lit(20).alias("rule_order"), F.lit(10).alias("funding_id"),
                       (F.lit(600000000000) + F.col("id")).alias("account_code"),
                       F.lit(None).cast("string").alias("account_prefix"))
    close = Close(spark, feeds.replace(provinces=feeds.provinces.unionByName(towns),
                                       account_rules=feeds.account_rules.unionByName(rules)))
    assert _summary_map(close) == _summary_map(golden)


def test_sparse_statement_has_every_line_for_every_area(spark):
    loans = [row for row in LOANS if row[1] != "Sơn La" or row[6] != 2]
    postings = [(a, {k: v for k, v in cells.items() if not (a == 702000030012 and k == "0")}) for a, cells in POSTINGS]
    close = Close(spark, golden_feeds(spark, postings=postings, loans=loans), CloseRules(keep_sparse=True))
    got = _summary_map(close)
    assert len({frozenset(line for area, line in got if area == a) for a in range(8)}) == 1
    # without a head-office posting there is nothing to allocate; area 3 has neither loans nor postings
    assert got[(1, 11)] == [(50, 50)] and got[(3, 11)] == [(0, 0)]
    assert got[(3, 15)] == [(-458, -458)] and got[(3, 2)] == [(0, 0)] and got[(3, 27)] == [(0, None)]

def test_unmapped_loan_counts_for_company_only(spark):
    loans = LOANS + [(202302, "Nowhere", 50, None, None, 1, 1)]
    close = Close(spark, golden_feeds(spark, loans=loans))
    shares = {r.area_key: r for r in close.statement_parts([MONTH])["_shares"].collect()}
    drivers = {r.area_key: r for r in close.drivers([MONTH]).collect()}
    assert drivers[0].psdn == 6
    assert math.isclose(shares[1].ratio_psdn + shares[2].ratio_psdn, 5 / 6)


def test_line_without_head_office_posting_vanishes(spark):
    postings = [(a, {k: v for k, v in cells.items() if not (a == 702000030012 and k == "0")}) for a, cells in POSTINGS]
    close = Close(spark, golden_feeds(spark, postings=postings))
    assert not [k for k in _summary_map(close) if k[1] == 11]


def test_funding_cost_in_two_areas_repeats_rows(spark):
    postings = POSTINGS + [(801000000001, {"B": -100})]
    close = Close(spark, golden_feeds(spark, postings=postings))
    got = _summary_map(close)
    assert all(len(got[(a, 15)]) == 2 and len(got[(a, 8)]) == 1 for a in (0, 1, 2))


def test_zero_divisor_gives_null(spark):
    postings = [(a, ({"0": 0} if a == 801000000001 else cells)) for a, cells in POSTINGS]
    close = Close(spark, golden_feeds(spark, postings=postings))
    got = _summary_map(close)
    assert got[(0, 25)] == [(None, None)]


def test_missing_month_value_makes_average_null_and_ranks_first(spark):
    managers = [(e, a, ((None, 150) if e.startswith("b") else l), p, r) for e, a, l, p, r in MANAGERS]
    close = Close(spark, golden_feeds(spark, managers=managers))
    rows = {r.email: r for r in close.ranking([MONTH]).collect()}
    assert rows["b@example.com"].ltn_avg is None
    assert {e: rows[e].rank_ltn for e in rows} == {"b@example.com": 1, "a@example.com": 2, "c@example.com": 3}


def test_repeated_email_is_left_out_of_the_ranking(spark):
    close = Close(spark, golden_feeds(spark, scorecard_rows=lambda rows: rows + [rows[0]]))
    emails = {r.email for r in close.ranking([MONTH]).collect()}
    assert emails == {"b@example.com", "c@example.com"}


def test_month_without_scorecard_columns_ranks_nobody(spark, golden):
    assert golden.ranking([202506]).count() == 0


def test_backfill_equals_single_months(spark, golden):
    both = golden.summary([202501, 202502])
    for month in (202501, 202502):
        single = sorted(tuple(r) for r in golden.summary([month]).collect())
        multi = sorted(tuple(r) for r in both.where(F.col("month_key") == month).collect())
        assert single == multi


def test_province_names_match_exactly(spark, golden):
    cities = {r.pos_city: r.area_key for r in golden.loans.select("pos_city", "area_key").distinct().collect()}
    assert cities == {name: area for name, area in CITIES if name in cities}


def test_allocation_waterfall_adds_up_to_the_pooled_lines(spark, golden):
    from closewise.operators import statement
    parts = golden.statement_parts([MONTH])
    rows = statement.allocation_waterfall(golden.ledger_to_date([MONTH]), parts["_shares"]).collect()
    by_key = {(r.area_key, r.report_id): r for r in rows}
    line10 = by_key[(1, 10)]
    assert (line10.driver, line10.own_amount, line10.head_office_amount) == ("ratio_debt_aft_wo_grp1", 1000, 400)
    assert _near(line10.share, 0.75) and _near(line10.allocated_amount, 300) and _near(line10.amount_after, 1300)
    pooled = {(r.area_key, r.report_id): r.amt_dist_ytm_from_gl_final for r in parts["allocate_pool"].collect()}
    assert set(by_key) == {k for k in pooled if k[0] != 0}
    for key, r in by_key.items():
        assert _near(r.own_amount + r.allocated_amount, pooled[key])


def test_year_to_date_option_restarts_in_january(spark):
    feeds = golden_feeds(spark)
    early = spark.createDataFrame([(999, dt.date(2022, 12, 31), 702000030001, "UNIT.00.B", Decimal("5.00"),
                                    None, None)], feeds.gl_postings.schema)
    close = Close(spark, feeds.replace(gl_postings=feeds.gl_postings.unionByName(early)),
                  CloseRules(year_to_date=True))
    assert _summary_map(close)[(1, 10)][0][0] == 1000


def test_strict_option_stops_on_a_zero_divisor(spark):
    postings = [(a, ({"0": 0} if a == 801000000001 else cells)) for a, cells in POSTINGS]
    close = Close(spark, golden_feeds(spark, postings=postings), CloseRules(strict=True))
    with pytest.raises(Exception, match="zero divisor"):
        close.summary([MONTH])


def test_nulls_worst_option_ranks_a_missing_metric_last(spark):
    managers = [(e, a, ((None, 150) if e.startswith("b") else l), p, r) for e, a, l, p, r in MANAGERS]
    close = Close(spark, golden_feeds(spark, managers=managers), CloseRules(nulls_worst=True))
    rows = {r.email: r for r in close.ranking([MONTH]).collect()}
    assert {e: rows[e].rank_ltn for e in rows} == {"a@example.com": 1, "c@example.com": 2, "b@example.com": 3}
