"""Publishing jobs and multi-month reports agree with single-month runs."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import AnalysisException

from closewise.plans import jobs, queries
from closewise.session import run_folder
from tests.conftest import data_dir

MONTHS = [202501, 202502, 202503, 202504, 202505]


class Stop(RuntimeError):
    pass


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def path():
    return data_dir("sf0.001")


def _published(spark, out):
    return {name: _rows(jobs.read_report(spark, out, name)) for name in jobs.REPORT_SCHEMAS}


def test_monthly_close_publishes_logs_and_reruns_identically(spark, path):
    out = run_folder(spark, "test-close")
    first = {r.output_name: r.row_count for r in jobs.monthly_close(spark, path, 202505, out).collect()}
    once = _published(spark, out)
    assert first == {name: len(rows) for name, rows in once.items()} and all(first.values())
    jobs.monthly_close(spark, path, 202505, out)
    assert _published(spark, out) == once
    december = {r.output_name: r.row_count for r in jobs.monthly_close(spark, path, 202512, out).collect()}
    assert december["ranking_report"] == 0 and december["summary_report"] > 0
    log = spark.read.parquet(f"{out}/run_log").orderBy("log_time").collect()
    assert [r.log_level for r in log] == ["INFO", "INFO", "WARN"] and len({r.id for r in log}) == 3


@pytest.mark.parametrize("stage", ["built", "written:summary_report", "written:ranking_report"])
def test_a_stopped_close_changes_nothing_and_is_logged_whole(spark, path, stage):
    out = run_folder(spark, "test-stop")
    jobs.monthly_close(spark, path, 202504, out)
    before = _published(spark, out)
    message = "stopped " + "x" * 6000

    def stop(reached):
        if reached == stage:
            raise Stop(message)

    for month in (202504, 202505):
        with pytest.raises(Stop):
            jobs.monthly_close(spark, path, month, out, hook=stop)
    assert _published(spark, out) == before
    errors = spark.read.parquet(f"{out}/run_log").where("log_level = 'ERROR'").collect()
    assert len(errors) == 2 and all(message in r.log_message for r in errors)
    jobs.monthly_close(spark, path, 202505, out)
    assert {r[0] for r in _published(spark, out)["summary_report"]} == {202504, 202505}


def test_a_missing_feed_is_logged(spark):
    out = run_folder(spark, "test-missing")
    with pytest.raises(AnalysisException):
        jobs.monthly_close(spark, run_folder(spark, "nothing-here"), 202505, out)
    assert [r.log_level for r in spark.read.parquet(f"{out}/run_log").collect()] == ["ERROR"]


def test_close_from_prepared_facts_equals_close_from_feeds(spark, path):
    facts, out, other = (run_folder(spark, f"test-{n}") for n in ("facts", "from-facts", "from-feeds"))
    jobs.prepare_facts(spark, path, facts)
    jobs.monthly_close(spark, path, 202504, out, facts_dir=facts, stages=True)
    jobs.monthly_close(spark, path, 202504, other)
    assert _published(spark, out) == _published(spark, other)
    assert {r[0] for r in jobs.read_stages(spark, out).select("stage_name").distinct().collect()} == set(jobs.STAGES)


def test_reports_replace_their_month_and_keep_others(spark, path):
    out = run_folder(spark, "test-reports")
    april = _rows(queries.summary_report(spark, path, 202504, out))
    queries.summary_report(spark, path, 202505, out)
    queries.summary_report(spark, path, 202505, out)
    rows = _rows(jobs.read_report(spark, out, jobs.SUMMARY_TABLE))
    assert [r for r in rows if r[0] == 202504] == april and len({r[0] for r in rows}) == 2


def test_feed_checks_are_kept_per_run(spark, path):
    out = run_folder(spark, "test-checks")
    first = _rows(queries.validate_feeds(spark, path, out))
    assert _rows(queries.validate_feeds(spark, path, out)) == first
    assert spark.read.parquet(f"{out}/feed_checks").count() == 2 * len(first)


def test_coverage_starts_with_the_data_and_leaderboard_can_show_everyone(spark, path):
    months = {r.month_key for r in queries.driver_coverage(spark, path, 202602).collect()}
    assert min(months) == 202501 and len(months) == 14
    everyone = queries.leaderboard(spark, path, top=None)
    assert everyone.count() == queries.manager_ytd_averages(spark, path).count()


def test_backfill_equals_each_month_alone(spark, path):
    backfill = jobs.backfill_close(spark, path, MONTHS)
    singles = None
    for month in MONTHS:
        one = queries.summary_report(spark, path, month)
        singles = one if singles is None else singles.unionByName(one)
    assert _rows(backfill) == _rows(singles)


def test_kpi_slices_from_single_month_statements(spark, path):
    slices = {(r.month_key, r.area_code): r for r in queries.kpi_slices(spark, path).collect()}
    for month in MONTHS:
        summary = queries.summary_report(spark, path, month).collect()
        drivers = {r.area_key: r for r in queries.allocation_drivers(spark, path, month).collect()}
        codes = {r.area_id: r.area_code for r in queries.dim_area(spark, path).collect()}
        post = {}
        for r in summary:
            post[(r.area_key, r.report_id)] = r.amt_dist_ytm_from_gl_final
        regions = [a for a in drivers if a != 0]
        totals = {"revenue": [], "profit": [], "cost": []}
        for area in regions:
            got = slices[(month, codes[area])]
            l7, l17, l1 = post.get((area, 7)), post.get((area, 17)), post.get((area, 1))
            revenue = None if l7 is None or l17 is None else l7 + l17
            cost = None if l1 is None or revenue is None else l1 - revenue
            for name, value in (("revenue", revenue), ("profit", l1), ("cost", cost)):
                assert (got[name] is None and value is None) or math.isclose(got[name], value, rel_tol=1e-9)
                if value is not None:
                    totals[name].append(value)
            assert math.isclose(got.npl_ratio, post[(area, 27)], rel_tol=1e-12)
        everything = slices[(month, "ALL")]
        for name, values in totals.items():
            assert math.isclose(everything[name], sum(values), rel_tol=1e-9) if values else everything[name] is None
        cw = sum(drivers[a].cum_wo for a in regions)
        npl = sum(drivers[a].npl_grp345 for a in regions)
        close_bal = sum(drivers[a].debt_aft_wo_month for a in regions)
        assert math.isclose(everything.npl_ratio, (cw + npl) / (cw + close_bal) * 100, rel_tol=1e-9)


def test_kpi_trend_is_month_over_month_change(spark, path):
    slices = {(r.month_key, r.area_code): r for r in queries.kpi_slices(spark, path).collect()}
    for r in queries.kpi_trend(spark, path).collect():
        prev = slices.get((r.month_key - 1, r.area_code)) if r.month_key % 100 != 1 else None
        for name in ("revenue", "profit", "cost", "npl_ratio"):
            change = r[f"{name}_change"]
            if prev is None or prev[name] is None or r[name] is None:
                assert change is None
            else:
                assert math.isclose(change, r[name] - prev[name], rel_tol=1e-9, abs_tol=1e-6)


def test_rank_trend_matches_monthly_rankings(spark, path):
    trend = {(r.month_key, r.email): r for r in queries.manager_rank_trend(spark, path).collect()}
    ranks = {}
    for month in MONTHS:
        for r in queries.ranking_report(spark, path, month).collect():
            ranks[(month, r.email)] = r.rank_final
    assert set(trend) == set(ranks)
    for (month, email), r in trend.items():
        prev = ranks.get((month - 1, email)) if month % 100 != 1 else None
        assert r.rank_final == ranks[(month, email)] and r.prev_rank_final == prev
        assert r.rank_change == (None if prev is None else prev - r.rank_final)


def test_prepare_facts_rebuilds_without_duplicates(spark, path):
    out = run_folder(spark, "test-facts")
    raw = {"fact_txn": spark.read.parquet(f"{path}/gl_postings.parquet").count(),
           "fact_kpi": sum(spark.read.parquet(f"{path}/loan_sheet{i}.parquet").count() for i in range(3)),
           "kpi_asm": spark.read.parquet(f"{path}/scorecard_feed.parquet").count()}
    contents = []
    for _ in range(2):
        assert {r.table_name: r.row_count for r in jobs.prepare_facts(spark, path, out).collect()} == raw
        contents.append({name: _rows(spark.read.parquet(f"{out}/{name}")) for name in raw})
    assert contents[0] == contents[1]
