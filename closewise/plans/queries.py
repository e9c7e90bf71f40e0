"""Every job of the close as a function of (spark, source folder).

Each function reads the raw feeds from ``source_dir`` (one ``<name>.parquet``
per feed), runs its operators and returns a DataFrame.  Report functions
take the report month ``month`` (a shifted ``yyyymm`` key).  Publishing jobs
write below ``out_dir``, or below a new folder in the session's shared
folder when none is given, and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewise import config, schemas
from closewise.config import DEFAULT_MONTH
from closewise.functions.months import first_day_after, month_before, months_between, year_to_date
from closewise.operators import (analysis, conform, corrections, dashboard, dimensions, ledger, portfolio, quality,
                                 reversals, statement, structure)
from closewise.plans import jobs
from closewise.plans.close import Close
from closewise.session import materialize, run_folder
from closewise.sources import sinks
from closewise.sources.feeds import load_feeds, read_feed, union_sheets

# The first report month with loan snapshots.
FIRST_MONTH = 202501

ALLOCATED_LINES = (6, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22)


def _close(spark: SparkSession, source_dir: str, through: int | None = None) -> Close:
    return Close.from_folder(spark, source_dir, through_month=through)


# ---------------------------------------------------------------- feeds and dimensions


def union_sheets_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three loan sheets stacked by position, every row kept."""
    return union_sheets(*load_feeds(spark, source_dir).loan_sheets)


def dim_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_area(load_feeds(spark, source_dir).areas)


def dim_city(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _close(spark, source_dir)
    return dimensions.dim_city(c.feeds.provinces, c.codes)


def dim_report_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_report_line(load_feeds(spark, source_dir).report_lines)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_date(load_feeds(spark, source_dir).gl_postings)


def dim_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _close(spark, source_dir)
    return dimensions.dim_staff(c.feeds.staff_roster, c.codes, materialize, c.rules.rank_buckets)


# ---------------------------------------------------------------- conforming


def month_key(spark: SparkSession, source_dir: str) -> DataFrame:
    gl = load_feeds(spark, source_dir).gl_postings
    return conform.with_month_key(gl).select("entry_id", "transaction_date", "month_key")


def decode_area(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _close(spark, source_dir)
    return conform.decode_area(c.feeds.gl_postings, c.codes).select(
        "entry_id", "analysis_code", "area_code", F.col("area_key").cast("int").alias("area_key"))


def classify_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _close(spark, source_dir)
    return conform.classify_accounts(c.feeds.gl_postings, c.codes).select("entry_id", "account_code", "funding_id")


def conform_ledger(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the ledger fact, partitioned by month, and read it back."""
    return jobs.store_fact(_close(spark, source_dir), "fact_txn", out_dir or run_folder(spark, "facts"))


def map_city_to_area(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _close(spark, source_dir)
    return conform.map_city_to_area(union_sheets(*c.feeds.loan_sheets), c.codes)


def conform_loans(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the loan fact, partitioned by month, and read it back."""
    return jobs.store_fact(_close(spark, source_dir), "fact_kpi", out_dir or run_folder(spark, "facts"))


def conform_scorecard(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the scorecard fact and read it back."""
    return jobs.store_fact(_close(spark, source_dir), "kpi_asm", out_dir or run_folder(spark, "facts"))


# ---------------------------------------------------------------- ledger and loan measures


def ledger_to_date(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, source_dir, month).ledger_to_date([month])


def monthly_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return _close(spark, source_dir).movements


def bucket_balances(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return portfolio.bucket_balances(_close(spark, source_dir, month).cells, month)


def monthly_write_offs(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return portfolio.monthly_write_offs(_close(spark, source_dir, month).cells, month)


def prior_write_offs(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return portfolio.prior_write_offs(_close(spark, source_dir, month).cells, month)


def portfolio_by_month(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return portfolio.portfolio_by_month(_close(spark, source_dir, month).cells, month)


def average_balances(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return portfolio.single_measure(_close(spark, source_dir, month).loan_drivers([month]), "average_balances")


def pre_write_off_exposure(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return portfolio.single_measure(_close(spark, source_dir, month).loan_drivers([month]), "pre_write_off_exposure")


def card_count(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return portfolio.single_measure(_close(spark, source_dir, month).loan_drivers([month]), "card_count")


def headcount(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, source_dir).headcount([month])


def npl_balance(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return portfolio.single_measure(_close(spark, source_dir, month).loan_drivers([month]), "npl_balance")


def cumulative_write_offs(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return portfolio.single_measure(_close(spark, source_dir, month).loan_drivers([month]), "cumulative_write_offs")


def closing_balance(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return portfolio.single_measure(_close(spark, source_dir, month).loan_drivers([month]), "closing_balance")


def allocation_drivers(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, source_dir, month).drivers([month])


def driver_shares(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return portfolio.driver_shares(_close(spark, source_dir, month).drivers([month]))


# ---------------------------------------------------------------- statement


def _part(name: str):
    def query(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
        return _close(spark, source_dir, month).statement_parts([month])[name]
    query.__name__ = name
    return query


def allocate_pool(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Head-office amounts of the pooled lines allocated to regions by driver share."""
    return _part("allocate_pool")(spark, source_dir, month)


def allocation_waterfall(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Per region and pooled line: own amount, driver share, head-office amount and the allocated part."""
    c = _close(spark, source_dir, month)
    parts = c.statement_parts([month])
    return statement.allocation_waterfall(c.ledger_to_date([month]), parts["_shares"], c.rules)


def spread_funding_cost(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """The two funding-cost lines fanned out to every area by average-balance share."""
    return _part("spread_funding_cost")(spark, source_dir, month)


def section_subtotals(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Card income, funding cost, other operations and operating expense per area."""
    return _part("section_subtotals")(spark, source_dir, month)


def operating_income(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Line 4 per area."""
    return _part("operating_income")(spark, source_dir, month)


def profit_before_tax(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Line 1 per area."""
    return _part("profit_before_tax")(spark, source_dir, month)


def memo_lines(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Headcount (line 2) and the ratio heading (line 3)."""
    return _part("memo_lines")(spark, source_dir, month)


def _ratio(line: int):
    def query(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
        ratios = _close(spark, source_dir, month).statement_parts([month])["financial_ratios"]
        return ratios.where(F.col("report_id") == line)
    return query


def cost_income_ratio(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Line 23: -operating expense / operating income x 100."""
    return _ratio(config.COST_INCOME_LINE)(spark, source_dir, month)


def profit_margin(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Line 24: profit / (card income + business revenue) x 100."""
    return _ratio(config.MARGIN_LINE)(spark, source_dir, month)


def return_on_funding(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Line 25: -profit / net funding cost x 100."""
    return _ratio(config.RETURN_ON_FUNDING_LINE)(spark, source_dir, month)


def profit_per_head(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Line 26: profit / headcount x 100."""
    return _ratio(config.PROFIT_PER_HEAD_LINE)(spark, source_dir, month)


def npl_ratio(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Line 27 per area and company."""
    return _part("npl_ratio")(spark, source_dir, month)


def summary_report(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH,
                   out_dir: str | None = None) -> DataFrame:
    """Publish the regional profit-and-loss statement of ``month``, other months kept, and read it back."""
    out_dir = out_dir or run_folder(spark, "summary")
    sinks.publish({jobs.SUMMARY_TABLE: _close(spark, source_dir, month).summary([month])}, out_dir, [month])
    return jobs.read_report(spark, out_dir, jobs.SUMMARY_TABLE).where(F.col("month_key") == month)


def report_matrix(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    c = _close(spark, source_dir, month)
    return dashboard.report_matrix(c.summary([month]), c.feeds.report_lines, tuple(range(0, 8))).orderBy("sortorder")


def reconcile_report(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    c = _close(spark, source_dir, month)
    return dashboard.reconcile_report(c.movements, c.summary([month]), month, ALLOCATED_LINES)


def backfill_summary(spark: SparkSession, source_dir: str, months: list | None = None) -> DataFrame:
    """The statement of every listed month from one plan (no writing)."""
    months = months or year_to_date(DEFAULT_MONTH)
    return _close(spark, source_dir, max(months)).summary(months)


def complete_statement(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """The statement in which nothing disappears because related rows are missing: every area has every line."""
    rules = config.CloseRules(keep_sparse=True)
    return Close.from_folder(spark, source_dir, rules, through_month=month).summary([month])


def publish_stages(spark: SparkSession, source_dir: str, months: tuple = (202504, 202505),
                   out_dir: str | None = None) -> DataFrame:
    """Close the months one after the other, keep the tables behind each, and read those back."""
    out_dir = out_dir or run_folder(spark, "stages")
    for month in months:
        jobs.publish_stages(_close(spark, source_dir, month), [month], out_dir)
    return jobs.read_stages(spark, out_dir)


def funding_cost_excess(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """By how much repeated funding-cost rows overstate the regions, for each month of the year so far."""
    months = year_to_date(month)
    c = _close(spark, source_dir, month)
    return analysis.funding_cost_excess(c.ledger_to_date(months), c.statement_parts(months)["spread_funding_cost"])


def profit_bridge(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Why each region's leaf amounts changed since the month before."""
    months = [month_before(month), month]
    c = _close(spark, source_dir, month)
    return analysis.profit_bridge(c.ledger_to_date(months), c.statement_parts(months)["_shares"], month, months[0])


def statement_drilldown(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """The ledger accounts behind each leaf amount of the statement."""
    c = _close(spark, source_dir, month)
    parts = c.statement_parts([month])
    return analysis.statement_drilldown(c.ledger, parts["_leaves"], parts["_shares"], month)


def close_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which report months are closed, and which have become stale since."""
    c = _close(spark, source_dir)
    runs = read_feed(spark, f"{source_dir}/close_runs.parquet", schemas.CLOSE_RUNS)
    return analysis.close_calendar(runs, c.ledger, c.rules.shift_years)


def ledger_as_known(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write what each cumulative ledger amount was known to be after every day of arrivals, and read it back.

    ``operators.ledger.known_at`` answers any day from that table.
    """
    target = f"{out_dir or run_folder(spark, 'as-known')}/ledger_as_known"
    sinks.replace_table(ledger.ledger_as_known(_close(spark, source_dir).ledger, materialize), target)
    return spark.read.parquet(target)


def headcount_by_month(spark: SparkSession, source_dir: str, months: list | None = None) -> DataFrame:
    """Managers per region at each month end, counted from the day they joined."""
    c = _close(spark, source_dir)
    return portfolio.headcount_shares(portfolio.headcount_by_month(
        c.feeds.staff_roster, c.codes.area_ids, months or year_to_date(DEFAULT_MONTH), c.rules.shift_years))


def restructured_statement(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH,
                           lines: DataFrame | None = None) -> DataFrame:
    """The leaf rows of the statement rolled up along ``lines`` (line, parent_line), by default those of the report."""
    c = _close(spark, source_dir, month)
    if lines is None:
        lines = dimensions.dim_report_line(c.feeds.report_lines).select(F.col("funding_id").alias("line"), "parent_line")
    return structure.restructured_statement(c.statement_parts([month])["_leaves"], lines)


def ratio_formulas(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH,
                   formulas: dict[int, str] = config.RATIO_FORMULAS) -> DataFrame:
    """Ratios of the statement from ``formulas`` by line number."""
    c = _close(spark, source_dir, month)
    table = spark.createDataFrame(list(formulas.items()), "line int, formula string")
    return structure.ratio_formulas(c.summary([month]), c.statement_parts([month])["_drivers"], c.feeds.report_lines, table)


# ---------------------------------------------------------------- ranking


def manager_peer_bands(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Managers' averages against the quartiles of their region, for each month of the year so far."""
    managers = materialize(_close(spark, source_dir, month).managers(year_to_date(month)))
    return analysis.manager_peer_bands(managers, materialize)


def manager_ytd_averages(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, source_dir, month).managers([month]).drop("area_key", "area_name")


def attach_area_metrics(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, source_dir, month).attached([month]).select(
        "month_key", "email", "area_cde", "area_name", "npl_truoc_wo_luy_ke", "cir", "margin", "hs_von",
        "hsbq_nhan_su")


def rank_scale_metrics(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, source_dir, month).scored([month]).select(
        "email", "rank_ltn", "rank_psdn", "rank_approval_rate", "rank_npl_truoc_wo_luy_ke")


def rank_financial_metrics(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, source_dir, month).attached([month]).select(
        "email", "rank_cir", "rank_margin", "rank_hs_von", "rank_hsbq_nhan_su")


def composite_scores(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, source_dir, month).scored([month]).select("email", "scale_score", "fin_score")


def rank_composites(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, source_dir, month).ranking([month]).select("email", "scale_score", "rank_ptkd", "fin_score",
                                                                    "rank_fin")


def final_rank(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return _close(spark, source_dir, month).ranking([month]).select("email", "final_score", "rank_final")


def ranking_report(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH,
                   out_dir: str | None = None) -> DataFrame:
    """Publish the company-wide manager ranking of ``month``, other months kept, and read it back."""
    out_dir = out_dir or run_folder(spark, "ranking")
    sinks.publish({jobs.RANKING_TABLE: _close(spark, source_dir, month).ranking([month])}, out_dir, [month])
    return jobs.read_report(spark, out_dir, jobs.RANKING_TABLE).where(F.col("month_key") == month)


def leaderboard(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH, top: int | None = 10) -> DataFrame:
    """Managers ranked ``top`` or better, ties at the cut included; all of them when ``top`` is None."""
    ranked = _close(spark, source_dir, month).ranking([month])
    if top is not None:
        ranked = ranked.where(F.col("rank_final") <= top)
    return (ranked.select("month_key", "email", "area_cde", "area_name", "final_score", "rank_final", "rank_ptkd",
                          "rank_fin")
            .orderBy("rank_final", "email"))


def manager_rank_trend(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Final rank per manager for every month of the year so far, with the move."""
    months = year_to_date(month)
    return dashboard.manager_rank_trend(_close(spark, source_dir, month).ranking(months))


# ---------------------------------------------------------------- dashboard


def kpi_slices(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    months = year_to_date(month)
    c = _close(spark, source_dir, month)
    drivers = c.statement_parts(months)["_drivers"]
    return dashboard.kpi_slices(c.summary(months), drivers, c.codes, months)


def kpi_trend(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    return dashboard.kpi_trend(kpi_slices(spark, source_dir, month))


def bucket_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.bucket_mix(_close(spark, source_dir).loans)


def approx_distinct_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.approx_distinct_loans(_close(spark, source_dir).loans)


def approx_balance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.approx_balance_quantiles(_close(spark, source_dir).loans)


def debt_group_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll rates between debt groups from month to month."""
    return analysis.debt_group_migration(_close(spark, source_dir).loans)


def debt_group_forecast(spark: SparkSession, source_dir: str, horizon: int = 12) -> DataFrame:
    """The loan book by debt group in the coming months, if loans keep moving as they last did."""
    return analysis.debt_group_forecast(_close(spark, source_dir).loans, horizon)


def distinct_loans_by_period(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one sketch of the loans per month and region, and answer every span of months from the sketches."""
    target = f"{out_dir or run_folder(spark, 'loan-sketches')}/loan_sketches"
    sinks.replace_table(dashboard.loan_sketches(_close(spark, source_dir).loans), target)
    return dashboard.distinct_loans_by_period(spark.read.parquet(target))


def repair_province_names(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the proposed provinces of misspelt names as a correction table and read it back; the facts stay as they are."""
    feeds = load_feeds(spark, source_dir)
    target = f"{out_dir or run_folder(spark, 'provinces')}/province_corrections"
    sinks.replace_table(corrections.repair_province_names(union_sheets(*feeds.loan_sheets), feeds.provinces), target)
    return spark.read.parquet(target)


def vintage_write_offs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative write-offs of each cohort of new loans."""
    return analysis.vintage_write_offs(_close(spark, source_dir).loans, materialize)


# ---------------------------------------------------------------- data quality


def late_postings(spark: SparkSession, source_dir: str, grace_days: int = 5) -> DataFrame:
    return ledger.late_postings(_close(spark, source_dir).ledger, grace_days)


def restatement_diff(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH,
                     close_time: dt.datetime | None = None) -> DataFrame:
    close_time = close_time or first_day_after(month, config.DEFAULT_SHIFT_YEARS, days=5)
    return ledger.restatement_diff(_close(spark, source_dir, month).ledger, month, close_time)


def ledger_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ledger_duplicates(load_feeds(spark, source_dir).gl_postings)


def loan_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.loan_duplicates(union_sheets(*load_feeds(spark, source_dir).loan_sheets))


def match_reversals(spark: SparkSession, postings: DataFrame, days: int = 31, out_dir: str | None = None) -> DataFrame:
    """Write the pairs of postings that cancel each other and the list of those still open; returns the pairs."""
    out_dir = out_dir or run_folder(spark, "reversals")
    sinks.replace_table(reversals.match_reversals(postings, days), f"{out_dir}/reversal_pairs")
    pairs = spark.read.parquet(f"{out_dir}/reversal_pairs")
    sinks.replace_table(reversals.open_postings(postings, pairs), f"{out_dir}/open_postings")
    return pairs


def unmapped_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.unmapped_accounts(_close(spark, source_dir).ledger)


def unranked_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _close(spark, source_dir)
    return quality.unranked_managers(c.scorecard, c.feeds.staff_roster)


def roster_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = load_feeds(spark, source_dir)
    return quality.roster_gaps(feeds.staff_roster, feeds.scorecard_feed)


def driver_coverage(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    c = _close(spark, source_dir, month)
    return quality.driver_coverage(c.cells, c.codes.regions, months_between(FIRST_MONTH, month))


def validate_feeds(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the import checks, publish them as this run's table and log a WARN
    when any check other than the row counts fails.
    """
    return jobs.run_validation(_close(spark, source_dir), out_dir or run_folder(spark, "validation"))


def quarantine_ledger(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish unreportable postings to a quarantine table and the rest to the
    ledger fact; return the quarantine as read back.
    """
    return jobs.run_quarantine(_close(spark, source_dir), out_dir or run_folder(spark, "quarantine"))

