"""Views that explain the statement and follow loans and managers over time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closewise import config
from closewise.config import CloseRules
from closewise.functions.months import expand_to_report_months, next_month
from closewise.functions.ranks import ordered_offsets
from closewise.operators.ranking import AVERAGES
from closewise.operators.statement import POST, PRE, exact_sum, share_for_line

MONEY_SUM = "decimal(38,2)"


def funding_cost_excess(gl_to_date: DataFrame, spread: DataFrame, rules: CloseRules = CloseRules()) -> DataFrame:
    """By how much the repeated funding-cost rows of a statement overstate its regions' total.

    A funding line booked in several areas is charged to every region once for
    each of them.  Per month and line: the posted amount, the regional rows
    beyond the first of each region, and the excess before and after allocation.
    """
    posted = gl_to_date.where(F.col("funding_id").isin(list(rules.funding_lines))).groupBy(
        "month_key", F.col("funding_id").alias("report_id")).agg(
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("posted_amount"))
    regional = spread.where(F.col("area_key") != config.COMPANY_AREA).groupBy("month_key", "report_id").agg(
        (F.count(F.lit(1)) - F.count_distinct("area_key")).alias("repeated_rows"),
        F.sum(PRE).alias("before"), F.sum(POST).alias("after"))
    joined = posted.join(regional, ["month_key", "report_id"], "left")

    def excess(amount: str) -> Column:
        return F.round(F.coalesce(amount, F.lit(0.0)) - F.col("posted_amount"), 2)

    return joined.select("month_key", "report_id", "posted_amount",
                         F.coalesce("repeated_rows", F.lit(0)).alias("repeated_rows"),
                         excess("before").alias("excess_before"), excess("after").alias("excess_after"))


def _operands(gl_to_date: DataFrame, shares: DataFrame, rules: CloseRules) -> DataFrame:
    """(month, region, line, own, pool, share) whose ``own + share x pool`` is the amount after allocation."""
    regions = shares.where(F.col("area_key") != config.COMPANY_AREA)
    pooled = gl_to_date.where(F.col("funding_id").isin(list(rules.pool_line_drivers))).withColumnRenamed(
        "funding_id", "report_id")
    pool = pooled.where(F.col("area_key") == config.COMPANY_AREA).select(
        "month_key", "report_id", F.col("value").alias("pool"))
    allocated = pooled.join(regions, ["month_key", "area_key"]).join(pool, ["month_key", "report_id"]).select(
        "month_key", "area_key", "report_id", F.col("value").alias("own"), "pool", share_for_line(rules).alias("share"))
    funding = gl_to_date.where(F.col("funding_id").isin(list(rules.funding_lines))).groupBy(
        "month_key", F.col("funding_id").alias("report_id")).agg(F.sum("value").alias("pool"))
    share = F.col(rules.funding_driver)
    spread = funding.join(regions, "month_key").select(
        "month_key", "area_key", "report_id", F.lit(0.0).alias("own"), "pool",
        F.when(share == 0, F.lit(1.0)).otherwise(share).alias("share"))
    return allocated.unionByName(spread)


def profit_bridge(gl_to_date: DataFrame, shares: DataFrame, month: int, previous: int,
                  rules: CloseRules = CloseRules()) -> DataFrame:
    """What moved each region's leaf amounts since the previous month.

    The change splits into the region's own bookings, the head-office amount at
    the old share, and the change of the share; the three add up to it.
    """
    operands = _operands(gl_to_date, shares, rules)
    key = ["area_key", "report_id"]
    before = operands.where(F.col("month_key") == previous).select(
        *key, *[F.col(c).alias(f"{c}_before") for c in ("own", "pool", "share")])
    now = operands.where(F.col("month_key") == month).drop("month_key")
    return now.join(before, key).select(
        *[F.col(c).cast("int") for c in key],
        F.round(F.col("own") - F.col("own_before"), 2).alias("own_effect"),
        F.round(F.col("share_before") * (F.col("pool") - F.col("pool_before")), 2).alias("pool_effect"),
        F.round((F.col("share") - F.col("share_before")) * F.col("pool"), 2).alias("share_effect"))


def statement_drilldown(ledger: DataFrame, leaves: DataFrame, shares: DataFrame, month: int,
                        rules: CloseRules = CloseRules()) -> DataFrame:
    """The ledger accounts behind every leaf amount of the statement of ``month``.

    Over its accounts, each column adds up to the statement's amount.
    ``leaves`` are the pooled and funding-cost rows of that statement.
    """
    key = ["area_key", "report_id"]
    cells = leaves.select(*key).distinct()
    accounts = ledger.where(F.col("month_key") <= month).groupBy(
        "area_key", F.col("funding_id").alias("report_id"), "account_code").agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount"))
    pooled = accounts.where(F.col("report_id").isin(list(rules.pool_line_drivers)))
    own = pooled.join(cells, key).select(*key, "account_code", F.col("amount").alias("own"), F.lit(0.0).alias("pool"))
    office = pooled.where(F.col("area_key") == config.COMPANY_AREA).drop("area_key")
    shared = cells.where(F.col("area_key") != config.COMPANY_AREA).join(office, "report_id").select(
        *key, "account_code", F.lit(0.0).alias("own"), F.col("amount").alias("pool"))
    both = own.unionByName(shared).groupBy(*key, "account_code").agg(F.sum("own").alias("own"), F.sum("pool").alias("pool"))
    allocated = both.join(shares, "area_key").select(
        *key, "account_code", F.col("own").alias("amount_before"),
        (F.col("own") + share_for_line(rules) * F.col("pool")).alias("amount_after"))
    funding = accounts.where(F.col("report_id").isin(list(rules.funding_lines))).groupBy(
        "report_id", "account_code").agg(F.sum("amount").alias("amount"))
    share = F.col(rules.funding_driver)
    spread = cells.join(funding, "report_id").join(shares, "area_key").select(
        *key, "account_code", F.col("amount").alias("amount_before"),
        F.when(share == 0, F.col("amount")).otherwise(F.col("amount") * share).alias("amount_after"))
    return allocated.unionByName(spread).withColumns({c: F.col(c).cast("int") for c in key})


def _monthly_loans(loans: DataFrame) -> DataFrame:
    """Each loan once a month, with its worst group and largest principal."""
    return loans.groupBy("application_id", "month_key").agg(
        F.max("max_bucket").alias("from_group"), F.max("outstanding_principal").alias("principal"))


def debt_group_migration(loans: DataFrame) -> DataFrame:
    """Roll rates: where each month's loans of a debt group stand in the next calendar month.

    A loan counts once a month, with its worst group and largest principal.
    ``to_group`` is NULL for loans without a row in the next month.  The last
    month, and any before a gap in the snapshots, has no next month to show.
    """
    monthly = _monthly_loans(loans)
    later = Window.partitionBy("application_id").orderBy("month_key")
    following = next_month(F.col("month_key"))
    moved = monthly.withColumn("to_group", F.when(F.lead("month_key").over(later) == following,
                                                  F.lead("from_group").over(later)))
    counted = moved.groupBy("month_key", "from_group", "to_group").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("principal").cast(MONEY_SUM).alias("principal"))
    months = loans.select(F.col("month_key").alias("following")).distinct()
    shown = counted.join(months, following == F.col("following"), "left_semi")
    return shown.withColumn("share", F.col("loans") / F.sum("loans").over(Window.partitionBy("month_key", "from_group")))


DEBT_GROUPS = (1, 2, 3, 4, 5)


def forecast(balances: dict, rates: dict, horizon: int) -> list[dict]:
    """``balances`` by group now and after each month of moving on by ``rates`` {(from, to): share}.

    What reaches the group None has left for good; a group without rates stays.
    """
    groups = sorted({*DEBT_GROUPS, *balances, *(g for move in rates for g in move)} - {None}) + [None]
    place = {group: i for i, group in enumerate(groups)}
    moves = np.eye(len(groups))
    for group in {source for source, _ in rates} - {None}:
        moves[place[group]] = [rates.get((group, target), 0.0) for target in groups]
    now = np.array([float(balances.get(group) or 0) for group in groups])
    months = [now]
    for _ in range(horizon):
        months.append(months[-1] @ moves)
    return [dict(zip(groups, month.tolist(), strict=True)) for month in months]


def debt_group_forecast(loans: DataFrame, horizon: int = 12) -> DataFrame:
    """How the principal of the latest month spreads over debt groups if loans keep moving as they last did.

    The loans are reduced to one balance per group and the latest roll rates,
    a few dozen numbers; the months ahead are powers of that matrix.
    """
    spark = loans.sparkSession
    schema = "months_ahead int, month_key int, debt_group int, principal double"
    latest = loans.agg(F.max("month_key")).first()[0]
    if latest is None:
        return spark.createDataFrame([], schema)
    current = _monthly_loans(loans.where(F.col("month_key") == latest)).groupBy("from_group").agg(
        F.sum("principal").cast("double").alias("principal"))
    moved = debt_group_migration(loans)
    last = moved.groupBy("from_group", "to_group").agg(F.max(F.struct("month_key", "share")).alias("m")).select(
        "from_group", "to_group", "m.*").collect()
    month = max((r.month_key for r in last), default=None)
    rates = {(r.from_group, r.to_group): r.share for r in last if r.month_key == month}
    ahead = forecast({r.from_group: r.principal for r in current.collect()}, rates, horizon)
    keys = [latest]
    for _ in range(horizon):
        keys.append(keys[-1] + (89 if keys[-1] % 100 == 12 else 1))
    return spark.createDataFrame([(n, keys[n], group, amount) for n, groups in enumerate(ahead)
                                  for group, amount in groups.items()], schema)


def vintage_write_offs(loans: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """How much of its starting principal each cohort of loans has written off by every later month.

    A cohort is the loans first seen in one month.  Write-offs count in the
    month of their own snapshot, as in the statement.
    """
    loan = Window.partitionBy("application_id")
    started = loans.select(
        "application_id", "month_key", "outstanding_principal", "write_off_month", "write_off_balance_principal",
        F.min("month_key").over(loan).alias("cohort"), F.row_number().over(loan.orderBy("month_key")).alias("row"))
    first = F.col("month_key") == F.col("cohort")
    monthly = keep(started.groupBy("cohort", "month_key").agg(
        F.count(F.when(F.col("row") == 1, F.lit(1))).alias("loans"),
        F.sum(F.when(first, F.col("outstanding_principal"))).alias("principal"),
        F.sum(F.when(F.col("write_off_month") == F.col("month_key"), F.col("write_off_balance_principal"))).alias("lost")))
    # a few rows a month from here on
    months = [r[0] for r in monthly.select("month_key").distinct().collect()]
    grid = expand_to_report_months(monthly, months)
    total = grid.groupBy("cohort", F.col("report_month").alias("month_key")).agg(
        F.sum("loans").alias("loans"), F.coalesce(F.sum("principal"), F.lit(0)).cast(MONEY_SUM).alias("start_principal"),
        F.coalesce(F.sum("lost"), F.lit(0)).cast(MONEY_SUM).alias("cumulative_write_off"))
    return total.withColumn("loss_rate", F.try_divide(F.col("cumulative_write_off").cast("double"),
                                                      F.col("start_principal").cast("double")))


def close_calendar(runs: DataFrame, ledger: DataFrame, shift_years: int) -> DataFrame:
    """When each report month was last closed, and how many postings for it arrived since.

    ``ledger`` carries ``posted_at``.  A month that no run closed has NULLs.
    """
    months = runs.where((F.col("procedure_name") == "monthly_close") & F.col("month_key").isNotNull())
    closing = F.when(F.col("log_level").isin("INFO", "WARN"), F.struct("log_time", "run_id"))
    closed = months.groupBy((F.col("month_key") + 100 * shift_years).cast("int").alias("month_key")).agg(
        F.max(closing).alias("last"))
    # one row per report month ever closed, so a posting is compared with a few dozen at most
    rows = closed.where(F.col("last").isNotNull()).select("month_key", F.col("last.log_time").alias("at")).collect()
    late = None
    if rows:
        calendar = F.array(*[F.struct(F.lit(r.month_key).alias("month"), F.lit(r.at).cast("timestamp_ntz").alias("at"))
                             for r in rows])
        counted = ledger.where((F.col("funding_id") > 0) & (F.col("posted_at") > min(r.at for r in rows)))
        missed = F.filter(calendar, lambda c: (c["at"] < F.col("posted_at")) & (c["month"] >= F.col("month_key")))
        late = counted.select(F.explode(missed).alias("c")).groupBy(F.col("c.month").alias("month_key")).agg(
            F.count(F.lit(1)).alias("late"))
        closed = closed.join(late, "month_key", "left")
    else:
        closed = closed.withColumn("late", F.lit(None).cast("long"))
    postings = F.when(F.col("last").isNotNull(), F.coalesce("late", F.lit(0)))
    return closed.select("month_key", F.col("last.log_time").alias("closed_at"), F.col("last.run_id").alias("run_id"),
                         postings.alias("late_postings"), (postings > 0).alias("is_stale"))


def compare_statements(current: DataFrame, scenarios: dict[str, DataFrame]) -> DataFrame:
    """Every after-allocation figure of today's statement beside the same figure under each scenario.

    Repeated report rows are added up; a figure that only one side has is NULL on the other.
    """
    figure = ["area_key", "report_id"]

    def figures(summary: DataFrame, name: str) -> DataFrame:
        return summary.groupBy(*figure).agg(exact_sum(F.col(POST)).alias(name))

    out = None
    for name, summary in scenarios.items():
        both = figures(current, "current_amount").join(figures(summary, "scenario_amount"), figure, "full_outer")
        part = both.select(F.lit(name).alias("scenario"), *figure, "current_amount", "scenario_amount")
        out = part if out is None else out.unionByName(part)
    return out


def manager_peer_bands(managers: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each manager's averages against the quartiles of the region's managers in that month.

    Quartiles are values that occur.  They are found from the counts of distinct
    values, in ranges, so that no region is gathered into one task.
    """
    long = managers.select("month_key", "email", "area_cde", F.explode(F.array(
        *[F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in AVERAGES])).alias("m")).select(
            "month_key", "email", "area_cde", "m.*")
    peers = ["month_key", "area_cde", "metric"]
    counted = long.where(F.col("value").isNotNull()).groupBy(*peers, "value").agg(F.count(F.lit(1)).alias("n"))
    placed = ordered_offsets(counted, peers, [F.col("value").asc()], "n", keep)
    totals = counted.groupBy(*peers).agg(F.sum("n").alias("total"))
    reached = F.col("_before") + F.col("n")
    quartiles = placed.join(totals, peers).groupBy(*peers).agg(
        *[F.min(F.when(4 * reached >= k * F.col("total"), F.col("value"))).alias(name)
          for k, name in ((1, "q1"), (2, "median"), (3, "q3"))])
    value = F.col("value")
    band = (F.when(value <= F.col("q1"), 1).when(value <= F.col("median"), 2).when(value <= F.col("q3"), 3)
            .when(value.isNotNull(), 4))
    return long.join(keep(quartiles), peers, "left").select(
        "month_key", "email", "metric", "area_cde", "value", "q1", "median", "q3", band.cast("int").alias("band"))
