"""The ledger reduced once to monthly movements, and the views built on it.

``ledger_movements`` is the only pass over the ledger fact for the statement:
amounts summed per (booking month, report line, area).  Partial aggregation
keeps the shuffle at month x line x area per task however skewed the accounts
or areas are.  Cumulative amounts for any set of report months come from
those movements by report-month expansion.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closewise.functions.months import expand_to_report_months

MONEY_SUM = "decimal(38,2)"


def ledger_movements(ledger: DataFrame, by: tuple = ()) -> DataFrame:
    """Movement per (month_key, funding_id, area_key) over classified postings.

    Unclassified lines (-1) and undated postings are left out; a NULL area is
    its own group.  ``amount`` ignores NULL amounts; ``rows`` counts postings.
    ``by`` names further columns to keep apart.
    """
    kept = ledger.where((F.col("funding_id") > 0) & F.col("month_key").isNotNull())
    return kept.groupBy(*by, "month_key", "funding_id", "area_key").agg(
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
        F.count(F.lit(1)).alias("rows"),
    )


def movements_by_time(ledger_with_times: DataFrame, times: list) -> DataFrame:
    """Movements with ``known_at``, the first of ``times`` at which their postings had arrived; later ones are left out."""
    known = F.filter(F.array(*[F.lit(t).cast("timestamp_ntz") for t in sorted(set(times))]), lambda t: t >= F.col("posted_at"))
    arrived = ledger_with_times.withColumn("known_at", F.array_min(known)).where(F.col("known_at").isNotNull())
    return ledger_movements(arrived, ("known_at",))


def movements_at(by_time: DataFrame, time: dt.datetime) -> DataFrame:
    """The ``ledger_movements`` of the postings that had arrived at ``time``, one of those of ``movements_by_time``."""
    return by_time.where(F.col("known_at") <= F.lit(time)).groupBy("month_key", "funding_id", "area_key").agg(
        F.sum("amount").cast(MONEY_SUM).alias("amount"), F.sum("rows").alias("rows"))


def ledger_to_date(movements: DataFrame, months: list, year_to_date: bool = False) -> DataFrame:
    """Cumulative amount per report month, line and area (no lower month bound
    unless ``year_to_date``)."""
    expanded = expand_to_report_months(movements, months, year_to_date=year_to_date)
    return expanded.groupBy(F.col("report_month").alias("month_key"), "funding_id", "area_key").agg(
        F.sum("amount").cast("double").alias("value"))


def late_postings(ledger_with_times: DataFrame, grace_days: int = 5) -> DataFrame:
    """Postings that reached the ledger on or after the grace day of the month
    following their booking month, per month, line and area.

    ``ledger_with_times`` is the conformed ledger carrying ``transaction_date``
    and ``posted_at``.  Unclassified lines and NULL areas are kept as values.
    """
    close = F.date_add(F.add_months(F.trunc("transaction_date", "month"), 1), grace_days).cast("timestamp_ntz")
    late = ledger_with_times.where(F.col("transaction_date").isNotNull() & (F.col("posted_at") >= close))
    return late.groupBy("month_key", "funding_id", "area_key").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.sum("amount").cast(MONEY_SUM).alias("late_amount"),
        F.max(F.datediff(F.to_date("posted_at"), F.col("transaction_date"))).cast("int").alias("max_delay_days"),
    )


def restatement_diff(ledger_with_times: DataFrame, month: int, close_time: dt.datetime) -> DataFrame:
    """Change of each cumulative ledger amount of month M caused by postings
    that arrived at or after ``close_time``.

    One conditional aggregate computes the amount as known at close and now;
    rows are kept where the two differ, a missing side counting as 0.
    """
    kept = ledger_with_times.where(
        (F.col("funding_id") > 0) & F.col("month_key").isNotNull() & (F.col("month_key") <= month))
    before = F.col("posted_at") < F.lit(close_time).cast("timestamp_ntz")
    totals = kept.groupBy("funding_id", "area_key").agg(
        F.sum(F.when(before, F.col("amount"))).alias("at_close"),
        F.sum("amount").alias("now"),
    )
    at_close = F.coalesce(F.col("at_close").cast("double"), F.lit(0.0))
    now = F.coalesce(F.col("now").cast("double"), F.lit(0.0))
    return (totals
            .select("funding_id", "area_key", at_close.alias("value_at_close"), now.alias("value_now"),
                    (now - at_close).alias("difference"))
            .where(F.coalesce(F.col("now"), F.lit(0)) != F.coalesce(F.col("at_close"), F.lit(0))))


def unmapped_accounts(ledger: DataFrame) -> DataFrame:
    """Accounts no rule maps (line -1): postings, amount and first/last month."""
    return (ledger.where(F.col("funding_id") == -1)
            .groupBy("account_code").agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("amount").cast(MONEY_SUM).alias("amount"),
                F.min("month_key").alias("first_month"),
                F.max("month_key").alias("last_month"),
            ))


def ledger_as_known(ledger_with_times: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Cumulative amount per report month, line and area after each day on which a posting for it arrived.

    The ledger is read once, into one row per day of arrival and booking month;
    running totals are taken over those.  The state at the end of any day is the
    latest row up to it (``known_at``).
    """
    kept = ledger_with_times.where((F.col("funding_id") > 0) & F.col("month_key").isNotNull())
    daily = keep(kept.groupBy(F.to_date("posted_at").alias("known_on"), "month_key", "funding_id", "area_key").agg(
        F.sum("amount").cast(MONEY_SUM).alias("amount")))
    months = [r[0] for r in daily.select("month_key").distinct().collect()]
    if not months:
        return daily
    figure = ["report_month", "funding_id", "area_key"]
    arrived = expand_to_report_months(daily, months).groupBy("known_on", *figure).agg(F.sum("amount").alias("amount"))
    so_far = Window.partitionBy(*figure).orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return arrived.select("known_on", F.col("report_month").alias("month_key"), "funding_id", "area_key",
                          F.sum("amount").over(so_far).cast(MONEY_SUM).alias("amount"))


def known_at(known: DataFrame, day: dt.date) -> DataFrame:
    """The figures of ``ledger_as_known`` as they stood at the end of ``day``."""
    figure = ["month_key", "funding_id", "area_key"]
    return known.where(F.col("known_on") <= F.lit(day)).groupBy(*figure).agg(
        F.max_by("amount", "known_on").alias("amount"))
