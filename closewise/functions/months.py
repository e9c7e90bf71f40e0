"""Month keys and report-month expansion.

A month key is a ``yyyymm`` integer.  Report amounts are cumulative, so one
monthly aggregate row of month ``m`` contributes to every report month
``M >= m``.  ``expand_to_report_months`` attaches those report months with a
generator over a literal array: no join, and one plan serves a single month
or a whole backfill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month_key_of(date_col: Column, shift_years: int = 0) -> Column:
    """``year * 100 + month`` of a date, moved forward ``shift_years`` years."""
    return (F.year(date_col) * 100 + F.month(date_col) + 100 * shift_years).cast("int")


def shift_month(month_col: Column, shift_years: int) -> Column:
    """Move a ``yyyymm`` key forward by whole years; NULL stays NULL."""
    return (month_col + 100 * shift_years).cast("int")


def next_month(month_col: Column) -> Column:
    """The calendar month after a ``yyyymm`` key."""
    return F.when(month_col % 100 == 12, month_col + 89).otherwise(month_col + 1).cast("int")


def month_before(month: int) -> int:
    return month - 89 if month % 100 == 1 else month - 1


def month_number(month: int) -> int:
    return month % 100


def months_between(first: int, last: int) -> list:
    """Every month key from ``first`` to ``last`` inclusive."""
    months, month = [], first
    while month <= last:
        months.append(month)
        year, number = divmod(month, 100)
        month = (year + 1) * 100 + 1 if number == 12 else month + 1
    return months


def year_to_date(month: int) -> list:
    """January of ``month``'s year up to ``month``."""
    return months_between((month // 100) * 100 + 1, month)


def first_day_after(month: int, shift_years: int = 0, days: int = 0) -> dt.datetime:
    """Midnight ``days`` days after the first day of the month following ``month``.

    ``shift_years`` converts a shifted report month back to source time.
    """
    year, number = divmod(month - 100 * shift_years, 100)
    year, number = (year + 1, 1) if number == 12 else (year, number + 1)
    return dt.datetime(year, number, 1) + dt.timedelta(days=days)


def report_months_array(months: list) -> Column:
    return F.array(*[F.lit(int(m)) for m in sorted(set(months))])


def expand_to_report_months(df: DataFrame, months: list, month_col: str = "month_key",
                            out: str = "report_month", year_to_date: bool = False) -> DataFrame:
    """Attach each report month ``M >= month_col`` from ``months`` as column ``out``.

    Rows later than every report month, or with a NULL month, drop out.  With
    ``year_to_date`` a row only feeds report months of its own year.
    """
    row_month = F.col(month_col)
    if year_to_date:
        wanted = F.filter(report_months_array(months),
                          lambda m: (m >= row_month) & (F.floor(m / 100) == F.floor(row_month / 100)))
    else:
        wanted = F.filter(report_months_array(months), lambda m: m >= row_month)
    return df.withColumn(out, F.explode(wanted))


def with_report_months(df: DataFrame, months: list, out: str = "month_key") -> DataFrame:
    """Repeat every row once per report month (for month-independent values)."""
    return df.withColumn(out, F.explode(report_months_array(months)))


def months_frame(spark: SparkSession, months: list, name: str = "month_key") -> DataFrame:
    """One row per report month; the anchor that makes company rows always exist."""
    return spark.range(0, 1, 1, 1).select(F.explode(report_months_array(months).cast("array<int>")).alias(name))
