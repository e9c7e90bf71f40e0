"""Dimension tables: areas, provinces, report lines, dates and sales managers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise import config
from closewise.functions.lookups import literal_map, look_up, map_value
from closewise.functions.months import month_key_of
from closewise.functions.ranks import row_numbers
from closewise.operators.conform import Codebook


def dim_area(areas: DataFrame) -> DataFrame:
    """Head office and the regions, with a head-office flag."""
    return areas.select(
        "area_id", "area_code", "area_name",
        (F.col("area_id") == config.COMPANY_AREA).alias("is_head_office"),
    )


def dim_city(provinces: DataFrame, codes: Codebook) -> DataFrame:
    """Each province with its region id, code and name (NULL for no such area)."""
    named = look_up(provinces, F.col("area_key"), codes.areas, "area_id", area_code="area_code", area_name="area_name")
    return named.select("city_id", "city_name", "area_key", "area_code", "area_name")


def dim_report_line(report_lines: DataFrame) -> DataFrame:
    """Report lines with ``parent_line``, the line each row rolls up into.

    ``funding_parent_id`` is a group number, not a line id; the group-to-line
    map of the statement resolves it (-1 gives NULL).
    """
    parents = literal_map(sorted(config.GROUP_PARENT_LINE.items()), "int", "int")
    return report_lines.select(
        "funding_id", "funding_code", "funding_name", "funding_parent_id", "funding_level", "sortorder",
        map_value(parents, F.col("funding_parent_id")).alias("parent_line"),
    )


def dim_date(gl: DataFrame) -> DataFrame:
    """Distinct booking dates with calendar parts and an unshifted month key."""
    dates = gl.select(F.col("transaction_date").alias("date_id")).where(F.col("date_id").isNotNull()).distinct()
    return dates.select(
        "date_id",
        F.dayofmonth("date_id").alias("day"),
        F.month("date_id").alias("month"),
        F.year("date_id").alias("year"),
        F.quarter("date_id").alias("quarter"),
        month_key_of(F.col("date_id"), 0).alias("month_key"),
    )


def dim_staff(roster: DataFrame, codes: Codebook, keep: Callable, partitions: int = 0) -> DataFrame:
    """Sales managers numbered 1..n by email (binary order), then roster id.

    Repeated emails (rehires) keep one row each.  Numbering is spread over
    range partitions rather than one global window; ``keep`` stores the
    range assignment once (see ``functions.ranks.ordered_offsets``).
    """
    base = roster.select("sm_id", "sm_name", "sm_email", "area_key")
    numbered = row_numbers(base, [F.col("sm_email").asc_nulls_first(), F.col("sm_id").asc_nulls_first()],
                           "staff_key", keep, partitions)
    return codes.with_area_code(numbered).select("staff_key", "sm_id", "sm_name", "sm_email", "area_key", "area_code")
