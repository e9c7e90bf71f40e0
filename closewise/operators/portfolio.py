"""The loan book reduced once, and the allocation drivers built from it.

``loan_cells`` is the only pass over the loan fact: one conditional aggregate
per (snapshot month, area) that carries every balance, write-off, card and
presence count the close needs.  It is month x area sized whatever the
volume, and partial aggregation absorbs a hot province.  Every driver below
is arithmetic on those cells, carried per report month so one plan can serve
a backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closewise import config
from closewise.functions.months import expand_to_report_months, first_day_after, months_frame, with_report_months
from closewise.session import in_one_task

MONEY_SUM = "decimal(38,2)"


def _count_if(condition) -> F.Column:
    return F.count(F.when(condition, F.lit(1)))


def loan_cells(loans: DataFrame) -> DataFrame:
    """One row per (month_key, area_key) of the conformed loans, NULL area included."""
    p = F.col("outstanding_principal")
    b = F.col("max_bucket")
    same_month_wo = F.col("write_off_month") == F.col("month_key")
    return loans.groupBy("month_key", "area_key").agg(
        F.sum(F.when(b == 1, p)).alias("debt_grp1"),
        _count_if(b == 1).alias("n_grp1"),
        F.sum(F.when(b == 2, p)).alias("debt_grp2"),
        _count_if(b == 2).alias("n_grp2"),
        F.sum(F.when(b.between(2, 5), p)).alias("debt_grp2_5"),
        F.sum(p).alias("debt_all"),
        F.sum(F.when(same_month_wo, F.col("write_off_balance_principal"))).alias("total_wo"),
        _count_if(same_month_wo).alias("n_wo"),
        F.count("psdn").alias("psdn"),
        F.sum(F.when(b.isin(*config.NPL_BUCKETS), p)).alias("npl"),
        _count_if(b.isin(*config.NPL_BUCKETS)).alias("n_npl"),
        F.count(F.lit(1)).alias("rows"),
    )


def _as_double(*names: str) -> list:
    return [F.col(n).cast("double").alias(n) for n in names]


def bucket_balances(cells: DataFrame, month: int) -> DataFrame:
    """Principal per snapshot month <= M and area: group 1, group 2, groups 2-5, all."""
    return (cells.where(F.col("month_key") <= month)
            .select("month_key", "area_key", *_as_double("debt_grp1", "debt_grp2", "debt_grp2_5", "debt_all")))


def monthly_write_offs(cells: DataFrame, month: int) -> DataFrame:
    """Principal written off in its own snapshot month, per month <= M and area."""
    return (cells.where((F.col("month_key") <= month) & (F.col("n_wo") > 0))
            .select("month_key", "area_key", F.col("total_wo").cast("double").alias("total_wo")))


def write_off_cells(cells: DataFrame) -> DataFrame:
    """Cells with same-month write-offs and ``prior_wo``: the total of the area's
    previous month that had write-offs, 0 for its first.  Months without
    write-offs are skipped.  The window runs over the tiny cell table only.
    """
    earlier = Window.partitionBy("area_key").orderBy("month_key")
    wo = cells.where(F.col("n_wo") > 0)
    return wo.withColumn("prior_wo", F.lag("total_wo", 1, 0).over(earlier).cast(MONEY_SUM))


def prior_write_offs(cells: DataFrame, month: int) -> DataFrame:
    return (write_off_cells(cells).where(F.col("month_key") <= month)
            .select("month_key", "area_key", *_as_double("total_wo", "prior_wo")))


def portfolio_cells(cells: DataFrame) -> DataFrame:
    """Month-area cells that have a group-1 row, a group-2 row and a same-month
    write-off row, with exact decimal measures.  The prior write-off is taken
    before cells are dropped.
    """
    return (write_off_cells(cells)
            .where(F.col("area_key").isNotNull() & (F.col("n_grp1") > 0) & (F.col("n_grp2") > 0))
            .select("month_key", "area_key", "debt_grp1", "debt_grp2", "debt_grp2_5", "debt_all",
                    "total_wo", "prior_wo"))


def portfolio_by_month(cells: DataFrame, month: int) -> DataFrame:
    p = portfolio_cells(cells).where(F.col("month_key") <= month)
    return p.select(
        "month_key", "area_key",
        F.col("debt_grp1").cast("double").alias("total_debt_aft_wo_grp1"),
        F.col("debt_grp2").cast("double").alias("total_debt_aft_wo_grp2"),
        F.col("debt_grp2_5").cast("double").alias("total_debt_aft_wo_grp2_5"),
        F.col("debt_all").cast("double").alias("total_debt_aft_wo"),
        F.col("total_wo").cast("double").alias("total_wo"),
        F.col("prior_wo").cast("double").alias("total_wo_next_month"),
    )


BALANCES = (("debt_aft_wo_grp1", "debt_grp1"), ("debt_aft_wo_grp2", "debt_grp2"),
            ("debt_aft_wo_grp2345", "debt_grp2_5"), ("debt_aft_wo", "debt_all"))


def _mean(col: F.Column) -> F.Column:
    """Mean as exact sum / count, so every engine gets the same double."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def headcount(roster: DataFrame, areas: DataFrame, months: list) -> DataFrame:
    """Roster rows per area plus the company row (all roster rows, 0 for an
    empty roster); the same for every report month.  ``areas`` has ``area_key``.
    """
    counted = in_one_task(roster.groupBy("area_key").agg(F.count(F.lit(1)).alias("amount_sm")))
    regions = counted.where(F.col("area_key") != config.COMPANY_AREA).join(areas, "area_key", "left_semi")
    company = counted.agg(F.coalesce(F.sum("amount_sm"), F.lit(0)).alias("amount_sm")).withColumn(
        "area_key", F.lit(config.COMPANY_AREA))
    both = regions.select("area_key", "amount_sm").unionByName(company.select("area_key", "amount_sm"))
    return with_report_months(in_one_task(both), months).select("month_key", "area_key", "amount_sm")


def headcount_by_month(roster: DataFrame, areas: DataFrame, months: list, shift_years: int) -> DataFrame:
    """Managers on the roster at the end of each report month, per region and for the company (area 0).

    A roster row is valid from its creation until the manager's next row is
    created; of rows created at the same time the one with the largest id is.
    So a manager who is listed again moves, and is not counted twice.
    """
    later = Window.partitionBy("sm_email").orderBy("rec_created_dt", "sm_id")
    dated = roster.select("area_key", F.col("rec_created_dt").alias("start"), F.lead("rec_created_dt").over(later).alias("end"))
    ends = F.array(*[F.struct(
        F.lit(m).alias("month_key"), F.lit(first_day_after(m, shift_years)).cast("timestamp_ntz").alias("at"))
        for m in sorted(set(months))])
    valid = dated.withColumn("m", F.explode(F.filter(ends, lambda m: (F.col("start") < m["at"]) & (
        F.col("end").isNull() | (F.col("end") >= m["at"])))))
    counted = in_one_task(valid.groupBy(F.col("m.month_key").alias("month_key"), "area_key").agg(
        F.count(F.lit(1)).alias("amount_sm")))
    company = months_frame(roster.sparkSession, months).join(
        counted.groupBy("month_key").agg(F.sum("amount_sm").alias("amount_sm")), "month_key", "left").select(
            "month_key", F.lit(config.COMPANY_AREA).alias("area_key"), F.coalesce("amount_sm", F.lit(0)).alias("amount_sm"))
    regions = counted.where(F.col("area_key") != config.COMPANY_AREA).join(areas, "area_key", "left_semi")
    return regions.select("month_key", "area_key", "amount_sm").unionByName(company)


def headcount_shares(heads: DataFrame) -> DataFrame:
    """``heads`` with each region's share of the month's company count, 0 for the company itself."""
    company = heads.where(F.col("area_key") == config.COMPANY_AREA).select("month_key", F.col("amount_sm").alias("_all"))
    share = F.when(F.col("area_key") == config.COMPANY_AREA, F.lit(0.0)).otherwise(
        F.try_divide(F.col("amount_sm").cast("double"), F.col("_all").cast("double")))
    return heads.join(company, "month_key").select("month_key", "area_key", "amount_sm", share.alias("ratio_sm"))


DRIVER_COLUMNS = ("month_key", "area_key", "debt_aft_wo", "debt_aft_wo_grp1", "debt_aft_wo_grp2",
                  "debt_aft_wo_grp2345", "debt_bef_wo_grp2345", "psdn", "amount_sm", "npl_grp345", "cum_wo",
                  "debt_aft_wo_month")


def _prior_over_cells(cells: DataFrame) -> DataFrame:
    """Every cell with ``prior_wo``: the write-off total of the area's latest
    earlier month that had same-month write-offs (0 when none).  One window
    over the tiny cell table, skipping months without write-offs.
    """
    earlier = Window.partitionBy("area_key").orderBy("month_key").rowsBetween(Window.unboundedPreceding, -1)
    last_wo = F.last(F.when(F.col("n_wo") > 0, F.struct(F.col("total_wo").alias("v"))), ignorenulls=True)
    prev = last_wo.over(earlier)
    return cells.withColumn("prior_wo", F.when(prev.isNull(), F.lit(0)).otherwise(prev["v"]).cast(MONEY_SUM))


def loan_drivers(cells: DataFrame, months: list, spark: SparkSession, year_to_date: bool = False,
                 keep_sparse: bool = False) -> DataFrame:
    """Every loan measure per report month and area, and for the company (area 0, always present).

    An area averages its balances over its own surviving months, the company
    over the monthly sums of all of them; exposure adds each month's groups 2-5
    balance, write-off and prior write-off.  Company values of the other
    measures include loans of no known area.  ``n_*`` counts what each measure
    rests on, so that callers can leave out areas without such rows.

    With ``keep_sparse`` every month and area with a loan survives, and missing
    balances and write-offs are 0.

    One aggregation by (report month, area), by (report month, snapshot month)
    and by report month yields region measures, monthly company sums and company
    measures together; a second, over the monthly sums, gives the company
    averages.  One anchor row per report month keeps the company row present on
    empty input.
    """
    port = (F.col("area_key").isNotNull() & (F.col("n_grp1") > 0) & (F.col("n_grp2") > 0)
            & (F.col("n_wo") > 0))
    priors = _prior_over_cells(cells)
    if keep_sparse:
        port = F.col("area_key").isNotNull()
        filled = {c: F.coalesce(c, F.lit(0)).cast(MONEY_SUM) for c in ("debt_grp1", "debt_grp2", "debt_grp2_5", "debt_all",
                                                                       "total_wo")}
        priors = priors.withColumns(filled | {"prior_wo": F.when(F.col("n_wo") > 0, F.col("prior_wo"))
                                              .otherwise(0).cast(MONEY_SUM)})
    flagged = (priors
               .withColumn("_port", port)
               .withColumn("exposure", F.col("debt_grp2_5") + F.col("total_wo") + F.col("prior_wo")))
    expanded = expand_to_report_months(flagged, months, year_to_date=year_to_date)
    anchors = months_frame(spark, months, "report_month")
    rows = in_one_task(expanded.unionByName(anchors, allowMissingColumns=True))
    is_port = F.coalesce(F.col("_port"), F.lit(False))
    at_month = F.col("month_key") == F.col("report_month")
    aggs = [F.sum(F.when(is_port, F.col(src))).alias(f"p_{src}") for _, src in BALANCES]
    aggs += [F.count(F.when(is_port, F.col(src))).alias(f"c_{src}") for _, src in BALANCES]
    aggs += [
        F.sum(F.when(is_port, F.col("exposure"))).cast("double").alias("debt_bef_wo_grp2345"),
        F.count(F.when(is_port, F.lit(1))).alias("n_port"),
        F.coalesce(F.sum("psdn"), F.lit(0)).cast("long").alias("psdn"),
        F.count("month_key").alias("n_cells"),
        F.sum(F.when(F.col("n_wo") > 0, F.col("total_wo"))).cast("double").alias("cum_wo"),
        F.count(F.when(F.col("n_wo") > 0, F.lit(1))).alias("n_wo"),
        F.sum(F.when(at_month & (F.col("n_npl") > 0), F.col("npl"))).cast("double").alias("npl_grp345"),
        F.coalesce(F.sum(F.when(at_month, F.col("n_npl"))), F.lit(0)).alias("n_npl"),
        F.sum(F.when(at_month, F.col("debt_all"))).cast("double").alias("debt_aft_wo_month"),
        F.coalesce(F.sum(F.when(at_month, F.col("rows"))), F.lit(0)).alias("n_rows"),
    ]
    by_area, by_month, total = "area", "month", "total"
    sets = rows.withColumn("_set", F.explode(F.array(F.lit(by_area), F.lit(by_month), F.lit(total)))).groupBy(
        "_set", "report_month", F.when(F.col("_set") == by_area, F.col("area_key")).alias("area_key"),
        F.when(F.col("_set") == by_month, F.col("month_key")).alias("month_key")).agg(*aggs)
    measures = ["debt_bef_wo_grp2345", "n_port", "psdn", "n_cells", "cum_wo", "n_wo", "npl_grp345", "n_npl",
                "debt_aft_wo_month", "n_rows"]
    month = F.col("report_month").alias("month_key")
    regions = sets.where((F.col("_set") == by_area) & F.col("area_key").isNotNull()).select(
        month, "area_key",
        *[F.try_divide(F.col(f"p_{src}").cast("double"), F.col(f"c_{src}").cast("double")).alias(name)
          for name, src in BALANCES], *measures)
    monthly = sets.where((F.col("_set") == by_month) & F.col("month_key").isNotNull())
    averages = monthly.groupBy(month).agg(*[_mean(F.col(f"p_{src}")).alias(name) for name, src in BALANCES])
    company = (sets.where(F.col("_set") == total).select(month, *measures).join(averages, "month_key", "left")
               .withColumn("area_key", F.lit(config.COMPANY_AREA)))
    return in_one_task(regions.unionByName(company))


def allocation_drivers(loans: DataFrame, heads: DataFrame) -> DataFrame:
    """The ten allocation measures per report month and area, from ``loan_drivers`` and ``headcount``.

    The company row (area 0) always appears.  A region appears only when it
    has a surviving portfolio month, a loan row up to M, a roster row, a
    group 3-5 loan in M, a same-month write-off up to M and a loan row in M.
    """
    complete = ((F.col("n_port") > 0) & (F.col("n_cells") > 0) & (F.col("n_wo") > 0) & (F.col("n_npl") > 0)
                & (F.col("n_rows") > 0))
    kept = loans.where(complete | (F.col("area_key") == config.COMPANY_AREA))
    return kept.join(heads, ["month_key", "area_key"]).select(*DRIVER_COLUMNS)


def complete_drivers(loans: DataFrame, heads: DataFrame, areas: DataFrame, months: list) -> DataFrame:
    """The allocation measures of every area, 0 where there is nothing to measure."""
    joined = with_report_months(areas, months).join(loans, ["month_key", "area_key"], "left").join(
        heads, ["month_key", "area_key"], "left")
    return joined.select("month_key", "area_key", *[F.coalesce(c, F.lit(0)).alias(c) for c in DRIVER_COLUMNS[2:]])


SHARE_SOURCES = (
    ("ratio_debt_aft_wo_grp1", "debt_aft_wo_grp1"),
    ("ratio_debt_aft_wo_grp2", "debt_aft_wo_grp2"),
    ("ratio_debt_aft_wo_grp2345", "debt_aft_wo_grp2345"),
    ("ratio_bef_aft_wo_grp2345", "debt_bef_wo_grp2345"),
    ("ratio_psdn", "psdn"),
    ("ratio_sm", "amount_sm"),
    ("ratio_debt_aft_wo", "debt_aft_wo"),
)


def _share(value: F.Column, company: F.Column, strict: bool) -> F.Column:
    if strict:
        return F.when(company == 0, F.raise_error(F.lit("company driver value is zero"))).otherwise(value / company)
    return F.try_divide(value, company)


def driver_shares(drivers: DataFrame, strict: bool = False) -> DataFrame:
    """Region value / company value for seven drivers; zeros for area 0.

    A zero or NULL company value gives NULL (``strict`` raises on zero).
    Shares need not add to 1.
    """
    is_company = F.col("area_key") == config.COMPANY_AREA
    month = Window.partitionBy("month_key")

    def share(source: str) -> F.Column:
        value = F.col(source).cast("double")
        return F.when(is_company, F.lit(0.0)).otherwise(_share(value, F.max(F.when(is_company, value)).over(month), strict))

    return drivers.select("month_key", "area_key", *[share(source).alias(name) for name, source in SHARE_SOURCES])


# The loan measures on their own: where each appears, and its columns.
SINGLE_MEASURES = {
    "average_balances": ("n_port", tuple(name for name, _ in BALANCES)),
    "pre_write_off_exposure": ("n_port", ("debt_bef_wo_grp2345",)),
    "card_count": ("n_cells", ("psdn",)),
    "npl_balance": ("n_npl", ("npl_grp345",)),
    "cumulative_write_offs": ("n_wo", ("cum_wo",)),
    "closing_balance": ("n_rows", ("debt_aft_wo_month",)),
}


def single_measure(loans: DataFrame, name: str) -> DataFrame:
    """One of ``SINGLE_MEASURES`` from ``loan_drivers``, for the company and every area that has such rows."""
    count, columns = SINGLE_MEASURES[name]
    return loans.where((F.col(count) > 0) | (F.col("area_key") == config.COMPANY_AREA)).select(
        "month_key", "area_key", *columns)
