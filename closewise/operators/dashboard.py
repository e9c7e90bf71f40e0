"""Reading the close: the statement matrix, dashboard measures, trends,
reconciliation and loan-book mix.

All inputs here are the small published results (statement, drivers,
ranking) or one aggregation of the loan fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closewise import config
from closewise.functions.months import next_month
from closewise.operators.conform import Codebook
from closewise.operators.statement import POST


def report_matrix(summary: DataFrame, report_lines: DataFrame, area_ids: tuple) -> DataFrame:
    """Named report lines with one after-allocation column per area (``area_<id>``).

    Every report line appears; an area without a row for the line gets NULL.
    Repeated (area, line) rows are added.
    """
    wide = summary.groupBy(F.col("report_id").alias("funding_id")).agg(
        *[F.sum(F.when(F.col("area_key") == a, F.col(POST))).alias(f"area_{a}") for a in area_ids],
        *[F.count(F.when(F.col("area_key") == a, F.lit(1))).alias(f"_n{a}") for a in area_ids])
    joined = report_lines.join(wide, "funding_id", "left")
    return joined.select(
        F.col("funding_id").alias("report_id"), "funding_code", "funding_name", "sortorder",
        *[F.when(F.col(f"_n{a}") > 0, F.col(f"area_{a}")).alias(f"area_{a}") for a in area_ids])


def kpi_slices(summary: DataFrame, drivers: DataFrame, codes: Codebook, months: list) -> DataFrame:
    """Revenue (L7 + L17), profit (L1), cost (profit - revenue) and NPL ratio
    per report month and region, plus an 'ALL' row that adds the regions and
    recomputes the NPL ratio from their drivers.  Head office is excluded.
    """
    region = F.col("area_key") != config.COMPANY_AREA
    lines = summary.where(region).groupBy("month_key", "area_key").agg(
        *[F.max(F.when(F.col("report_id") == n, F.col(POST))).alias(f"l{n}") for n in (1, 7, 17, 27)])
    region_rows = (drivers.where(region)
                   .select("month_key", "area_key", "cum_wo", "npl_grp345", "debt_aft_wo_month")
                   .join(lines, ["month_key", "area_key"], "left"))
    revenue = F.col("l7") + F.col("l17")
    per_region = region_rows.select(
        "month_key", "area_key", revenue.alias("revenue"), F.col("l1").alias("profit"),
        (F.col("l1") - revenue).alias("cost"), F.col("l27").alias("npl_ratio"),
        "cum_wo", "npl_grp345", "debt_aft_wo_month")
    coded = codes.with_area_code(per_region)
    spark = summary.sparkSession
    all_months = spark.createDataFrame([(int(m),) for m in sorted(set(months))], "month_key int")
    totals = per_region.groupBy("month_key").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.sum("cost").alias("cost"),
        F.try_divide(F.sum("cum_wo") + F.sum("npl_grp345"), F.sum("cum_wo") + F.sum("debt_aft_wo_month"))
        .alias("_npl"))
    all_rows = all_months.join(totals, "month_key", "left").select(
        "month_key", F.lit("ALL").alias("area_code"), "revenue", "profit", "cost",
        (F.col("_npl") * 100).alias("npl_ratio"))
    cols = ["month_key", "area_code", "revenue", "profit", "cost", "npl_ratio"]
    return coded.select(*cols).unionByName(all_rows.select(*cols))


def kpi_trend(slices: DataFrame) -> DataFrame:
    """Each slice with its change from the same area's previous calendar month.

    The previous month is found by key (a self-join on the month before), so
    a missing month gives NULL rather than reaching further back.
    """
    measures = ("revenue", "profit", "cost", "npl_ratio")
    prev = slices.select(F.col("month_key").alias("_m"), "area_code",
                         *[F.col(m).alias(f"_p_{m}") for m in measures])
    prev = prev.withColumn("month_key", next_month(F.col("_m"))).drop("_m")
    joined = slices.join(prev, ["month_key", "area_code"], "left")
    return joined.select("month_key", "area_code", *measures,
                         *[(F.col(m) - F.col(f"_p_{m}")).alias(f"{m}_change") for m in measures])


def reconcile_report(movements: DataFrame, summary: DataFrame, month: int, lines: tuple) -> DataFrame:
    """Per allocated ledger line: ledger total up to M against the regions' allocated total."""
    ledger = (movements.where((F.col("month_key") <= month) & F.col("funding_id").isin(list(lines)))
              .groupBy(F.col("funding_id").alias("report_id")).agg(F.sum("amount").alias("_ledger")))
    allocated = (summary.where((F.col("month_key") == month) & F.col("report_id").isin(list(lines))
                               & (F.col("area_key") != config.COMPANY_AREA))
                 .groupBy("report_id").agg(F.sum(POST).alias("_alloc")))
    both = ledger.join(allocated, "report_id", "full_outer")
    ledger_total = F.coalesce(F.col("_ledger").cast("double"), F.lit(0.0))
    allocated_total = F.coalesce(F.col("_alloc"), F.lit(0.0))
    return both.select("report_id", ledger_total.alias("ledger_total"), allocated_total.alias("allocated_total"),
                       (allocated_total - ledger_total).alias("difference"))


def bucket_mix(loans: DataFrame) -> DataFrame:
    """Principal, share of the cell's balance and rows per (month, region, debt group)."""
    mix = (loans.where(F.col("area_key").isNotNull())
           .groupBy("month_key", "area_key", "max_bucket")
           .agg(F.sum("outstanding_principal").alias("_p"), F.count(F.lit(1)).alias("rows")))
    cell = Window.partitionBy("month_key", "area_key")
    total = F.sum("_p").over(cell)
    return mix.select(
        "month_key", "area_key", "max_bucket", F.col("_p").cast("double").alias("principal"),
        F.when(total != 0, F.try_divide(F.col("_p").cast("double"), total.cast("double"))).alias("share"),
        "rows")


def approx_distinct_loans(loans: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct loans (HyperLogLog++) and exact rows per (month, area)."""
    return loans.groupBy("month_key", "area_key").agg(
        F.approx_count_distinct("application_id", rsd=relative_error).cast("double").alias("approx_loans"),
        F.count(F.lit(1)).alias("rows"))


# 2^14 registers a sketch: 16 KB at most, with a standard error under 1%.
SKETCH_SIZE = 14


def loan_sketches(loans: DataFrame) -> DataFrame:
    """One mergeable sketch of the loan ids for each month and area."""
    return loans.where(F.col("month_key").isNotNull()).groupBy("month_key", "area_key").agg(
        F.hll_sketch_agg("application_id", SKETCH_SIZE).alias("sketch"))


def distinct_loans_by_period(sketches: DataFrame) -> DataFrame:
    """Approximate number of different loans per area over every span of months, from ``loan_sketches`` alone."""
    months = sorted(r[0] for r in sketches.select("month_key").distinct().collect())
    spans = [F.struct(F.lit(a).alias("from_month"), F.lit(b).alias("to_month")) for a in months for b in months if a <= b]
    if not spans:
        return sketches.select(F.col("month_key").alias("from_month"), F.col("month_key").alias("to_month"), "area_key",
                               F.lit(0.0).alias("approx_loans"))
    covering = F.filter(F.array(*spans), lambda s: F.col("month_key").between(s["from_month"], s["to_month"]))
    return sketches.withColumn("span", F.explode(covering)).groupBy("span.from_month", "span.to_month", "area_key").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_loans"))


def approx_balance_quantiles(loans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of principal per (month, region)."""
    kept = loans.where(F.col("area_key").isNotNull() & F.col("outstanding_principal").isNotNull())
    q = F.percentile_approx(F.col("outstanding_principal").cast("double"), [0.5, 0.9], accuracy)
    return kept.groupBy("month_key", "area_key").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "month_key", "area_key", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def manager_rank_trend(ranking: DataFrame) -> DataFrame:
    """Each manager's final rank per month with the move since the previous month."""
    base = ranking.select("month_key", "email", "rank_final")
    prev = base.select(
        next_month(F.col("month_key")).alias("month_key"),
        "email", F.col("rank_final").alias("prev_rank_final"))
    joined = base.join(prev, ["month_key", "email"], "left")
    return joined.select("month_key", "email", "rank_final", "prev_rank_final",
                         (F.col("prev_rank_final") - F.col("rank_final")).cast("int").alias("rank_change"))
