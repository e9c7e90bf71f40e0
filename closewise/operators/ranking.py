"""The company-wide sales-manager ranking.

Managers are ranked against every manager of the same report month, not per
area.  Higher averages rank first, with a missing value ahead of all; so do a
region's margin, return and profit per head.  Its NPL and cost-to-income
ratios rank lowest first, with a missing value last.  Scale ranks leave gaps
after ties, financial ranks do not.

What belongs to a region is ranked on one row per region, weighted by its
managers where ranks count them, and attached.  Only the managers' own averages
and the scores made of them need ranks over all managers
(``functions.ranks``), and those never gather a month into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closewise import config
from closewise.functions.lookups import look_up
from closewise.functions.months import month_number
from closewise.functions.ranks import RankSpec, rank_wide
from closewise.operators.conform import Codebook
from closewise.operators.statement import POST

AVERAGES = {"ltn_avg": "rank_ltn", "psdn_avg": "rank_psdn", "approval_rate_avg": "rank_approval_rate"}
# Region metric -> (report line, rank column, highest first).
REGION_METRICS = {
    "npl_truoc_wo_luy_ke": (config.NPL_RATIO_LINE, "rank_npl_truoc_wo_luy_ke", False),
    "cir": (config.COST_INCOME_LINE, "rank_cir", False),
    "margin": (config.MARGIN_LINE, "rank_margin", True),
    "hs_von": (config.RETURN_ON_FUNDING_LINE, "rank_hs_von", True),
    "hsbq_nhan_su": (config.PROFIT_PER_HEAD_LINE, "rank_hsbq_nhan_su", True),
}
NPL = "npl_truoc_wo_luy_ke"

RANKING_COLUMNS = (
    "month_key", "area_cde", "area_name", "email", "ltn_avg", "psdn_avg", "approval_rate_avg",
    "npl_truoc_wo_luy_ke", "cir", "margin", "hs_von", "hsbq_nhan_su", "rank_ltn", "rank_psdn",
    "rank_approval_rate", "rank_npl_truoc_wo_luy_ke", "rank_cir", "rank_margin", "rank_hs_von",
    "rank_hsbq_nhan_su", "scale_score", "rank_ptkd", "fin_score", "rank_fin", "final_score", "rank_final",
)


def available_month_numbers(scorecard: DataFrame) -> int:
    """How many leading months (January on) have all three metric columns."""
    names = set(scorecard.columns)
    count = 0
    for prefix in config.MONTH_PREFIXES:
        if all(f"{prefix}_{m}" in names for m in config.SCORECARD_METRICS):
            count += 1
        else:
            break
    return count


def rankable_months(scorecard: DataFrame, months: list) -> list:
    n = available_month_numbers(scorecard)
    return [m for m in months if 1 <= month_number(m) <= n]


def single_email_rows(scorecard: DataFrame) -> DataFrame:
    """Scorecard rows whose non-NULL email occurs on exactly one row.

    One aggregation per email; the row itself is carried through the
    aggregate, so no join back is needed and a hot email is pre-aggregated.
    """
    cols = [c for c in scorecard.columns if c != "email"]
    grouped = scorecard.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("_copies"), F.any_value(F.struct(*cols)).alias("_row"))
    return grouped.where(F.col("_copies") == 1).select("email", "_row.*")


def _ytd_mean(metric: str, months_col: Column, n_available: int) -> Column:
    """(first month + ... + m-th month) / m; any NULL among them gives NULL."""
    expr = None
    running = None
    for i, prefix in enumerate(config.MONTH_PREFIXES[:n_available], start=1):
        term = F.col(f"{prefix}_{metric}")
        running = term if running is None else running + term
        branch = running.cast("double") / F.lit(float(i))
        expr = F.when(months_col == i, branch) if expr is None else expr.when(months_col == i, branch)
    return F.lit(None).cast("double") if expr is None else expr


def manager_ytd_averages(scorecard: DataFrame, codes: Codebook, months: list) -> DataFrame:
    """Year-to-date monthly means per manager and report month, with the manager's region.

    Keeps managers of a region (1-7) with a non-NULL email found on exactly
    one scorecard row.  Report months whose month number has no scorecard
    columns give no rows.
    """
    n_available = available_month_numbers(scorecard)
    usable = rankable_months(scorecard, months)
    managers = single_email_rows(scorecard).where(F.col("area_key").isNotNull())
    # an unusable month keeps the columns and has no rows
    expanded = managers.withColumn("month_key", F.explode(F.array(*[F.lit(m) for m in usable or months])))
    if not usable:
        expanded = expanded.where(F.lit(False))
    number = F.col("month_key") % 100
    named = look_up(expanded, F.col("area_key"), codes.areas, "area_id", area_cde="area_code", area_name="area_name")
    return named.select(
        F.col("month_key").cast("int"), "area_cde", "email",
        _ytd_mean("ltn", number, n_available).alias("ltn_avg"),
        _ytd_mean("psdn", number, n_available).alias("psdn_avg"),
        _ytd_mean("appro_rate", number, n_available).alias("approval_rate_avg"),
        "area_key", "area_name",
    )


def _ahead(order: Column, value: str) -> Column:
    """How many managers stand in regions ranked strictly before this one."""
    month = Window.partitionBy("month_key")
    return F.sum("managers").over(month.orderBy(order)) - F.sum("managers").over(Window.partitionBy("month_key", value))


def region_ranks(managers: DataFrame, summary: DataFrame, nulls_worst: bool = False) -> DataFrame:
    """One row per report month and region with managers: its metrics, their ranks and the financial score."""
    lines = summary.groupBy("month_key", "area_key").agg(
        *[F.max(F.when(F.col("report_id") == line, F.col(POST))).alias(name)
          for name, (line, _, _) in REGION_METRICS.items()])
    regions = managers.groupBy("month_key", "area_key").agg(F.count(F.lit(1)).alias("managers")).join(
        lines, ["month_key", "area_key"], "left")
    month = Window.partitionBy("month_key")
    for name, (_, rank, highest_first) in REGION_METRICS.items():
        value = F.col(name)
        order = value.asc_nulls_last()
        if highest_first:
            order = value.desc_nulls_last() if nulls_worst else value.desc_nulls_first()
        place = _ahead(order, name) + 1 if name == NPL else F.dense_rank().over(month.orderBy(order))
        regions = regions.withColumn(rank, place.cast("int"))
    score = sum(F.col(rank) for name, (_, rank, _) in REGION_METRICS.items() if name != NPL)
    regions = regions.withColumn("fin_score", score.cast("int"))
    return regions.withColumn("rank_fin", (_ahead(F.col("fin_score").asc(), "fin_score") + 1).cast("int")).drop("managers")


def attach_regions(managers: DataFrame, regions: DataFrame) -> DataFrame:
    """Each manager with what ``region_ranks`` has of the region; never drops a manager."""
    return managers.join(regions, ["month_key", "area_key"], "left")


def _ranked(rows: DataFrame, names: dict, specs: list, keep: Callable, partitions: int) -> DataFrame:
    """``rows`` (one per month and email) with a rank column per metric."""
    whole = rows.withColumn("_row", F.struct(*rows.columns))
    ranks = rank_wide(whole, ["_row"], ["month_key"], specs, keep, partitions, suffix_map=names)
    return ranks.select("_row.*", *names.values())


def rank_averages(attached: DataFrame, keep: Callable, partitions: int = 0, nulls_worst: bool = False) -> DataFrame:
    """Ranks of the managers' own averages, and the scale score: these three ranks and that of NPL added."""
    specs = [RankSpec(name, descending=True, nulls_first=not nulls_worst) for name in AVERAGES]
    ranked = _ranked(attached, AVERAGES, specs, keep, partitions)
    scale = sum(F.col(rank) for rank in (*AVERAGES.values(), REGION_METRICS[NPL][1]))
    return ranked.withColumn("scale_score", scale.cast("int"))


def rank_scores(scored: DataFrame, keep: Callable, partitions: int = 0) -> DataFrame:
    """Ranks of the scale score and of the final score, lowest first, ties with gaps.

    The final score is the sum of the two scores (not of their ranks).
    """
    final = scored.withColumn("final_score", (F.col("scale_score") + F.col("fin_score")).cast("int"))
    names = {"scale_score": "rank_ptkd", "final_score": "rank_final"}
    return _ranked(final, names, [RankSpec(name) for name in names], keep, partitions)
