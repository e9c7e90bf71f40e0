"""Allocation of head-office amounts and the regional profit-and-loss statement.

Inputs are small: the cumulative ledger per (report month, line, area), the
driver shares per (report month, area) and the drivers themselves.  Every
statement row carries ``pre`` (``amt_dist_ytm_from_gl``, before allocation)
and ``post`` (``amt_dist_ytm_from_gl_final``, after).  Missing rows carry
meaning: a line or area without its operand rows gets no row, so presence is
tracked with counts rather than by NULL sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise import config
from closewise.config import CloseRules
from closewise.functions.months import with_report_months

PRE = "amt_dist_ytm_from_gl"
POST = "amt_dist_ytm_from_gl_final"
REPORT_COLUMNS = ("month_key", "area_key", "report_id", PRE, POST)
# Leaf amounts are added in this exact type; ten decimals are far below money precision.
SUM_TYPE = "decimal(38,10)"


def _report(df: DataFrame) -> DataFrame:
    types = dict(zip(REPORT_COLUMNS, ("int", "int", "int", "double", "double")))
    return df.selectExpr(*[f"CAST({name} AS {kind}) AS {name}" for name, kind in types.items()])


def share_for_line(rules: CloseRules) -> Column:
    expr = None
    for line, driver in sorted(rules.pool_line_drivers.items()):
        cond = F.col("report_id") == line
        expr = F.when(cond, F.col(driver)) if expr is None else expr.when(cond, F.col(driver))
    return expr


def with_missing_amounts(gl_to_date: DataFrame, areas: DataFrame, months: list,
                         rules: CloseRules = CloseRules()) -> DataFrame:
    """``gl_to_date`` with a row for every area in each pooled line that has any; new rows hold 0."""
    pooled = F.col("funding_id").isin(list(rules.pool_line_drivers))
    lines = F.explode(F.array(*[F.lit(line) for line in sorted(rules.pool_line_drivers)]))
    present = gl_to_date.where(pooled)
    every = with_report_months(areas, months).withColumn("funding_id", lines).join(
        present, ["month_key", "funding_id"], "left_semi").join(present, ["month_key", "funding_id", "area_key"], "left")
    return gl_to_date.where(~pooled).unionByName(every.withColumn("value", F.coalesce("value", F.lit(0.0))))


def allocate_pool(gl_to_date: DataFrame, shares: DataFrame, rules: CloseRules = CloseRules()) -> DataFrame:
    """Pooled lines: ``pre`` = own amount, ``post`` = own + share x head-office amount.

    A row exists per (line, area) with its own ledger row, a shares row for
    the area, and a head-office row for the line; area 0 keeps its own value
    (share 0).  A NULL share gives a NULL ``post``.
    """
    lines = list(rules.pool_line_drivers)
    own = gl_to_date.where(F.col("funding_id").isin(lines)).withColumnRenamed("funding_id", "report_id")
    pool = (own.where(F.col("area_key") == config.COMPANY_AREA)
            .select("month_key", "report_id", F.col("value").alias("_pool")))
    joined = own.join(shares, ["month_key", "area_key"]).join(pool, ["month_key", "report_id"])
    return _report(joined.select(
        "month_key", "area_key", "report_id",
        F.col("value").alias(PRE),
        (F.col("value") + share_for_line(rules) * F.col("_pool")).alias(POST),
    ))


def allocation_waterfall(gl_to_date: DataFrame, shares: DataFrame, rules: CloseRules = CloseRules()) -> DataFrame:
    """How each region's pooled line is built: own amount + share x head-office amount.

    One row per region (area other than head office) and pooled line that
    ``allocate_pool`` reports, with the driver used, its share, the
    head-office amount, the allocated part and the amount after allocation.
    """
    lines = list(rules.pool_line_drivers)
    own = gl_to_date.where(F.col("funding_id").isin(lines)).withColumnRenamed("funding_id", "report_id")
    pool = (own.where(F.col("area_key") == config.COMPANY_AREA)
            .select("month_key", "report_id", F.col("value").alias("head_office_amount")))
    regions = own.where(F.col("area_key") != config.COMPANY_AREA)
    joined = regions.join(shares, ["month_key", "area_key"]).join(pool, ["month_key", "report_id"])
    driver = None
    for line, name in sorted(rules.pool_line_drivers.items()):
        cond = F.col("report_id") == line
        driver = F.when(cond, F.lit(name)) if driver is None else driver.when(cond, F.lit(name))
    share = share_for_line(rules)
    allocated = share * F.col("head_office_amount")
    return joined.select(
        F.col("month_key").cast("int"), F.col("area_key").cast("int"), F.col("report_id").cast("int"),
        driver.alias("driver"), share.cast("double").alias("share"),
        F.col("value").cast("double").alias("own_amount"),
        F.col("head_office_amount").cast("double"),
        allocated.cast("double").alias("allocated_amount"),
        (F.col("value") + allocated).cast("double").alias("amount_after"),
    )


def spread_funding_cost(gl_to_date: DataFrame, shares: DataFrame, rules: CloseRules = CloseRules()) -> DataFrame:
    """Funding-cost lines fanned out to every shares area of the month.

    ``pre`` is the posted amount; ``post`` is amount x share, or the amount
    itself when that product is 0.  A line posted in k areas yields k rows per
    area; all are kept.
    """
    funding = (gl_to_date.where(F.col("funding_id").isin(list(rules.funding_lines)))
               .select("month_key", F.col("funding_id").alias("report_id"), "value"))
    fanned = funding.join(shares.select("month_key", "area_key", rules.funding_driver), "month_key")
    product = F.col("value") * F.col(rules.funding_driver)
    return _report(fanned.select(
        "month_key", "area_key", "report_id",
        F.col("value").alias(PRE),
        F.when(product == 0, F.col("value")).otherwise(product).alias(POST),
    ))


def _sum_present(columns: list) -> str:
    """SQL for the sum of ``columns`` that leaves out NULLs and is NULL only when all of them are."""
    total = " + ".join(f"coalesce({name}, 0D)" for name in columns)
    return f"CASE WHEN coalesce({', '.join(columns)}) IS NOT NULL THEN {total} END"


def exact_sum(col: Column) -> Column:
    """Sum of doubles taken in decimal, so the result does not depend on row
    order or partitioning (reruns and backfills give identical values).
    """
    return F.sum(col.cast(SUM_TYPE)).cast("double")


def derived_lines(leaves: DataFrame, drivers: DataFrame, rules: CloseRules = CloseRules()) -> DataFrame:
    """Subtotals (7, 8, 9, 5), operating income (4), profit (1) and ratios (23-26).

    One aggregation over the leaf rows per (report month, area) gives every
    subtotal with a presence count; the higher lines and ratios are column
    arithmetic on it, and rows are emitted only where their operands exist.
    Repeated funding-cost leaves are all added.
    """
    income, profit = config.OPERATING_INCOME_LINE, config.PROFIT_LINE
    sections = dict(rules.subtotal_leaves) | {6: (6,), 17: (17,)}
    aggs = []
    for line, members in sorted(sections.items()):
        of_line = f"report_id IN ({', '.join(map(str, members))})"
        aggs.append(f"count_if({of_line}) > 0 AS has{line}")
        aggs += [f"CAST(sum(CAST({amount} AS {SUM_TYPE})) FILTER (WHERE {of_line}) AS DOUBLE) AS {kind}{line}"
                 for kind, amount in (("pre", PRE), ("post", POST))]
    wide = leaves.groupBy("month_key", "area_key").agg(*map(F.expr, aggs))
    heads = drivers.selectExpr("month_key", "area_key", "CAST(amount_sm AS DOUBLE) AS heads")
    wide = wide.join(heads, ["month_key", "area_key"], "left")
    for line, parts in ((income, config.OPERATING_INCOME_PARTS), (profit, (income, 5, 6))):
        wide = wide.selectExpr("*", " OR ".join(f"has{part}" for part in parts) + f" AS has{line}",
                               *[_sum_present([f"{kind}{part}" for part in parts]) + f" AS {kind}{line}"
                                 for kind in ("pre", "post")])

    def ratio(presence: str, formula) -> tuple:
        """When the ratio exists, and its two values; ``formula`` gets a function from line to amount."""
        return F.expr(presence), *[_pct(*formula(lambda line: F.col(f"{kind}{line}")), rules.strict)
                                   for kind in ("pre", "post")]

    rows = {line: (F.col(f"has{line}"), F.col(f"pre{line}"), F.col(f"post{line}"))
            for line in (*sorted(rules.subtotal_leaves), income, profit)}
    rows[config.COST_INCOME_LINE] = ratio(f"has5 AND has{income}", lambda of: (-of(5), of(income)))
    rows[config.MARGIN_LINE] = ratio(f"has{profit} AND has7 AND has17", lambda of: (of(profit), of(7) + of(17)))
    rows[config.RETURN_ON_FUNDING_LINE] = ratio(f"has{profit} AND has8", lambda of: (-of(profit), of(8)))
    rows[config.PROFIT_PER_HEAD_LINE] = ratio(f"has{profit} AND heads IS NOT NULL", lambda of: (of(profit), F.col("heads")))
    structs = [F.when(present, F.struct(F.lit(line).alias("report_id"), pre.alias(PRE), post.alias(POST)))
               for line, (present, pre, post) in rows.items()]
    lines = wide.select("month_key", "area_key", F.explode(F.array(*structs)).alias("r")).where("r IS NOT NULL")
    return _report(lines.select("month_key", "area_key", "r.*"))


def memo_lines(drivers: DataFrame, areas: DataFrame, months: list) -> DataFrame:
    """Line 2: headcount in both amounts per drivers row; line 3: zeros for every area."""
    heads = drivers.select("month_key", "area_key", F.lit(config.HEADCOUNT_LINE).alias("report_id"),
                           F.col("amount_sm").alias(PRE), F.col("amount_sm").alias(POST))
    heading = with_report_months(areas, months).select(
        "month_key", "area_key", F.lit(config.RATIO_HEADING_LINE).alias("report_id"),
        F.lit(0.0).alias(PRE), F.lit(0.0).alias(POST))
    return _report(heads).unionByName(_report(heading))


def _pct(numerator: Column, denominator: Column, strict: bool = False) -> Column:
    """``numerator / denominator * 100``; NULL on a zero divisor, or an error when ``strict``."""
    if strict:
        return F.when(denominator == 0, F.raise_error(F.lit("ratio with a zero divisor"))) \
            .otherwise(numerator / denominator) * 100
    return F.try_divide(numerator, denominator) * 100


def npl_ratio(drivers: DataFrame, strict: bool = False) -> DataFrame:
    """Line 27 per drivers row: (cum write-offs + NPL) / (cum write-offs + closing) x 100."""
    ratio = _pct(F.col("cum_wo") + F.col("npl_grp345"), F.col("cum_wo") + F.col("debt_aft_wo_month"), strict)
    return _report(drivers.select("month_key", "area_key", F.lit(config.NPL_RATIO_LINE).alias("report_id"),
                                  F.lit(0.0).alias(PRE), ratio.alias(POST)))


SUBTOTAL_LINES = (7, 8, 9, 5)
RATIO_LINES = (config.COST_INCOME_LINE, config.MARGIN_LINE, config.RETURN_ON_FUNDING_LINE,
               config.PROFIT_PER_HEAD_LINE)


def statement_parts(gl_to_date: DataFrame, drivers: DataFrame, shares: DataFrame, areas: DataFrame,
                    months: list, rules: CloseRules = CloseRules(), keep=None) -> dict:
    """Every block of the statement, keyed by its name.

    ``keep`` (optional) materializes the leaf rows, which every later block reads.
    """
    pooled = allocate_pool(gl_to_date, shares, rules)
    spread = spread_funding_cost(gl_to_date, shares, rules)
    leaves = pooled.unionByName(spread)
    if keep is not None:
        leaves = keep(leaves)
        pooled = leaves.where(F.col("report_id").isin(list(rules.pool_line_drivers)))
        spread = leaves.where(F.col("report_id").isin(list(rules.funding_lines)))
    derived = derived_lines(leaves, drivers, rules)
    return {
        "allocate_pool": pooled,
        "spread_funding_cost": spread,
        "section_subtotals": derived.where(F.col("report_id").isin(list(SUBTOTAL_LINES))),
        "operating_income": derived.where(F.col("report_id") == config.OPERATING_INCOME_LINE),
        "profit_before_tax": derived.where(F.col("report_id") == config.PROFIT_LINE),
        "memo_lines": memo_lines(drivers, areas, months),
        "financial_ratios": derived.where(F.col("report_id").isin(list(RATIO_LINES))),
        "npl_ratio": npl_ratio(drivers, rules.strict),
        "_leaves": leaves,
        "_derived": derived,
    }


def summary_report(parts: dict) -> DataFrame:
    """The whole statement: leaves, derived lines, memo lines and the NPL ratio."""
    return (parts["_leaves"].unionByName(parts["_derived"]).unionByName(parts["memo_lines"])
            .unionByName(parts["npl_ratio"]))
