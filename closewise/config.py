"""Business rules of the close, kept as data so a team can change them.

The values below are the default policy of the card lender's statement: which
report lines are allocated by which driver, how leaf lines roll into
subtotals, how report-line groups map to parent lines, and how the scorecard
names its monthly columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Report month used when a caller gives none: May of the shifted year.
DEFAULT_MONTH = 202505

# Source months are moved forward by this many years (2023 -> 2025).
DEFAULT_SHIFT_YEARS = 2

# Character 9 (1-based) of the analysis code holds the area letter; the
# head-office digit '0' stands for letter 'A'.
AREA_CHAR_POSITION = 9
HEAD_OFFICE_DIGIT = "0"
HEAD_OFFICE_LETTER = "A"

# Area id of head office in the ledger and of the company total in drivers.
COMPANY_AREA = 0

# Allocation driver (a driver_shares column) for each pooled report line.
POOL_LINE_DRIVERS = {
    10: "ratio_debt_aft_wo_grp1",
    11: "ratio_debt_aft_wo_grp2",
    12: "ratio_psdn",
    13: "ratio_debt_aft_wo_grp1",
    14: "ratio_bef_aft_wo_grp2345",
    17: "ratio_debt_aft_wo",
    18: "ratio_debt_aft_wo",
    19: "ratio_debt_aft_wo",
    20: "ratio_sm",
    21: "ratio_sm",
    22: "ratio_sm",
    6: "ratio_bef_aft_wo_grp2345",
}

# Funding-cost lines spread to every area by the average-balance share.
FUNDING_LINES = (15, 16)
FUNDING_DRIVER = "ratio_debt_aft_wo"

# Subtotal line -> the leaf lines it adds up.
SUBTOTAL_LEAVES = {
    7: (10, 11, 12, 13, 14),
    8: (15, 16),
    9: (17, 18, 19),
    5: (20, 21, 22),
}
OPERATING_INCOME_LINE = 4
OPERATING_INCOME_PARTS = (7, 8, 9)
PROFIT_LINE = 1
PROFIT_PARTS = (4, 5, 6)
HEADCOUNT_LINE = 2
RATIO_HEADING_LINE = 3
COST_INCOME_LINE = 23
MARGIN_LINE = 24
RETURN_ON_FUNDING_LINE = 25
PROFIT_PER_HEAD_LINE = 26
NPL_RATIO_LINE = 27

# The ratios as formulas: Ln is line n of the statement, other names are allocation drivers.
RATIO_FORMULAS = {
    COST_INCOME_LINE: "-L5 / L4 * 100",
    MARGIN_LINE: "L1 / (L7 + L17) * 100",
    RETURN_ON_FUNDING_LINE: "-L1 / L8 * 100",
    PROFIT_PER_HEAD_LINE: "L1 / L2 * 100",
    NPL_RATIO_LINE: "(cum_wo + npl_grp345) / (cum_wo + debt_aft_wo_month) * 100",
}

# Report-line group number (funding_parent_id) -> the line it rolls up into.
GROUP_PARENT_LINE = {1: 1, 2: 4, 3: 7, 4: 8, 5: 9, 6: 5, 7: 3}

# Scorecard month prefixes, January first: jan_ltn, feb_psdn, ...
MONTH_PREFIXES = ("jan", "feb", "mar", "apr", "may", "jun",
                  "jul", "aug", "sep", "oct", "nov", "dec")
SCORECARD_METRICS = ("ltn", "psdn", "appro_rate")

# Debt groups: 1 performing, 2 overdue, 3-5 non-performing.
NPL_BUCKETS = (3, 4, 5)


@dataclass(frozen=True)
class CloseRules:
    """Policy knobs of one close; the defaults reproduce the standard statement."""

    shift_years: int = DEFAULT_SHIFT_YEARS
    pool_line_drivers: dict = field(default_factory=lambda: dict(POOL_LINE_DRIVERS))
    funding_lines: tuple = FUNDING_LINES
    funding_driver: str = FUNDING_DRIVER
    subtotal_leaves: dict = field(default_factory=lambda: dict(SUBTOTAL_LEAVES))
    # Range partitions of the distributed company-wide rank; 0 lets adaptive
    # execution size them from the data.
    rank_buckets: int = 0
    # Cumulative amounts restart each January instead of running from the
    # start of the data.
    year_to_date: bool = False
    # Regions, lines and head-office amounts stay in the statement, as zeros,
    # when the rows they rest on are missing.
    keep_sparse: bool = False
    # A zero divisor in a share or ratio stops the close instead of giving NULL.
    strict: bool = False
    # A missing metric ranks last on every rank instead of first on the
    # descending ones.
    nulls_worst: bool = False
    # Managers count from the day they joined instead of in every month alike.
    dated_headcount: bool = False
