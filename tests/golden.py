"""A small hand-built close: two regions, two months, three managers.

All rows are made up for the tests.  Report month is 2025-02 (source
2023-02).  Expected values are worked out by hand from the rules of the
statement.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from closewise import schemas
from closewise.sources.feeds import Feeds
from tests.conftest import data_dir

MONTH = 202502
AREA_NAMES = ["Head Office", "North Hills", "West Lakes", "Delta", "Coast", "Plateau", "South", "East"]
CITIES = [("Cao Bằng", 1), ("Sơn La", 2), ("Hà Nội", 3)]

# (account, {area char: amount}); booked 2023-01-31.
POSTINGS = [
    (702000030001, {"0": 400, "B": 1000, "C": 600}),
    (702000030012, {"0": 100, "B": 50, "C": 30}),
    (716000000001, {"0": 50, "B": 20, "C": 10}),
    (702000010001, {"0": 229, "B": 40, "C": 20}),
    (850000000001, {"0": -300, "B": -200, "C": -150}),
    (882200000001, {"0": -80, "B": -60, "C": -90}),
    (801000000001, {"0": -458}),
]

# (kpi_month, city, principal, write_off_month, written_off, psdn, bucket)
LOANS = [
    (202301, "Cao Bằng", 500, None, None, 1, None),
    (202301, "Cao Bằng", 100, None, None, None, 2),
    (202301, "Cao Bằng", 0, 202301, 10, None, 5),
    (202301, "Sơn La", 200, None, None, 1, 1),
    (202301, "Sơn La", 100, None, None, None, 2),
    (202301, "Sơn La", 0, 202301, 20, None, 5),
    (202302, "Cao Bằng", 700, None, None, 1, 1),
    (202302, "Cao Bằng", 100, None, None, 0, 2),
    (202302, "Cao Bằng", 60, None, None, None, 3),
    (202302, "Cao Bằng", 0, 202302, 20, None, 5),
    (202302, "Cao Bằng", 0, 202301, 10, None, 5),
    (202302, "Sơn La", 200, None, None, 1, 1),
    (202302, "Sơn La", 200, None, None, None, 2),
    (202302, "Sơn La", 130, None, None, None, 4),
    (202302, "Sơn La", 0, 202302, 30, None, 5),
]

# (email, area id, (jan, feb) ltn, (jan, feb) psdn, (jan, feb) approval rate)
MANAGERS = [
    ("a@example.com", 1, (100, 200), (10, 20), ("0.5", "0.7")),
    ("b@example.com", 1, (150, 150), (5, 6), ("0.4", "0.4")),
    ("c@example.com", 2, (50, 70), (30, 30), ("0.8", "0.9")),
]

EXPECTED_DRIVERS = {
    # measure: (company, area 1, area 2)
    "debt_aft_wo": (1145, 730, 415),
    "debt_aft_wo_grp1": (800, 600, 200),
    "debt_aft_wo_grp2": (250, 100, 150),
    "debt_aft_wo_grp2345": (345, 130, 215),
    "debt_bef_wo_grp2345": (800, 300, 500),
    "psdn": (5, 3, 2),
    "amount_sm": (3, 2, 1),
    "npl_grp345": (190, 60, 130),
    "cum_wo": (80, 30, 50),
    "debt_aft_wo_month": (1390, 860, 530),
}

# line: (area 0 pre, post, area 1 pre, post, area 2 pre, post)
EXPECTED_SUMMARY = {
    10: (400, 400, 1000, 1300, 600, 700),
    11: (100, 100, 50, 90, 30, 90),
    12: (50, 50, 20, 50, 10, 30),
    15: (-458, -458, -458, -292, -458, -166),
    17: (229, 229, 40, 186, 20, 103),
    20: (-300, -300, -200, -400, -150, -250),
    6: (-80, -80, -60, -90, -90, -140),
    7: (550, 550, 1070, 1440, 640, 820),
    8: (-458, -458, -458, -292, -458, -166),
    9: (229, 229, 40, 186, 20, 103),
    5: (-300, -300, -200, -400, -150, -250),
    4: (321, 321, 652, 1334, 202, 757),
    1: (-59, -59, 392, 844, -38, 367),
    2: (3, 3, 2, 2, 1, 1),
    23: (93.4579, 93.4579, 30.6748, 29.9850, 74.2574, 33.0251),
    24: (-7.5738, -7.5738, 35.3153, 51.9065, -5.7576, 39.7616),
    25: (-12.8821, -12.8821, 85.5895, 289.0411, -8.2969, 221.0843),
    26: (-1966.6667, -1966.6667, 19600, 42200, -3800, 36700),
    27: (0, 18.3673, 0, 10.1124, 0, 31.0345),
}

# email: (ltn, psdn, approval averages), (4 scale ranks), (scale score, rank), (4 fin ranks), (fin score, rank),
#        (final score, rank)
EXPECTED_RANKING = {
    "a@example.com": ((150, 15, 0.6), (1, 2, 2, 1), (6, 1), (1, 1, 1, 1), (4, 1), (10, 1)),
    "b@example.com": ((150, 5.5, 0.4), (1, 3, 3, 1), (8, 2), (1, 1, 1, 1), (4, 1), (12, 2)),
    "c@example.com": ((60, 30, 0.85), (3, 1, 1, 3), (8, 2), (2, 2, 2, 2), (8, 3), (16, 3)),
}


def _money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


def golden_feeds(spark: SparkSession, postings=None, loans=None, managers=None, scorecard_rows=None) -> Feeds:
    stamp = dt.datetime(2023, 1, 5, 8, 30)
    gl_rows = []
    entry = 0
    for account, cells in postings if postings is not None else POSTINGS:
        for char, amount in cells.items():
            entry += 1
            date = dt.date(2023, 1, 31)
            gl_rows.append((entry, date, account, f"UNIT.00.{char}", _money(amount),
                            dt.datetime(2023, 2, 1, 9, 0), None))
    loan_rows = [(m, "POS1", city, i, _money(p), wom, _money(wo), psdn, bucket)
                 for i, (m, city, p, wom, wo, psdn, bucket) in enumerate(loans if loans is not None else LOANS)]
    sheets = (loan_rows[0::3], loan_rows[1::3], loan_rows[2::3])
    roster, cards = [], []
    for i, (email, area, ltn, psdn, rate) in enumerate(managers if managers is not None else MANAGERS):
        roster.append((i + 1, f"Manager {i + 1}", email, area, stamp, stamp))
        row = [202305, AREA_NAMES[area], email]
        row += [_money(ltn[0]), _money(ltn[1]), None, None, None]
        row += [psdn[0], psdn[1], None, None, None]
        row += [Decimal(rate[0]).quantize(Decimal("1E-10")), Decimal(rate[1]).quantize(Decimal("1E-10")),
                None, None, None]
        cards.append(tuple(row))
    if scorecard_rows is not None:
        cards = scorecard_rows(cards)
    areas = [(i, "ABCDEFGH"[i], name, stamp, stamp) for i, name in enumerate(AREA_NAMES)]
    provinces = [(i, name, area) for i, (name, area) in enumerate(CITIES)]
    base = data_dir("sf0.001")
    return Feeds(
        gl_postings=spark.createDataFrame(gl_rows, schemas.GL_POSTINGS),
        loan_sheets=tuple(spark.createDataFrame(s, schemas.LOAN_SHEET) for s in sheets),
        scorecard_feed=spark.createDataFrame(cards, schemas.SCORECARD_FEED),
        staff_roster=spark.createDataFrame(roster, schemas.STAFF_ROSTER),
        areas=spark.createDataFrame(areas, schemas.AREAS),
        provinces=spark.createDataFrame(provinces, schemas.PROVINCES),
        report_lines=spark.read.schema(schemas.REPORT_LINES).parquet(f"{base}/report_lines.parquet"),
        account_rules=spark.read.schema(schemas.ACCOUNT_RULES).parquet(f"{base}/account_rules.parquet"),
    )
