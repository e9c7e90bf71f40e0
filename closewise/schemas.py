"""Explicit schemas of the raw feeds and of the published tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(24, 2)
RATE = DecimalType(18, 10)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GL_POSTINGS = _struct(
    ("entry_id", LongType()),
    ("transaction_date", DateType()),
    ("account_code", LongType()),
    ("analysis_code", StringType()),
    ("amount", MONEY),
    ("posted_at", TimestampNTZType()),
    ("memo", StringType()),
)

LOAN_SHEET = _struct(
    ("kpi_month", IntegerType()),
    ("pos_cde", StringType()),
    ("pos_city", StringType()),
    ("application_id", LongType()),
    ("outstanding_principal", MONEY),
    ("write_off_month", IntegerType()),
    ("write_off_balance_principal", MONEY),
    ("psdn", IntegerType()),
    ("max_bucket", IntegerType()),
)

_SCORECARD_FIELDS = [("month_key", IntegerType()), ("area_name", StringType()), ("email", StringType())]
for _metric, _dtype in (("ltn", MONEY), ("psdn", LongType()), ("appro_rate", RATE)):
    for _prefix in ("jan", "feb", "mar", "apr", "may"):
        _SCORECARD_FIELDS.append((f"{_prefix}_{_metric}", _dtype))
SCORECARD_FEED = _struct(*_SCORECARD_FIELDS)

STAFF_ROSTER = _struct(
    ("sm_id", LongType()),
    ("sm_name", StringType()),
    ("sm_email", StringType()),
    ("area_key", IntegerType()),
    ("rec_created_dt", TimestampNTZType()),
    ("rec_updated_dt", TimestampNTZType()),
)

AREAS = _struct(
    ("area_id", IntegerType()),
    ("area_code", StringType()),
    ("area_name", StringType()),
    ("rec_created_dt", TimestampNTZType()),
    ("rec_updated_dt", TimestampNTZType()),
)

PROVINCES = _struct(
    ("city_id", IntegerType()),
    ("city_name", StringType()),
    ("area_key", IntegerType()),
)

REPORT_LINES = _struct(
    ("funding_id", IntegerType()),
    ("funding_code", StringType()),
    ("funding_name", StringType()),
    ("funding_parent_id", IntegerType()),
    ("funding_level", IntegerType()),
    ("sortorder", IntegerType()),
)

ACCOUNT_RULES = _struct(
    ("rule_order", IntegerType()),
    ("funding_id", IntegerType()),
    ("account_code", LongType()),
    ("account_prefix", StringType()),
)

CLOSE_RUNS = _struct(
    ("run_id", LongType()),
    ("procedure_name", StringType()),
    ("month_key", IntegerType()),
    ("log_level", StringType()),
    ("log_message", StringType()),
    ("log_time", TimestampNTZType()),
)

FEED_SCHEMAS = {
    "gl_postings": GL_POSTINGS,
    "loan_sheet0": LOAN_SHEET,
    "loan_sheet1": LOAN_SHEET,
    "loan_sheet2": LOAN_SHEET,
    "scorecard_feed": SCORECARD_FEED,
    "staff_roster": STAFF_ROSTER,
    "areas": AREAS,
    "provinces": PROVINCES,
    "report_lines": REPORT_LINES,
    "account_rules": ACCOUNT_RULES,
}

SUMMARY_REPORT = _struct(
    ("month_key", IntegerType()),
    ("area_key", IntegerType()),
    ("report_id", IntegerType()),
    ("amt_dist_ytm_from_gl", DoubleType()),
    ("amt_dist_ytm_from_gl_final", DoubleType()),
)

RANKING_REPORT = _struct(
    ("month_key", IntegerType()), ("area_cde", StringType()), ("area_name", StringType()), ("email", StringType()),
    *[(name, DoubleType()) for name in ("ltn_avg", "psdn_avg", "approval_rate_avg", "npl_truoc_wo_luy_ke", "cir",
                                        "margin", "hs_von", "hsbq_nhan_su")],
    *[(name, IntegerType()) for name in ("rank_ltn", "rank_psdn", "rank_approval_rate", "rank_npl_truoc_wo_luy_ke",
                                         "rank_cir", "rank_margin", "rank_hs_von", "rank_hsbq_nhan_su", "scale_score",
                                         "rank_ptkd", "fin_score", "rank_fin", "final_score", "rank_final")],
)

# One row per table and month of a publication; its rows are visible once these are.
COMMITS = _struct(("table_name", StringType()), ("month_key", IntegerType()), ("publication", LongType()),
                  ("run_id", StringType()), ("committed_at", TimestampNTZType()))

# Running totals of the ledger stream.
LEDGER_TOTALS = _struct(("month_key", IntegerType()), ("funding_id", IntegerType()), ("area_key", IntegerType()),
                        ("amount", DecimalType(38, 2)), ("rows", LongType()))

RUN_LOG = _struct(
    ("id", StringType()),
    ("procedure_name", StringType()),
    ("log_message", StringType()),
    ("log_level", StringType()),
    ("log_time", TimestampNTZType()),
)

PUBLISHED = _struct(
    ("output_name", StringType()),
    ("month_key", IntegerType()),
    ("row_count", LongType()),
)

__all__ = [
    "ACCOUNT_RULES", "AREAS", "FEED_SCHEMAS", "GL_POSTINGS", "LEDGER_TOTALS", "LOAN_SHEET",
    "PROVINCES", "PUBLISHED", "COMMITS", "RANKING_REPORT", "REPORT_LINES", "RUN_LOG", "SCORECARD_FEED", "STAFF_ROSTER",
    "SUMMARY_REPORT",
]
