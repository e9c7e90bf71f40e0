"""Import checks and data-quality views of the raw feeds.

These jobs look for what distorts the statement: repeated exports, unmapped
accounts, provinces and region names, scorecard emails that cannot be ranked,
and loan cells that the portfolio drops.  Each is one or two aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.functions.lookups import look_up
from closewise.functions.months import with_report_months
from closewise.operators.conform import Codebook

TOTAL = "decimal(38,2)"


def _check(feed: str, name: str, failing: Column, amount: Column | None) -> list:
    """Aggregate expressions for one check: failing row count and amount."""
    total = (F.sum(F.when(failing, amount)) if amount is not None else F.lit(None)).cast(TOTAL)
    return [F.struct(F.lit(feed).alias("feed"), F.lit(name).alias("check_name"),
                     F.count(F.when(failing, F.lit(1))).cast("long").alias("failing_rows"),
                     total.alias("total_amount"))]


def _stack(df: DataFrame, checks: list) -> DataFrame:
    row = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(checks)])
    return row.select(F.explode(F.array(*[F.col(f"c{i}") for i in range(len(checks))])).alias("c")).select("c.*")


def _rows_with_repeated(df: DataFrame, key: list) -> DataFrame:
    """The rows whose ``key`` columns are shared by another row; NULLs are equal."""
    repeated = df.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return df.join(repeated, same, "left_semi")


def _repeats(df: DataFrame, feed: str, amount: str | None, key: list) -> DataFrame:
    """Copies beyond the first of identical rows, with their amount.

    Only rows whose ``key`` occurs more than once can be identical, so whole
    rows are compared among those alone.
    """
    grouped = _rows_with_repeated(df, key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    extra = F.col("_copies") - 1
    total = F.sum(F.col(amount) * extra) if amount else F.lit(None)
    return grouped.agg(
        F.lit(feed).alias("feed"), F.lit("repeated_row").alias("check_name"),
        F.coalesce(F.sum(extra), F.lit(0)).cast("long").alias("failing_rows"),
        total.cast(TOTAL).alias("total_amount"))


def validate_feeds(gl: DataFrame, ledger: DataFrame, loans_raw: DataFrame, loans: DataFrame,
                   scorecard: DataFrame, conformed_scorecard: DataFrame, roster: DataFrame,
                   codes: Codebook) -> DataFrame:
    """One row per (feed, check) with failing rows and the money they carry.

    ``ledger``, ``loans`` and ``conformed_scorecard`` are the conformed
    versions of ``gl``, ``loans_raw`` and ``scorecard``; the area checks use
    their derived keys.
    """
    amount = F.col("amount")
    gl_checks = _stack(ledger.select("amount", "area_key", "funding_id", "account_code",
                                     F.col("month_key").isNull().alias("_no_date")), [
        *_check("gl_postings", "rows", F.lit(True), amount),
        *_check("gl_postings", "null_date", F.col("_no_date"), amount),
        *_check("gl_postings", "null_account", F.col("account_code").isNull(), amount),
        *_check("gl_postings", "null_amount", amount.isNull(), amount),
        *_check("gl_postings", "unknown_area", F.col("area_key").isNull(), amount),
        *_check("gl_postings", "unmapped_account",
                F.col("account_code").isNotNull() & (F.col("funding_id") == -1), amount),
    ])
    principal = F.col("outstanding_principal")
    loan_checks = _stack(loans, [
        *_check("loan_sheets", "rows", F.lit(True), principal),
        *_check("loan_sheets", "unknown_city", F.col("area_key").isNull(), principal),
        *_check("loan_sheets", "null_principal", principal.isNull(), principal),
    ])
    email_counts = (scorecard.where(F.col("email").isNotNull()).groupBy("email")
                    .agg(F.count(F.lit(1)).alias("_n")))
    repeated_emails = email_counts.where(F.col("_n") > 1).agg(
        F.lit("scorecard_feed").alias("feed"), F.lit("repeated_email").alias("check_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("failing_rows"),
        F.lit(None).cast(TOTAL).alias("total_amount"))
    card_checks = _stack(conformed_scorecard, [
        *_check("scorecard_feed", "rows", F.lit(True), None),
        *_check("scorecard_feed", "null_email", F.col("email").isNull(), None),
        *_check("scorecard_feed", "unknown_area_name", F.col("area_key").isNull(), None),
    ])
    known = look_up(roster, F.col("area_key"), codes.regions, "area_id", _region="area_id")
    roster_checks = _stack(known, [
        *_check("staff_roster", "rows", F.lit(True), None),
        *_check("staff_roster", "unknown_area", F.col("_region").isNull(), None),
    ])
    return (gl_checks
            .unionByName(_repeats(gl, "gl_postings", "amount", ["entry_id"]))
            .unionByName(loan_checks)
            .unionByName(_repeats(loans_raw, "loan_sheets", "outstanding_principal", ["application_id", "kpi_month"]))
            .unionByName(card_checks)
            .unionByName(repeated_emails)
            .unionByName(roster_checks))


QUARANTINE_TESTS = ("null_date", "null_account", "null_amount", "unknown_area", "unmapped_account")


def quarantine_reason(ledger: DataFrame) -> Column:
    """The first failing test of a conformed posting, NULL when it passes all."""
    return (F.when(F.col("transaction_date").isNull(), F.lit("null_date"))
            .when(F.col("account_code").isNull(), F.lit("null_account"))
            .when(F.col("amount").isNull(), F.lit("null_amount"))
            .when(F.col("area_key").isNull(), F.lit("unknown_area"))
            .when(F.col("funding_id") == -1, F.lit("unmapped_account")))


def split_ledger(ledger_with_raw: DataFrame) -> tuple:
    """(quarantined postings with a reason, passing postings) of the conformed ledger
    carrying ``transaction_date`` and ``analysis_code``.  Together they hold
    every posting exactly once.
    """
    tagged = ledger_with_raw.withColumn("reason", quarantine_reason(ledger_with_raw))
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "entry_id", "transaction_date", "account_code", "analysis_code", "amount", "reason")
    passing = tagged.where(F.col("reason").isNull()).drop("reason")
    return quarantined, passing


def ledger_duplicates(gl: DataFrame) -> DataFrame:
    """Entry ids exported more than once, the copies and the amount counted twice."""
    grouped = gl.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("transaction_date").alias("transaction_date"),
        F.any_value("account_code").alias("account_code"),
        F.any_value("amount").alias("amount"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "entry_id", "transaction_date", "account_code", "copies",
        (F.col("amount") * (F.col("copies") - 1)).cast(TOTAL).alias("extra_amount"))


def loan_duplicates(loans_raw: DataFrame) -> DataFrame:
    """Loan-month snapshots on more than one row, with distinct versions and extra principal."""
    whole_row = F.struct(*[F.col(c) for c in loans_raw.columns])
    grouped = _rows_with_repeated(loans_raw, ["application_id", "kpi_month"]).groupBy("application_id", "kpi_month").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(whole_row).alias("versions"),
        F.sum("outstanding_principal").alias("_total"),
        F.min("outstanding_principal").alias("_kept"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "application_id", "kpi_month", "copies", F.col("versions").cast("long"),
        (F.col("_total") - F.col("_kept")).cast(TOTAL).alias("extra_principal"))


def unranked_managers(scorecard: DataFrame, roster: DataFrame) -> DataFrame:
    """Scorecard rows the ranking leaves out, with the first reason and roster presence.

    ``scorecard`` is the conformed scorecard (with ``area_key``).
    """
    counts = (scorecard.where(F.col("email").isNotNull()).groupBy("email")
              .agg(F.count(F.lit(1)).alias("_copies")))
    on_roster = (roster.where(F.col("sm_email").isNotNull()).select(F.col("sm_email").alias("email"))
                 .distinct().withColumn("on_roster", F.lit(True)))
    rows = scorecard.select("email", "area_name", "area_key").join(counts, "email", "left")
    reason = (F.when(F.col("email").isNull(), F.lit("null_email"))
              .when(F.col("_copies") > 1, F.lit("repeated_email"))
              .when(F.col("area_key").isNull(), F.lit("unknown_area")))
    flagged = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return (flagged.join(on_roster, "email", "left")
            .select("email", "area_name", "reason", F.coalesce(F.col("on_roster"), F.lit(False)).alias("on_roster")))


def roster_gaps(roster: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Emails found in only one of the roster and the scorecard, with their row counts."""
    r = (roster.where(F.col("sm_email").isNotNull()).groupBy(F.col("sm_email").alias("email"))
         .agg(F.count(F.lit(1)).alias("_r")))
    s = (scorecard.where(F.col("email").isNotNull()).groupBy("email")
         .agg(F.count(F.lit(1)).alias("_s")))
    both = r.join(s, "email", "full_outer")
    return both.where(F.col("_r").isNull() | F.col("_s").isNull()).select(
        "email",
        F.when(F.col("_s").isNull(), F.lit("roster_only")).otherwise(F.lit("scorecard_only")).alias("source"),
        F.coalesce(F.col("_r"), F.col("_s")).cast("long").alias("rows"))


def driver_coverage(cells: DataFrame, regions: DataFrame, months: list) -> DataFrame:
    """Every (month, region) of the range: which required loan rows exist and
    whether the portfolio keeps the cell.
    """
    grid = with_report_months(regions.select(F.col("area_id").alias("area_key")).distinct(), months)
    joined = grid.join(cells, ["month_key", "area_key"], "left")
    g1 = F.coalesce(F.col("n_grp1") > 0, F.lit(False))
    g2 = F.coalesce(F.col("n_grp2") > 0, F.lit(False))
    wo = F.coalesce(F.col("n_wo") > 0, F.lit(False))
    return joined.select(
        "month_key", "area_key", g1.alias("has_grp1"), g2.alias("has_grp2"), wo.alias("has_same_month_wo"),
        (g1 & g2 & wo).alias("survives"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("loan_rows"))


def posting_fates(ledger: DataFrame, pooled: DataFrame, month: int, funding_lines: tuple) -> DataFrame:
    """What became of every posting in the statement of ``month``: rows and amount per fate and line.

    Postings without a date, of later months or of unmapped accounts are not
    reported.  The others are if their line is a funding line or has a row for
    their area in ``pooled``, the allocated lines; otherwise they are lost.
    """
    early = (F.when(F.col("month_key").isNull(), "undated").when(F.col("month_key") > month, "later")
             .when(F.col("funding_id") == -1, "unmapped"))
    # a few rows per line and area before anything is looked up
    counted = ledger.groupBy(early.alias("early"), "funding_id", "area_key").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").alias("amount"))
    shown = pooled.select(F.col("report_id").alias("funding_id"), "area_key", F.lit(True).alias("shown")).distinct()
    reported = F.col("funding_id").isin(list(funding_lines)) | F.col("shown").isNotNull()
    fate = F.coalesce("early", F.when(reported, "reported").otherwise("lost"))
    return counted.join(shown, ["funding_id", "area_key"], "left").groupBy(fate.alias("fate"), "funding_id").agg(
        F.sum("postings").alias("postings"), F.sum("amount").cast("decimal(38,2)").alias("amount"))
