"""Conforming the raw feeds into the ledger, loan and scorecard facts.

No row is dropped, filtered or deduplicated.  Areas, provinces and account
rules are looked up in their business tables (``functions.lookups``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise import config
from closewise.functions.lookups import first_matching_rule, look_up
from closewise.functions.months import month_key_of, shift_month
from closewise.sources.feeds import Feeds


@dataclass(frozen=True)
class Codebook:
    """The business tables that codes are looked up in."""

    areas: DataFrame
    provinces: DataFrame
    rules: DataFrame

    @classmethod
    def from_feeds(cls, feeds: Feeds) -> "Codebook":
        return cls(feeds.areas.coalesce(1), feeds.provinces.coalesce(1), feeds.account_rules.coalesce(1))

    @property
    def area_ids(self) -> DataFrame:
        """Every area id once, head office included, as ``area_key``."""
        known = self.areas.where(F.col("area_id").isNotNull())
        return known.select(F.col("area_id").alias("area_key")).distinct().hint("merge")

    @property
    def regions(self) -> DataFrame:
        """The areas other than head office."""
        return self.areas.where(F.col("area_id") != config.COMPANY_AREA)

    def with_area_code(self, df: DataFrame, out: str = "area_code") -> DataFrame:
        """``df`` with the code of its ``area_key``."""
        return look_up(df, F.col("area_key"), self.areas, "area_id", **{out: "area_code"})


# ---------------------------------------------------------------- ledger


def area_letter(analysis_code: Column) -> Column:
    """Character 9 of the analysis code, with the head-office digit read as 'A'.

    NULL when the code is NULL or shorter than nine characters.
    """
    pos = config.AREA_CHAR_POSITION
    char = F.when(F.length(analysis_code) >= pos, F.substring(analysis_code, pos, 1))
    return F.when(char == config.HEAD_OFFICE_DIGIT, F.lit(config.HEAD_OFFICE_LETTER)).otherwise(char)


def with_month_key(gl: DataFrame, shift_years: int = config.DEFAULT_SHIFT_YEARS) -> DataFrame:
    """Add the shifted ``yyyymm`` month key of each posting's booking date."""
    return gl.withColumn("month_key", month_key_of(F.col("transaction_date"), shift_years))


def decode_area(gl: DataFrame, codes: Codebook) -> DataFrame:
    """Add ``area_code`` (character 9, '0' read as 'A') and its ``area_key``."""
    coded = gl.withColumn("area_code", area_letter(F.col("analysis_code")))
    return look_up(coded, F.col("area_code"), codes.areas, "area_code", area_key="area_id")


def classify_accounts(gl: DataFrame, codes: Codebook) -> DataFrame:
    """Add ``funding_id``: the first matching account rule's line, else -1."""
    return first_matching_rule(gl, "account_code", codes.rules, "funding_id")


LEDGER_FACT_COLUMNS = ("entry_id", "month_key", "account_code", "amount", "area_key", "funding_id")


def conform_ledger(gl: DataFrame, codes: Codebook, shift_years: int = config.DEFAULT_SHIFT_YEARS,
                   keep: tuple = ()) -> DataFrame:
    """The ledger fact: one row per posting with month, area and report line.

    ``keep`` names extra raw columns to carry (for example ``posted_at``).
    """
    out = classify_accounts(decode_area(with_month_key(gl, shift_years), codes), codes)
    return out.select(*LEDGER_FACT_COLUMNS, *keep)


# ---------------------------------------------------------------- loans

LOAN_FACT_COLUMNS = ("month_key", "pos_cde", "pos_city", "application_id", "outstanding_principal",
                     "write_off_month", "write_off_balance_principal", "psdn", "max_bucket", "area_key")


def map_city_to_area(loans: DataFrame, codes: Codebook) -> DataFrame:
    """Each distinct province name of the loans with its area and row count.

    Names match exactly (case, white space and Unicode form); others map to NULL.
    """
    counted = loans.groupBy("pos_city").agg(F.count(F.lit(1)).alias("row_count"))
    mapped = look_up(counted, F.col("pos_city"), codes.provinces, "city_name", area_key="area_key")
    return mapped.select("pos_city", F.col("area_key").cast("int").alias("area_key"), "row_count")


def conform_loans(loans: DataFrame, codes: Codebook, shift_years: int = config.DEFAULT_SHIFT_YEARS) -> DataFrame:
    """The loan fact: shifted months, a NULL debt group read as 1, area from the province."""
    shifted = loans.select(
        shift_month(F.col("kpi_month"), shift_years).alias("month_key"),
        "pos_cde", "pos_city", "application_id", "outstanding_principal",
        shift_month(F.col("write_off_month"), shift_years).alias("write_off_month"),
        "write_off_balance_principal", "psdn",
        F.coalesce(F.col("max_bucket"), F.lit(1)).cast("int").alias("max_bucket"),
    )
    mapped = look_up(shifted, F.col("pos_city"), codes.provinces, "city_name", area_key="area_key")
    return mapped.withColumn("area_key", F.col("area_key").cast("int")).select(*LOAN_FACT_COLUMNS)


# ---------------------------------------------------------------- scorecard


def conform_scorecard(scorecard: DataFrame, codes: Codebook,
                      shift_years: int = config.DEFAULT_SHIFT_YEARS) -> DataFrame:
    """The scorecard fact: every column kept, month shifted, region id from the name.

    Only the seven regions match; the head-office name, unknown names and NULL
    give a NULL ``area_key``.
    """
    shifted = scorecard.withColumn("month_key", shift_month(F.col("month_key"), shift_years))
    out = look_up(shifted, F.col("area_name"), codes.regions, "area_name", area_key="area_id")
    return out.withColumn("area_key", F.col("area_key").cast("int"))
