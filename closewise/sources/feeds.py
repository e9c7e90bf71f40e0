"""Typed reads of the raw feeds and the positional union of the loan sheets."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closewise import schemas

LOAN_SHEETS = ("loan_sheet0", "loan_sheet1", "loan_sheet2")


def read_feed(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
              options: dict | None = None) -> DataFrame:
    """Read one feed with an explicit schema; Parquet, CSV and catalog tables (``fmt="table"``) alike.

    The schema is never inferred, so a file with unexpected columns cannot
    silently change the types downstream.
    """
    if fmt == "table":
        return spark.table(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def union_sheets(*sheets: DataFrame) -> DataFrame:
    """Stack loan sheets by column position, keeping every row, repeats included.

    The result carries the first sheet's column names and order.
    """
    if not sheets:
        raise ValueError("union_sheets needs at least one sheet")
    return reduce(DataFrame.union, sheets)


@dataclass(frozen=True)
class Feeds:
    """The raw inputs of one close, read lazily."""

    gl_postings: DataFrame
    loan_sheets: tuple
    scorecard_feed: DataFrame
    staff_roster: DataFrame
    areas: DataFrame
    provinces: DataFrame
    report_lines: DataFrame
    account_rules: DataFrame

    @property
    def loans(self) -> DataFrame:
        return union_sheets(*self.loan_sheets)

    def replace(self, **changes) -> "Feeds":
        values = {name: getattr(self, name) for name in self.__dataclass_fields__}
        values.update(changes)
        return Feeds(**values)


def load_feeds(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Feeds:
    """Read every feed of a close from ``source_dir/<name>.<fmt>``, or from the
    tables of the database ``source_dir`` when ``fmt`` is "table".
    """
    base = source_dir.rstrip("/")

    def feed(name: str) -> DataFrame:
        path = f"{base}.{name}" if fmt == "table" else f"{base}/{name}.{fmt}"
        return read_feed(spark, path, schemas.FEED_SCHEMAS[name], fmt)

    return Feeds(
        gl_postings=feed("gl_postings"),
        loan_sheets=tuple(feed(name) for name in LOAN_SHEETS),
        scorecard_feed=feed("scorecard_feed"),
        staff_roster=feed("staff_roster"),
        areas=feed("areas"),
        provinces=feed("provinces"),
        report_lines=feed("report_lines"),
        account_rules=feed("account_rules"),
    )
