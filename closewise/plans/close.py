"""One close: the conformed facts, their two reductions and every report built on them.

``Close`` wires the operators together lazily.  The ledger and the loans are
each reduced once (``movements`` and ``cells``); the statement, drivers and
ranking for any set of report months are built from those reductions, so a
backfill is one plan rather than one run per month.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewise.config import CloseRules
from closewise.functions.months import first_day_after
from closewise.operators import conform, ledger, portfolio, quality, ranking, statement
from closewise.operators.conform import Codebook
from closewise.session import materialize, materialize_small
from closewise.sources.feeds import Feeds, load_feeds, union_sheets


class Close:
    """The inputs of a close and the reports derived from them."""

    def __init__(self, spark: SparkSession, feeds: Feeds, rules: CloseRules | None = None,
                 through_month: int | None = None, facts_dir: str | None = None):
        """``through_month`` bounds the facts read (no report needs later data);
        the bound is applied to the raw date columns so it reaches the scan.
        With ``facts_dir`` the facts come from the tables that ``prepare_facts``
        wrote there, of which only the month partitions needed are read.
        """
        self.spark = spark
        self.feeds = feeds
        self.rules = rules or CloseRules()
        self.through_month = through_month
        self.facts_dir = facts_dir
        self._parts: dict = {}
        self._summaries: dict = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str, rules: CloseRules | None = None,
                    through_month: int | None = None, facts_dir: str | None = None) -> "Close":
        return cls(spark, load_feeds(spark, source_dir), rules, through_month, facts_dir)

    def variant(self, rules: CloseRules | None = None, account_rules: DataFrame | None = None) -> "Close":
        """The same close under changed rules, which reuses every reduction that the change leaves alone."""
        feeds = self.feeds if account_rules is None else self.feeds.replace(account_rules=account_rules)
        other = Close(self.spark, feeds, rules or self.rules, self.through_month, self.facts_dir)
        other.cells = self.cells
        if account_rules is None:
            other.movements = self.movements
        return other

    def as_known_at(self, times: list) -> dict:
        """This close as it stood at each of ``times``, when later postings had not arrived; loans and roster are today's.

        The raw ledger and the loans are each read once, however many times there are.
        """
        movements = materialize_small(ledger.movements_by_time(self.ledger, times))
        found = {}
        for time in times:
            gl = self.feeds.gl_postings.where(F.col("posted_at") <= F.lit(time))
            found[time] = Close(self.spark, self.feeds.replace(gl_postings=gl), self.rules, self.through_month)
            found[time].cells, found[time].movements = self.cells, ledger.movements_at(movements, time)
        return found

    @cached_property
    def codes(self) -> Codebook:
        return Codebook.from_feeds(self.feeds)

    # ------------------------------------------------------------ facts

    def _fact(self, name: str) -> DataFrame:
        fact = self.spark.read.parquet(f"{self.facts_dir}/{name}")
        if self.through_month is None or name == "kpi_asm":
            return fact
        return fact.where(F.col("month_key") <= self.through_month)

    @cached_property
    def ledger(self) -> DataFrame:
        """Ledger fact; from the raw feed it carries ``transaction_date``, ``analysis_code`` and ``posted_at`` too."""
        if self.facts_dir:
            return self._fact("fact_txn")
        gl = self.feeds.gl_postings
        if self.through_month is not None:
            gl = gl.where(F.col("transaction_date")
                          < F.lit(first_day_after(self.through_month, self.rules.shift_years).date()))
        return conform.conform_ledger(gl, self.codes, self.rules.shift_years,
                                      keep=("transaction_date", "analysis_code", "posted_at"))

    @cached_property
    def loans(self) -> DataFrame:
        if self.facts_dir:
            return self._fact("fact_kpi")
        sheets = self.feeds.loan_sheets
        if self.through_month is not None:
            bound = self.through_month - 100 * self.rules.shift_years
            sheets = tuple(s.where(F.col("kpi_month") <= bound) for s in sheets)
        return conform.conform_loans(union_sheets(*sheets), self.codes, self.rules.shift_years)

    @cached_property
    def scorecard(self) -> DataFrame:
        if self.facts_dir:
            return self._fact("kpi_asm")
        return conform.conform_scorecard(self.feeds.scorecard_feed, self.codes, self.rules.shift_years)

    # ------------------------------------------------------------ reductions

    @cached_property
    def movements(self) -> DataFrame:
        return materialize_small(ledger.ledger_movements(self.ledger))

    @cached_property
    def cells(self) -> DataFrame:
        return materialize_small(portfolio.loan_cells(self.loans))

    def reduce_facts(self) -> None:
        """Make both reductions at the same time: neither needs the other, and one alone may not fill the cluster."""
        with ThreadPoolExecutor(2) as pool:
            passes = [pool.submit(inheritable_thread_target(self.spark)(getattr), self, name) for name in ("cells", "movements")]
        for each in passes:
            each.result()

    # ------------------------------------------------------------ reports

    def ledger_to_date(self, months: list) -> DataFrame:
        return ledger.ledger_to_date(self.movements, months, self.rules.year_to_date)

    def loan_drivers(self, months: list) -> DataFrame:
        return portfolio.loan_drivers(self.cells, months, self.spark, self.rules.year_to_date,
                                      self.rules.keep_sparse)

    def headcount(self, months: list) -> DataFrame:
        if self.rules.dated_headcount:
            return portfolio.headcount_by_month(self.feeds.staff_roster, self.codes.area_ids, months, self.rules.shift_years)
        return portfolio.headcount(self.feeds.staff_roster, self.codes.area_ids, months)

    def drivers(self, months: list) -> DataFrame:
        loans, heads = self.loan_drivers(months), self.headcount(months)
        if self.rules.keep_sparse:
            return portfolio.complete_drivers(loans, heads, self.codes.area_ids, months)
        return portfolio.allocation_drivers(loans, heads)

    def statement_parts(self, months: list) -> dict:
        key = tuple(sorted(set(months)))
        if key not in self._parts:
            self._parts[key] = self._statement_parts(list(key))
        return self._parts[key]

    def _statement_parts(self, months: list) -> dict:
        self.reduce_facts()
        drivers = materialize_small(self.drivers(months))
        shares = portfolio.driver_shares(drivers, self.rules.strict)
        amounts = self.ledger_to_date(months)
        if self.rules.keep_sparse:
            amounts = statement.with_missing_amounts(amounts, self.codes.area_ids, months, self.rules)
        parts = statement.statement_parts(amounts, drivers, shares,
                                          self.codes.area_ids, months, self.rules, keep=materialize_small)
        parts["_drivers"] = drivers
        parts["_shares"] = shares
        return parts

    def summary(self, months: list) -> DataFrame:
        key = tuple(sorted(set(months)))
        if key not in self._summaries:
            self._summaries[key] = materialize_small(statement.summary_report(self.statement_parts(list(key))))
        return self._summaries[key]

    def managers(self, months: list) -> DataFrame:
        return ranking.manager_ytd_averages(self.scorecard, self.codes, months)

    def attached(self, months: list) -> DataFrame:
        """Managers with the metrics and ranks of their regions."""
        usable = ranking.rankable_months(self.scorecard, months)
        managers = materialize(self.managers(months))
        regions = materialize(ranking.region_ranks(managers, self.summary(usable or months), self.rules.nulls_worst))
        return ranking.attach_regions(managers, regions)

    def scored(self, months: list) -> DataFrame:
        """Managers with every metric rank and the two scores."""
        return ranking.rank_averages(self.attached(months), materialize, self.rules.rank_buckets,
                                     self.rules.nulls_worst)

    def ranking(self, months: list) -> DataFrame:
        ranked = ranking.rank_scores(materialize(self.scored(months)), materialize, self.rules.rank_buckets)
        return ranked.select(*ranking.RANKING_COLUMNS)

    def feed_checks(self) -> DataFrame:
        """Import checks of the raw feeds (see ``operators.quality.validate_feeds``)."""
        f = self.feeds
        return quality.validate_feeds(f.gl_postings, self.ledger, f.loans, self.loans,
                                      f.scorecard_feed, self.scorecard, f.staff_roster, self.codes)
