"""Publishing jobs: fact preparation, the monthly close, backfills and checks.

A close builds both reports before writing either and makes both visible with
one commit, so a failure at any point leaves the published tables as they
were.  Every outcome appends one row to the run log: INFO, WARN when the
ranking had to stay empty, or ERROR with the failure's message.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closewise import schemas
from closewise.config import DEFAULT_MONTH
from closewise.functions.months import months_frame
from closewise.operators import dimensions, portfolio, quality
from closewise.operators.analysis import close_calendar
from closewise.operators.conform import LEDGER_FACT_COLUMNS, Codebook, conform_ledger
from closewise.operators.ranking import rankable_months
from closewise.plans.close import Close
from closewise.session import materialize, run_folder
from closewise.sources import imports, sinks, storage
from closewise.sources.feeds import LOAN_SHEETS, Feeds

SUMMARY_TABLE = "summary_report"
RANKING_TABLE = "ranking_report"
RUN_LOG_TABLE = "run_log"
REPORT_SCHEMAS = {SUMMARY_TABLE: schemas.SUMMARY_REPORT, RANKING_TABLE: schemas.RANKING_REPORT}


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The published ``summary_report`` or ``ranking_report`` below ``out_dir``."""
    return sinks.read_published(spark, out_dir, name, REPORT_SCHEMAS[name])


def _counts(spark: SparkSession, out_dir: str, months: list) -> DataFrame:
    """Rows of each published report per month, 0 for a month without rows."""
    out = None
    for name in REPORT_SCHEMAS:
        rows = read_report(spark, out_dir, name).groupBy("month_key").agg(F.count(F.lit(1)).alias("n"))
        part = months_frame(spark, months).join(rows, "month_key", "left").select(
            F.lit(name).alias("output_name"), "month_key", F.coalesce("n", F.lit(0)).cast("long").alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


FACTS = {"fact_txn": ("month_key",), "fact_kpi": ("month_key",), "kpi_asm": ()}


def store_fact(close: Close, name: str, out_dir: str) -> DataFrame:
    """Rebuild one of the conformed ``FACTS`` below ``out_dir`` and read it back."""
    rows = {"fact_txn": lambda: close.ledger.select(*LEDGER_FACT_COLUMNS), "fact_kpi": lambda: close.loans,
            "kpi_asm": lambda: close.scorecard}[name]()
    sinks.replace_table(rows, f"{out_dir}/{name}", FACTS[name])
    return close.spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}").select(*rows.columns)


def prepare_facts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild fact_txn, fact_kpi and kpi_asm from the raw feeds, replacing earlier contents.

    Returns one row per table with the row count read back.
    """
    out_dir = out_dir or run_folder(spark, "facts")
    close = Close.from_folder(spark, source_dir)
    parts = [store_fact(close, name, out_dir).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in FACTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def current_month(today: dt.date | None = None) -> int:
    today = today or dt.date.today()
    return today.year * 100 + today.month


def close_months(load: Callable[[], Close], spark: SparkSession, months: list, out_dir: str,
                 job: str = "monthly_close", hook: Callable[[str], None] = lambda stage: None,
                 stages: bool = False) -> DataFrame:
    """Build the statement and ranking for ``months``, then publish and log them.

    ``load()`` gives the close.  ``hook(stage)`` is called with 'built' before
    anything is written and with 'written:<table>' after each table; it lets a
    caller stop a run part-way (for recovery drills).  With ``stages`` the
    intermediate tables are kept too (``publish_stages``).  Returns the
    published row counts.
    """
    log = f"{out_dir}/{RUN_LOG_TABLE}"
    try:
        close = load()
        summary = close.summary(months)
        ranked_months = rankable_months(close.scorecard, months)
        ranking = (close.ranking(ranked_months) if ranked_months
                   else spark.createDataFrame([], schemas.RANKING_REPORT))
        hook("built")
        if stages:
            publish_stages(close, months, out_dir)
        sinks.publish({SUMMARY_TABLE: summary, RANKING_TABLE: ranking}, out_dir, months,
                      lambda name: hook(f"written:{name}"))
    except Exception as err:
        sinks.append_run_log(spark, log, job, "ERROR", f"close of {months} failed: {err}")
        raise
    for month in months:
        if month in ranked_months:
            sinks.append_run_log(spark, log, job, "INFO", f"published summary and ranking for {month}")
        else:
            sinks.append_run_log(spark, log, job, "WARN",
                                 f"published summary for {month}; no scorecard columns for its month, "
                                 "ranking left empty")
    return _counts(spark, out_dir, months)


STAGES = ("ledger", "portfolio", "drivers", "shares")


def publish_stages(close: Close, months: list, out_dir: str) -> None:
    """Keep what a statement was made of below ``out_dir``/stages, for audits of a closed month.

    The portfolio is replaced up to the last month, since late loan rows change
    earlier months; the cumulative ledger, the drivers and the shares are
    replaced for the closed months.
    """
    parts = close.statement_parts(months)
    for name, rows in (("ledger", close.ledger_to_date(months)), ("drivers", parts["_drivers"]),
                       ("shares", parts["_shares"])):
        sinks.replace_months(rows, f"{out_dir}/stages/{name}", months)
    sinks.replace_through_month(portfolio.portfolio_by_month(close.cells, max(months)),
                                f"{out_dir}/stages/portfolio", max(months))


def read_stages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published stage tables, one row per stage row and measure."""
    out = None
    for name in STAGES:
        rows = spark.read.parquet(f"{out_dir}/stages/{name}")
        if name == "ledger":
            values = F.array(F.struct(F.col("funding_id").cast("string").alias("measure"), F.col("value")))
        else:
            values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                               for c in rows.columns if c not in ("month_key", "area_key")])
        part = rows.select(F.lit(name).alias("stage_name"), F.col("month_key").cast("int"), "area_key",
                           F.explode(values).alias("m")).select("stage_name", "month_key", "area_key", "m.*")
        out = part if out is None else out.unionByName(part)
    return out


def monthly_close(spark: SparkSession, source_dir: str, month: int | None = DEFAULT_MONTH,
                  out_dir: str | None = None, hook: Callable[[str], None] = lambda stage: None,
                  facts_dir: str | None = None, stages: bool = False) -> DataFrame:
    """Close one report month (the current month when ``month`` is None).

    With ``facts_dir`` the close starts from the tables of ``prepare_facts``
    instead of the raw feeds.
    """
    month = month or current_month()

    def load() -> Close:
        return Close.from_folder(spark, source_dir, through_month=month, facts_dir=facts_dir)

    return close_months(load, spark, [month], out_dir or run_folder(spark, "close"), "monthly_close", hook, stages)


def backfill_close(spark: SparkSession, source_dir: str, months: list | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Close several report months from one plan; the summary table then holds
    every listed month as if each had been closed alone.  Returns the
    published summary rows of those months.
    """
    months = sorted(set(months or [202501, 202502, 202503, 202504, 202505]))
    out_dir = out_dir or run_folder(spark, "backfill")
    close_months(lambda: Close.from_folder(spark, source_dir, through_month=max(months)), spark, months, out_dir,
                 "backfill_close")
    return read_report(spark, out_dir, SUMMARY_TABLE).where(F.col("month_key").isin(months))


def _by_day(postings: DataFrame, suffix: str) -> DataFrame:
    """A count and a digest of the postings that arrived on each day; NULL is a day of its own."""
    digest = F.sum(F.xxhash64("entry_id").cast("decimal(38,0)"))
    return postings.groupBy(F.to_date("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias(f"rows_{suffix}"), digest.alias(f"digest_{suffix}"))


def _on_days(days: list) -> Column:
    known = F.to_date("posted_at").isin([d for d in days if d is not None])
    return F.coalesce(known, F.lit(False)) | (F.col("posted_at").isNull() if None in days else F.lit(False))


def add_arrivals(spark: SparkSession, gl: DataFrame, codes: Codebook, facts_dir: str) -> int | None:
    """Append the postings of ``gl`` that the ledger fact does not hold yet, each as often as it was exported.

    Days of arrival on which both agree are left alone; on the others postings
    are compared by ``entry_id`` and number of copies.  So a posting is added
    once whatever its time, also one without a time or delivered with an old
    one.  Every call that finds new postings writes one folder.

    Returns the first month with a new posting that a time of publication cannot
    reveal: one without a time, or older than what the fact already held.
    """
    target = f"{facts_dir}/fact_txn"
    earlier = storage.entries(spark, target)
    new, newest = gl, None
    if earlier:
        fact = spark.read.parquet(target)
        newest = fact.agg(F.max("posted_at")).first()[0]
        days = _by_day(gl, "exported").alias("e").join(_by_day(fact, "held").alias("h"), F.expr("e.day <=> h.day"), "left")
        changed = [r[0] for r in days.where("rows_held IS NULL OR rows_exported <> rows_held OR digest_exported <> digest_held")
                   .select("e.day").collect()]
        if not changed:
            return None
        held = fact.where(_on_days(changed)).groupBy("entry_id").agg(F.count(F.lit(1)).alias("held"))
        exported = gl.where(_on_days(changed)).groupBy(*gl.columns).agg(F.count(F.lit(1)).alias("exported"))
        missing = exported.alias("x").join(held.alias("h"), F.expr("x.entry_id <=> h.entry_id"), "left").select(
            "x.*", (F.col("exported") - F.coalesce("held", F.lit(0))).alias("missing")).where("missing > 0")
        new = missing.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "missing"))).select(*gl.columns)
    folder = f"{target}/arrival={len(earlier) + 1:06d}"
    sinks.replace_table(conform_ledger(new, codes, keep=("posted_at",)), folder, ("month_key",))
    added = spark.read.parquet(folder)
    if newest is None:
        return None
    unseen = F.col("posted_at").isNull() | (F.col("posted_at") <= F.lit(newest))
    return added.where(unseen & (F.col("funding_id") > 0)).agg(F.min("month_key")).first()[0]


def refresh_close(spark: SparkSession, source_dir: str, out_dir: str, facts_dir: str) -> DataFrame:
    """Close again the published months that later postings have made stale, and no others.

    New postings are added to the prepared facts, from which the reports are
    built.  Returns every figure of a refreshed month before and after; no rows
    when nothing arrived.
    """
    close = Close.from_folder(spark, source_dir)
    unseen_from = add_arrivals(spark, close.feeds.gl_postings, close.codes, facts_dir)
    published = [c for c in sinks.current(sinks.commits(spark, out_dir)) if c.table_name == SUMMARY_TABLE]
    runs = spark.createDataFrame([("monthly_close", "INFO", c.month_key, c.number, c.committed_at) for c in published],
                                 "procedure_name string, log_level string, month_key int, run_id long, log_time timestamp_ntz")
    ledger = spark.read.parquet(f"{facts_dir}/fact_txn")
    stale = {r.month_key for r in close_calendar(runs, ledger, 0).where("is_stale").collect()}
    if unseen_from is not None:
        stale |= {c.month_key for c in published if c.month_key >= unseen_from}
    stale = sorted(stale)

    def figures(name: str) -> DataFrame:
        rows = read_report(spark, out_dir, SUMMARY_TABLE).where(F.col("month_key").isin(stale))
        return materialize(rows.groupBy("month_key", "area_key", "report_id").agg(
            F.sum("amt_dist_ytm_from_gl_final").alias(name)))

    before = figures("amount_before")
    if stale:
        close_months(lambda: Close.from_folder(spark, source_dir, through_month=max(stale), facts_dir=facts_dir),
                     spark, stale, out_dir, "refresh_close")
    return before.join(figures("amount_after"), ["month_key", "area_key", "report_id"], "full_outer")


def clean_up_reports(spark: SparkSession, out_dir: str) -> list[str]:
    """Delete replaced publications of both reports below ``out_dir`` and join small files (see ``sinks.clean_up``)."""
    return sinks.clean_up(spark, out_dir, REPORT_SCHEMAS)


# fact table, key column, dimension and its key
RELATIONSHIPS = (
    ("fact_txn", "area_key", "dim_area", "area_id"), ("fact_txn", "funding_id", "dim_report_line", "funding_id"),
    ("fact_txn", "month_key", "dim_date", "month_key"), ("fact_kpi", "area_key", "dim_area", "area_id"),
    ("fact_kpi", "pos_city", "dim_city", "city_name"), ("kpi_asm", "area_key", "dim_area", "area_id"),
    ("kpi_asm", "email", "dim_staff", "sm_email"), (SUMMARY_TABLE, "area_key", "dim_area", "area_id"),
    (SUMMARY_TABLE, "report_id", "dim_report_line", "funding_id"), (RANKING_TABLE, "area_cde", "dim_area", "area_code"),
    (RANKING_TABLE, "email", "dim_staff", "sm_email"),
)


def dimension_tables(close: Close) -> dict[str, DataFrame]:
    """Every dimension of the dashboard by its table's name."""
    feeds, codes = close.feeds, close.codes
    return {
        "dim_area": dimensions.dim_area(feeds.areas), "dim_city": dimensions.dim_city(feeds.provinces, codes),
        "dim_date": dimensions.dim_date(feeds.gl_postings),
        "dim_staff": dimensions.dim_staff(feeds.staff_roster, codes, materialize),
        "dim_report_line": dimensions.dim_report_line(feeds.report_lines),
    }


def publish_star_schema(spark: SparkSession, source_dir: str, month: int = DEFAULT_MONTH,
                        out_dir: str | None = None) -> DataFrame:
    """Publish dimensions, facts and the reports of ``month`` for a dashboard, and check how they relate.

    One row per relationship: the fact's rows, those without a key, those whose
    key is in no dimension row, and those whose key is in several and would
    multiply in a join.  Rows with broken keys stay in the facts.
    """
    out_dir = out_dir or run_folder(spark, "star")
    close = Close.from_folder(spark, source_dir)
    tables = {**dimension_tables(close), SUMMARY_TABLE: close.summary([month]), RANKING_TABLE: close.ranking([month])}
    for name, rows in tables.items():
        sinks.replace_table(rows, f"{out_dir}/{name}")
    for name in FACTS:
        store_fact(close, name, out_dir)
    out = None
    for fact, key, dimension, dimension_key in RELATIONSHIPS:
        # counted by key first, so that a frequent key is one row in the join
        keys = spark.read.parquet(f"{out_dir}/{fact}").groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        known = spark.read.parquet(f"{out_dir}/{dimension}").groupBy(F.col(dimension_key).alias("key")).agg(
            F.count(F.lit(1)).alias("matches"))

        def rows_where(condition, name):
            return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).alias(name)

        part = keys.join(known, "key", "left").agg(
            rows_where(F.lit(True), "fact_rows"), rows_where(F.col("key").isNull(), "null_keys"),
            rows_where(F.col("key").isNotNull() & F.col("matches").isNull(), "orphan_rows"),
            rows_where(F.col("matches") > 1, "multiplied_rows")).select(
                F.lit(fact).alias("fact_table"), F.lit(key).alias("key_column"), F.lit(dimension).alias("dimension"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def import_complete(spark: SparkSession, exports: dict[str, tuple[str, int]]) -> dict[str, DataFrame]:
    """Import text exports, given as (path, number of rows) by feed, or raise ``ValueError`` if any row is missing."""
    tables = {}
    for name, (path, rows) in exports.items():
        tables[name] = imports.import_text(spark, path, schemas.FEED_SCHEMAS[name], f"month_end_{name}")
        if (found := tables[name].count()) != rows:
            raise ValueError(f"{name}: {found} of {rows} rows could be imported")
    return tables


def month_end_run(spark: SparkSession, business: Feeds, exports: dict[str, tuple[str, int]], month: int = DEFAULT_MONTH,
                  out_dir: str | None = None) -> DataFrame:
    """A whole month end: import the exports, build the facts, close ``month`` and publish the dashboard's tables.

    ``business`` gives the tables that are not exported: areas, provinces,
    report lines and account rules.  An incomplete import publishes nothing.
    Returns what became of every ledger posting.
    """
    out_dir = out_dir or run_folder(spark, "month-end")
    try:
        tables = import_complete(spark, exports)
    except ValueError as err:
        sinks.append_run_log(spark, f"{out_dir}/{RUN_LOG_TABLE}", "month_end_run", "ERROR", f"import failed: {err}")
        raise
    sheets = tuple(tables.pop(name) for name in LOAN_SHEETS)
    close = Close(spark, business.replace(loan_sheets=sheets, **tables))
    facts = {name: store_fact(close, name, out_dir) for name in FACTS}
    prepared = Close(spark, close.feeds, through_month=month, facts_dir=out_dir)
    close_months(lambda: prepared, spark, [month], out_dir, "month_end_run")
    for name, rows in dimension_tables(close).items():
        sinks.replace_table(rows, f"{out_dir}/{name}")
    return quality.posting_fates(facts["fact_txn"], prepared.statement_parts([month])["allocate_pool"], month,
                                 close.rules.funding_lines)


def run_validation(close: Close, out_dir: str) -> DataFrame:
    """Keep the import checks of this run, beside those of earlier runs, and log
    WARN when any real check fails.  Returns this run's checks.
    """
    spark = close.spark
    checks = close.feed_checks()
    table = f"{out_dir}/feed_checks/run_id={uuid.uuid4().hex}"
    checks.write.parquet(table)
    result = spark.read.schema(checks.schema).parquet(table)
    failing = result.where((F.col("check_name") != "rows") & (F.col("failing_rows") > 0)).count()
    if failing:
        sinks.append_run_log(spark, f"{out_dir}/{RUN_LOG_TABLE}", "validate_feeds", "WARN",
                             f"{failing} feed checks found failing rows")
    return result


def run_quarantine(close: Close, out_dir: str) -> DataFrame:
    """Write unreportable postings to a quarantine table and the rest to the ledger fact."""
    spark = close.spark
    quarantined, passing = quality.split_ledger(close.ledger)
    sinks.replace_table(quarantined, f"{out_dir}/quarantine")
    sinks.replace_table(passing.select(*LEDGER_FACT_COLUMNS), f"{out_dir}/fact_txn", ("month_key",))
    return spark.read.parquet(f"{out_dir}/quarantine")
