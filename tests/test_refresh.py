"""Late postings refresh the months they made stale, once, and to what a fresh close gives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from closewise.plans import jobs
from closewise.plans.close import Close
from closewise.session import run_folder
from closewise.sources import sinks
from tests.conftest import data_dir


def test_refresh_closes_stale_months_again_and_only_once(spark):
    path = data_dir("sf0.001")
    out, facts = run_folder(spark, "t-refresh"), run_folder(spark, "t-refresh-facts")
    close = Close.from_folder(spark, path)
    gl = close.feeds.gl_postings
    at = dt.datetime(2023, 4, 20)
    early = gl.where(F.col("posted_at") <= F.lit(at))
    known = Close(spark, close.feeds.replace(gl_postings=early))
    # March was closed before the last postings arrived, April after them
    sinks.publish({jobs.SUMMARY_TABLE: known.summary([202503])}, out, [202503], at=at)
    sinks.publish({jobs.SUMMARY_TABLE: close.summary([202504])}, out, [202504], at=dt.datetime(2024, 1, 1))
    jobs.add_arrivals(spark, early, close.codes, facts)
    for name in ("fact_kpi", "kpi_asm"):
        jobs.store_fact(close, name, facts)

    rows = jobs.refresh_close(spark, path, out, facts).collect()
    assert {r.month_key for r in rows} == {202503} and any(r.amount_before != r.amount_after for r in rows)
    published = {name: sorted(map(tuple, jobs.read_report(spark, out, jobs.SUMMARY_TABLE).where(f"month_key = {name}")
                                  .collect()), key=repr) for name in (202503, 202504)}
    for month, table in published.items():
        assert table == sorted(map(tuple, close.summary([month]).collect()), key=repr)
    assert spark.read.parquet(f"{facts}/fact_txn").count() == gl.count()
    log = spark.read.parquet(f"{out}/run_log").count()

    assert jobs.refresh_close(spark, path, out, facts).count() == 0
    assert spark.read.parquet(f"{facts}/fact_txn").count() == gl.count()
    assert spark.read.parquet(f"{out}/run_log").count() == log == 1


def test_arrivals_without_a_time_or_with_an_old_one_are_added_once(spark):
    path = data_dir("sf0.001")
    facts = run_folder(spark, "t-arrivals")
    close = Close.from_folder(spark, path)
    gl = close.feeds.gl_postings.where("entry_id % 7 = 0")
    assert jobs.add_arrivals(spark, gl, close.codes, facts) is None

    def made_up(entry_id, posted_at, copies=1):
        row = gl.where("transaction_date is not null and amount is not null").limit(1)
        changed = row.withColumns({"entry_id": F.lit(entry_id), "posted_at": F.lit(posted_at).cast("timestamp_ntz"),
                                   "account_code": F.lit(702000030001), "transaction_date": F.lit(dt.date(2023, 3, 5))})
        return changed.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("n")

    # postings made up for the test: without a time, with an old time, and exported twice
    grown = gl.unionByName(made_up(-1, None)).unionByName(made_up(-2, dt.datetime(2023, 1, 5))).unionByName(
        made_up(-3, dt.datetime(2023, 12, 1), copies=2))
    assert jobs.add_arrivals(spark, grown, close.codes, facts) == 202503
    assert jobs.add_arrivals(spark, grown, close.codes, facts) is None

    def counts(rows):
        return {r.entry_id: r["count"] for r in rows.groupBy("entry_id").count().collect()}

    assert counts(spark.read.parquet(f"{facts}/fact_txn")) == counts(grown)


def test_a_close_as_it_stood_at_several_times(spark):
    close = Close.from_folder(spark, data_dir("sf0.001"))
    gl = close.feeds.gl_postings
    times = [dt.datetime(2023, 4, 20), dt.datetime(2023, 2, 10)]
    known = close.as_known_at(times)
    for time in times:
        alone = Close(spark, close.feeds.replace(gl_postings=gl.where(F.col("posted_at") <= F.lit(time))), through_month=202503)
        rows = [sorted(map(tuple, c.summary([202503]).collect()), key=repr) for c in (known[time], alone)]
        assert rows[0] == rows[1] and rows[0]
