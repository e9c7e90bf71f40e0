"""Streaming ingestion: restarts give each row once, totals match the batch view, bad sheets are rejected."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from closewise.operators import conform, ledger
from closewise.plans.close import Close
from closewise.session import run_folder
from closewise.streaming import ingest
from tests.conftest import data_dir
from tests.golden import golden_feeds


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ledger_stream_restart_ingests_each_posting_once(spark):
    feeds = golden_feeds(spark)
    close = Close(spark, feeds)
    base = run_folder(spark, "t-ledger-stream")
    landing, fact, checkpoint, totals, totals_ckpt = (f"{base}/landing", f"{base}/fact", f"{base}/ckpt",
                                                      f"{base}/totals", f"{base}/totals-ckpt")
    gl = feeds.gl_postings
    gl.where(F.col("entry_id") <= 10).coalesce(1).write.mode("append").parquet(landing)
    ingest.ingest_ledger(spark, landing, close.codes, fact, checkpoint)
    ingest.stream_ledger_totals(spark, landing, close.codes, totals, totals_ckpt)
    # The rest arrives later, including a posting booked months before it arrived (made up for the test).
    late = gl.where(F.col("entry_id") == 1).withColumn("entry_id", F.lit(1000).cast("long"))
    gl.where(F.col("entry_id") > 10).unionByName(late).coalesce(1).write.mode("append").parquet(landing)
    ingest.ingest_ledger(spark, landing, close.codes, fact, checkpoint)
    ingest.ingest_ledger(spark, landing, close.codes, fact, checkpoint)
    ingest.stream_ledger_totals(spark, landing, close.codes, totals, totals_ckpt)
    everything = gl.unionByName(late)
    expected = conform.conform_ledger(everything, close.codes)
    got = spark.read.parquet(fact).select(*conform.LEDGER_FACT_COLUMNS)
    assert _rows(got) == _rows(expected)
    batch_totals = ledger.ledger_movements(expected)
    assert _rows(ingest.read_totals(spark, totals).select(*batch_totals.columns)) == _rows(batch_totals)


def test_loan_stream_takes_each_sheet_once_and_rejects_wrong_files(spark):
    close = Close.from_folder(spark, data_dir("sf0.001"))
    base = run_folder(spark, "t-loan-stream")
    landing, fact, checkpoint, deliveries = (f"{base}/{n}" for n in ("landing", "fact", "checkpoint", "deliveries"))
    sheets = close.feeds.loan_sheets

    def deliver(rows):
        rows.coalesce(1).write.mode("append").parquet(landing)

    def outcomes():
        return sorted(r.outcome for r in spark.read.parquet(deliveries).collect())

    deliver(sheets[1])
    ingest.ingest_loans(spark, landing, close.codes, fact, checkpoint, deliveries)
    deliver(sheets[1].select(F.col("kpi_month").alias("month"), "pos_city"))
    deliver(sheets[2].withColumn("kpi_month", F.col("kpi_month").cast("string")))
    deliver(sheets[1])
    deliver(sheets[0])
    deliver(sheets[2])
    ingest.ingest_loans(spark, landing, close.codes, fact, checkpoint, deliveries, max_files=2)
    ingest.ingest_loans(spark, landing, close.codes, fact, checkpoint, deliveries)
    assert _rows(ingest.read_loan_fact(spark, fact)) == _rows(close.loans)
    assert outcomes() == ["ingested"] * 3 + ["rejected"] * 2 + ["repeated"]


def test_postings_exported_again_are_kept_once_also_after_a_restart(spark):
    feeds = golden_feeds(spark)
    codes, base = Close(spark, feeds).codes, run_folder(spark, "t-repeats")
    landing, fact, checkpoint = f"{base}/landing", f"{base}/fact", f"{base}/ckpt"
    gl = feeds.gl_postings.dropDuplicates(["entry_id"])
    for part in (gl.where("entry_id <= 12").union(gl.where("entry_id = 3")), gl.where("entry_id > 8")):
        part.coalesce(1).write.mode("append").parquet(landing)
        ingest.ingest_ledger(spark, landing, codes, fact, checkpoint, repeats_within="400 days")
    assert _rows(spark.read.parquet(fact).select("entry_id")) == _rows(gl.select("entry_id"))


def test_one_alert_for_a_closed_figure_that_moves_beyond_the_limit(spark):
    """Figures made up for the test; January closes on the sixth of February."""
    def postings(rows):
        return spark.createDataFrame([(202501, 5, area, Decimal(amount), dt.datetime(2023, *at)) for area, amount, at in rows],
                                     "month_key int, funding_id int, area_key int, amount decimal(24,2), posted_at timestamp_ntz")

    def after(known, rows):
        figures, alerts = ingest.moved_figures(postings(rows), known, [202501], Decimal(100), 2, 5)
        return figures, {tuple(r) for r in alerts.collect()}

    known, alerts = after(spark.createDataFrame([], ingest.FIGURES), [
        (1, 500, (1, 9)), (None, 40, (2, 5, 23)), (1, 100, (2, 6)), (None, -60, (2, 7))])
    assert alerts == set()
    known, alerts = after(known, [(1, 1, (2, 8)), (1, 500, (2, 9)), (1, -601, (2, 9)), (None, -41, (2, 9)), (2, 101, (2, 10))])
    assert alerts == {(202501, 5, 1, dt.datetime(2023, 2, 8), 500, 101), (202501, 5, None, dt.datetime(2023, 2, 9), 40, -101),
                      (202501, 5, 2, dt.datetime(2023, 2, 10), 0, 101)}
    assert after(known, [(1, 9000, (2, 11)), (2, -101, (2, 12)), (2, 900, (2, 13))])[1] == set()
