"""Streaming ingestion of the ledger and loan feeds.

Postings and loan sheets land as Parquet files in a landing folder.  Each
stream reads them with the fixed feed schema, conforms every row exactly as
the batch jobs do, and appends to the partitioned fact.  Progress lives in a
checkpoint folder, so a stopped stream resumes where it left off and no file
is ingested twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closewise import schemas
from closewise.config import DEFAULT_SHIFT_YEARS
from closewise.functions.months import first_day_after
from closewise.operators import conform
from closewise.operators.conform import Codebook
from closewise.operators.ledger import MONEY_SUM, ledger_movements
from closewise.session import materialize
from closewise.sources import sinks, storage


def _stream(spark: SparkSession, landing: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing)


def without_repeats(postings: DataFrame, within: str) -> DataFrame:
    """A stream of postings in which each ``entry_id`` comes once.

    A posting is remembered until ``within`` has passed on the ledger's clock
    (``posted_at``), then forgotten, so state does not grow with the ledger.
    Postings that arrive out of order by more than that are dropped.
    """
    timed = postings.withColumn("_arrived", F.col("posted_at").cast("timestamp")).withWatermark("_arrived", within)
    return timed.dropDuplicatesWithinWatermark(["entry_id"]).drop("_arrived")


def ingest_ledger(spark: SparkSession, landing: str, codes: Codebook, fact_dir: str, checkpoint: str,
                  max_files: int | None = None, repeats_within: str | None = None):
    """Append conformed postings to the ledger fact, partitioned by month.

    With ``repeats_within`` ("7 days") a posting that is exported again within
    that time is left out, also after a restart.
    The file sink commits each micro-batch with its offsets, so a restart
    after a stop neither loses nor repeats a posting.  Late postings are
    appended like any other; their month comes from the booking date.
    Runs until the landing folder is drained and returns the finished query.
    """
    postings = _stream(spark, landing, schemas.GL_POSTINGS, max_files)
    if repeats_within:
        postings = without_repeats(postings, repeats_within)
    facts = conform.conform_ledger(postings, codes)
    query = (facts.writeStream.format("parquet").option("path", fact_dir)
             .option("checkpointLocation", checkpoint).partitionBy("month_key")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return query


TOTALS_TABLE = "ledger_totals"


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals of the last micro-batch of ``stream_ledger_totals``."""
    return sinks.read_published(spark, out_dir, TOTALS_TABLE, schemas.LEDGER_TOTALS)


def stream_ledger_totals(spark: SparkSession, landing: str, codes: Codebook, out_dir: str, checkpoint: str,
                         max_files: int | None = None):
    """Keep running totals per (booking month, line, area) current as postings arrive.

    No watermark: a late posting updates its own booking month whatever its
    delay.  The totals live in the stream's state (months x lines x areas,
    small at any volume).  Each micro-batch publishes all of them with one
    commit, so a reader always finds a whole table (``read_totals``), and a
    batch replayed after a restart publishes the same again.
    """
    postings = _stream(spark, landing, schemas.GL_POSTINGS, max_files)
    facts = conform.conform_ledger(postings, codes)
    totals = ledger_movements(facts)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch)
        months = [r[0] for r in rows.select("month_key").distinct().collect()]
        sinks.publish({TOTALS_TABLE: rows}, out_dir, months)
        sinks.clean_up(spark, out_dir, {TOTALS_TABLE: schemas.LEDGER_TOTALS})

    query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _matches_schema(spark: SparkSession, path: str, schema) -> bool:
    """Whether the file's own columns are those of ``schema``, by name, order and type."""
    found = spark.read.parquet(path).schema
    return [(f.name, f.dataType) for f in found.fields] == [(f.name, f.dataType) for f in schema.fields]


def _content_digests(spark: SparkSession, files: list) -> dict:
    """A digest of the rows of each sheet, whatever their order and the file's name."""
    rows = spark.read.schema(schemas.LOAN_SHEET).parquet(*files)
    row = F.xxhash64(*schemas.LOAN_SHEET.fieldNames())
    digests = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.sha2(F.concat_ws(",", F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))), 256).alias("digest"))
    return {r.file: r.digest for r in digests.collect()}


DELIVERIES = "batch_id long, file string, outcome string, digest string"


def ingest_loans(spark: SparkSession, landing: str, codes: Codebook, fact_dir: str, checkpoint: str,
                 deliveries_dir: str, max_files: int = 8):
    """Append conformed loan sheets to the loan fact, each sheet once.

    The stream lists the landed files without reading their rows, ``max_files`` at
    a time.  A file whose columns differ from the nine of a sheet in name, order
    or type is rejected and the stream goes on.  A sheet with the same rows as
    an earlier one is a second delivery, whatever its name, and is skipped.
    ``deliveries_dir`` records each file's outcome: ingested, rejected or repeated.

    A batch writes to folders named by its id with overwrite, so a batch
    replayed after a crash replaces its own output and the fact holds every
    source row exactly once.
    """
    landed = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length long, content binary")
              .option("maxFilesPerTrigger", max_files).option("pathGlobFilter", "*.parquet").load(landing).select("path"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        files = sorted(r[0] for r in batch.collect())  # at most max_files
        good = [f for f in files if _matches_schema(spark, f, schemas.LOAN_SHEET)]
        digests = _content_digests(spark, good) if good else {}
        known = set()
        if batch_id:
            earlier = spark.read.schema(DELIVERIES).parquet(deliveries_dir)
            known = {r[0] for r in earlier.where((F.col("batch_id") < batch_id) & F.col("digest").isin(
                list(digests.values()))).select("digest").distinct().collect()}
        outcomes, new = [], []
        for file in files:
            digest = digests.get(file)
            outcome = "rejected" if file not in good else "repeated" if digest in known else "ingested"
            if outcome == "ingested":
                new.append(file)
                known.add(digest)
            outcomes.append((batch_id, file, outcome, digest))
        if new:
            sheets = spark.read.schema(schemas.LOAN_SHEET).parquet(*new)
            conform.conform_loans(sheets, codes).write.mode("overwrite").partitionBy("month_key").parquet(
                f"{fact_dir}/ingest_batch={batch_id}")
        spark.createDataFrame(outcomes, DELIVERIES).write.mode("overwrite").parquet(f"{deliveries_dir}/batch={batch_id}")

    query = (landed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_loan_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The loan fact as written by ``ingest_loans``, in the fact's column order."""
    return spark.read.parquet(fact_dir).select(*conform.LOAN_FACT_COLUMNS)


FIGURE = ("month_key", "funding_id", "area_key")
FIGURES = "month_key int, funding_id int, area_key int, closed decimal(38,2), late decimal(38,2), alerted boolean"
ALERTS = ("month_key int, funding_id int, area_key int, alert_at timestamp_ntz, closed_amount decimal(38,2), "
          "moved decimal(38,2)")


def moved_figures(ledger: DataFrame, known: DataFrame, months: list, limit: Decimal, shift_years: int,
                  grace_days: int) -> tuple[DataFrame, DataFrame]:
    """(figures, alerts) after the postings of ``ledger``, which arrived after those behind ``known`` (``FIGURES``).

    A figure is the cumulative amount of a report month, line and area.  It
    stands when the month closes; what arrives later moves it.  Only late
    postings are put in order.
    """
    closes = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(first_day_after(m, shift_years, grace_days))
                                .cast("timestamp_ntz").alias("at")) for m in sorted(set(months))])
    concerned = F.filter(closes, lambda c: c["month"] >= F.col("month_key"))
    spread = ledger.where(F.col("funding_id") > 0).withColumn("close", F.explode(concerned))
    late_at = F.when(F.col("posted_at") >= F.col("close.at"), F.col("posted_at"))
    arrived = spread.groupBy(F.col("close.month").alias("month_key"), "funding_id", "area_key", late_at.alias("late_at")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("amount"))
    arrived = materialize(arrived)
    is_late = F.col("late_at").isNotNull()
    zero = F.lit(0).cast(MONEY_SUM)
    new = arrived.select(*FIGURE, F.when(is_late, zero).otherwise(F.col("amount")).alias("closed"),
                         F.when(is_late, F.col("amount")).otherwise(zero).alias("late"), F.lit(False).alias("alerted"))
    figures = known.unionByName(new).groupBy(*FIGURE).agg(
        F.sum("closed").cast(MONEY_SUM).alias("closed"), F.sum("late").cast(MONEY_SUM).alias("late"),
        F.max("alerted").alias("alerted"))
    before = known.select(*FIGURE, F.lit(None).cast("timestamp_ntz").alias("late_at"), F.col("late").alias("amount"))
    so_far = Window.partitionBy(*FIGURE).orderBy(F.col("late_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    moved = arrived.where(is_late).unionByName(before).withColumn("moved", F.sum("amount").over(so_far).cast(MONEY_SUM))
    first = moved.where(is_late & (F.abs("moved") > F.lit(limit))).groupBy(*FIGURE).agg(
        F.min(F.struct("late_at", "moved")).alias("first"))
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"m.{c}")) for c in FIGURE]
    joined = figures.alias("f").join(first.alias("m"), same, "left")
    joined = materialize(joined.select("f.*", "m.first"))
    alerts = joined.where(F.col("first").isNotNull() & ~F.col("alerted")).select(
        *FIGURE, F.col("first.late_at").alias("alert_at"), F.col("closed").alias("closed_amount"), "first.moved")
    return joined.select(*FIGURE, "closed", "late", (F.col("alerted") | F.col("first").isNotNull()).alias("alerted")), alerts


def stream_alerts(spark: SparkSession, landing: str, codes: Codebook, out_dir: str, checkpoint: str, months: list,
                  limit: Decimal = Decimal(100_000), shift_years: int = DEFAULT_SHIFT_YEARS, grace_days: int = 5,
                  repeats_within: str = "7 days"):
    """Alert once for each closed figure that late postings move by more than ``limit``, up or down.

    Postings must land in the order of ``posted_at``.  Every micro-batch writes
    the figures and its alerts to folders named by its id, starting from the
    figures of the batch before.  A batch replayed after a stop therefore writes
    the same again, and no alert is lost or repeated.  Read them with ``read_alerts``.
    """
    postings = without_repeats(_stream(spark, landing, schemas.GL_POSTINGS, None), repeats_within)

    def publish(batch: DataFrame, batch_id: int) -> None:
        earlier = [int(name.partition("=")[2]) for name, _ in storage.entries(spark, f"{out_dir}/figures")]
        last = max((n for n in earlier if n < batch_id), default=None)
        known = (spark.createDataFrame([], FIGURES) if last is None
                 else spark.read.schema(FIGURES).parquet(f"{out_dir}/figures/batch={last}"))
        ledger = conform.conform_ledger(batch, codes, shift_years, keep=("posted_at",))
        figures, alerts = moved_figures(ledger, known, months, limit, shift_years, grace_days)
        alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
        figures.write.mode("overwrite").parquet(f"{out_dir}/figures/batch={batch_id}")

    query = (postings.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert so far."""
    return spark.read.schema(ALERTS).parquet(f"{out_dir}/alerts").select(*StructType.fromDDL(ALERTS).fieldNames())
