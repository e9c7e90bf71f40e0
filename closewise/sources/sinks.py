"""Publishing: whole-table rebuilds, month-partition replacement, numbered commits and the run log.

Tables are Parquet folders.  Monthly tables are partitioned by ``month_key``;
a month is replaced by overwriting its partition, so reruns are idempotent
and other months are untouched.  A month that has no new rows is overwritten
with an empty partition, which clears rows of an earlier publication.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from closewise import schemas
from closewise.functions.lookups import literal_map, map_value
from closewise.sources import storage

COMMITS_TABLE = "commits"


def replace_table(df: DataFrame, target: str, partition_by: tuple = ()) -> None:
    """Rebuild ``target`` completely from ``df``.

    Rows of a partitioned table are dealt by partition first, so that each
    gets few files; a large partition is split again by its size.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(target)
    else:
        df.write.mode("overwrite").parquet(target)


def published_months(spark: SparkSession, target: str) -> list:
    """Month partitions currently in ``target`` (partition metadata only)."""
    try:
        rows = spark.read.parquet(target).select("month_key").distinct().collect()
    except Exception as err:  # a table that does not exist yet has no months
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return []
        raise
    return sorted(r[0] for r in rows if r[0] is not None)


def replace_months(df: DataFrame, target: str, months: list) -> None:
    """Replace the listed months of ``target`` with the rows of ``df`` for them.

    Months with rows are written in one job with dynamic partition overwrite.
    Listed months without rows get an empty partition, so nothing of an
    earlier publication survives.  Other months are untouched.
    """
    months = sorted({int(m) for m in months})
    rows = df.where(F.col("month_key").isin(months))
    present = sorted(r[0] for r in rows.select("month_key").distinct().collect())
    if present:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month_key").parquet(target))
    empty = rows.where(F.lit(False)).drop("month_key")
    for month in months:
        if month not in present:
            empty.write.mode("overwrite").parquet(f"{target.rstrip('/')}/month_key={month}")


def replace_month(df: DataFrame, target: str, month: int) -> None:
    """Replace one month of ``target``; other months are kept."""
    replace_months(df, target, [month])


def replace_through_month(df: DataFrame, target: str, month: int) -> None:
    """Replace every month <= ``month`` of ``target`` and keep later months.

    Months <= ``month`` already published but absent from ``df`` are cleared.
    """
    spark = df.sparkSession
    new = [r[0] for r in df.where(F.col("month_key") <= month).select("month_key").distinct().collect()]
    old = [m for m in published_months(spark, target) if m <= month]
    replace_months(df, target, sorted(set(new) | set(old)))


def append_run_log(spark: SparkSession, target: str, procedure: str, level: str, message: str) -> None:
    """Append one audit row (INFO, WARN or ERROR) to the run log; rows are never updated."""
    row = (str(uuid.uuid4()), procedure, message, level, dt.datetime.now())
    spark.createDataFrame([row], schemas.RUN_LOG).write.mode("append").parquet(target)


# Runs of this process: the only publications that a clean-up deletes.
_OWN_RUNS: set[str] = set()

# A reader may still have the publication before the current one open.
KEPT_PUBLICATIONS = 2
FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class Commit:
    """Where the rows of one month of a published table lie.

    ``number`` orders commits.  ``publication`` is the commit that first
    published these rows; it differs from ``number`` for a copy with fewer files.
    """

    table_name: str
    month_key: int
    publication: int
    run_id: str
    committed_at: dt.datetime
    number: int

    def folder(self, out_dir: str) -> str:
        return f"{out_dir}/{self.table_name}/run_id={self.run_id}/month_key={self.month_key}"


def commits(spark: SparkSession, out_dir: str) -> list[Commit]:
    """Every commit below ``out_dir``, oldest first; a few rows for each close."""
    folder = f"{out_dir}/{COMMITS_TABLE}"
    if not storage.entries(spark, folder):
        return []
    rows = spark.read.schema(StructType([*schemas.COMMITS.fields, StructField("number", LongType())])).parquet(folder)
    return sorted((Commit(**row.asDict()) for row in rows.collect()), key=lambda c: (c.number, c.table_name, c.month_key))


def latest_copies(found: list[Commit]) -> list[Commit]:
    """The last copy of every publication of every table and month."""
    return list({(c.table_name, c.month_key, c.publication): c for c in sorted(found, key=lambda c: c.number)}.values())


def current(found: list[Commit]) -> list[Commit]:
    """The commit that holds for each table and month: the last publication, in its last copy."""
    ordered = sorted(latest_copies(found), key=lambda c: c.publication)
    return list({(c.table_name, c.month_key): c for c in ordered}.values())


def _commit(spark: SparkSession, out_dir: str, run: str, rows: list[tuple], at: dt.datetime) -> int:
    """Make a run visible under the next free commit number.

    ``rows`` are (table, month, publication), where None stands for this commit.
    The rows are written aside and renamed; a writer that finds its number
    taken tries the next one.  No clock is involved.
    """
    folder = f"{out_dir}/{COMMITS_TABLE}"
    while True:
        taken = [int(name.partition("=")[2]) for name, _ in storage.entries(spark, folder)]
        number = max(taken, default=0) + 1
        values = [dict(table_name=table, month_key=int(month), publication=number if of is None else of, run_id=run,
                       committed_at=at) for table, month, of in rows]
        aside = f"{folder}/_new-{uuid.uuid4().hex}"
        # An Arrow table needs no Python worker, which takes longer to start than the rest of the commit.
        spark.createDataFrame(pa.Table.from_pylist(values), schemas.COMMITS).coalesce(1).write.parquet(aside)
        if storage.claim(spark, aside, f"{folder}/number={number:09d}"):
            return number
        storage.remove(spark, aside)


def publish(tables: dict[str, DataFrame], out_dir: str, months: list,
            written: Callable[[str], None] = lambda name: None, at: dt.datetime | None = None) -> int:
    """Replace the months of several tables below ``out_dir`` at one stroke; returns the commit's number.

    Each table's rows go to a folder of this run, which no reader looks at
    yet.  One small file of commit rows then makes all of them visible.  A run
    that stops before leaves every table as it was.  ``written(name)`` is
    called after each table is written.  ``at`` is the time of the publication
    on the ledger's clock, by default now; it does not order publications.
    """
    run = uuid.uuid4().hex
    _OWN_RUNS.add(run)
    for name, rows in tables.items():
        rows.write.partitionBy("month_key").parquet(f"{out_dir}/{name}/run_id={run}")
        written(name)
    spark = next(iter(tables.values())).sparkSession
    return _commit(spark, out_dir, run, [(name, month, None) for name in tables for month in months],
                   at or dt.datetime.now())


def read_commits(spark: SparkSession, out_dir: str, name: str, schema: StructType, wanted: list[Commit]) -> DataFrame:
    """The rows of the ``wanted`` commits of one table, with ``publication``; no other folder is read."""
    folders = {c.folder(out_dir): c for c in wanted if c.table_name == name}
    runs = {c.run_id for c in folders.values()}
    stored = [f"{out_dir}/{name}/run_id={run}/{month}" for run in sorted(runs)
              for month, _ in storage.entries(spark, f"{out_dir}/{name}/run_id={run}")]
    paths = [folder for folder in stored if folder in folders]
    full = StructType([*schema.fields, StructField("run_id", StringType())])
    if not paths:
        return spark.createDataFrame([], schema).withColumn("publication", F.lit(None).cast("long"))
    rows = spark.read.schema(full).option("basePath", f"{out_dir}/{name}").parquet(*paths)
    places = {(c.run_id, c.month_key): c.publication for c in folders.values()}
    publication = literal_map([(f"{run} {month}", number) for (run, month), number in places.items()], "string", "long")
    return rows.select(*schema.fieldNames(), map_value(publication, F.concat_ws(" ", "run_id", "month_key")).alias("publication"))


def read_published(spark: SparkSession, out_dir: str, name: str, schema: StructType) -> DataFrame:
    """A published table: for each month the rows of its last publication."""
    return read_commits(spark, out_dir, name, schema, current(commits(spark, out_dir))).drop("publication")


def _join_files(spark: SparkSession, out_dir: str, table: str, schema: StructType, found: list[Commit]) -> None:
    """Copy the current months of a table that have more files than their size needs, and commit the copy.

    The copy holds the same publication, so readers of either see the same rows.
    """
    needed = {}
    for commit in current(found):
        sizes = [size for _, size in storage.entries(spark, commit.folder(out_dir))] if commit.table_name == table else []
        if len(sizes) > (files := max(1, -(-sum(sizes) // FILE_BYTES))):
            needed[commit] = files
    if not needed:
        return
    run = uuid.uuid4().hex
    _OWN_RUNS.add(run)
    rows = read_commits(spark, out_dir, table, schema, list(needed)).drop("publication")
    files = literal_map([(c.month_key, n) for c, n in needed.items()], "int", "long")
    part = F.pmod(F.xxhash64(*rows.columns), map_value(files, F.col("month_key")))
    rows.repartition("month_key", part).write.partitionBy("month_key").parquet(f"{out_dir}/{table}/run_id={run}")
    at = max(c.committed_at for c in needed)
    _commit(spark, out_dir, run, [(table, c.month_key, c.publication) for c in needed], at)


def clean_up(spark: SparkSession, out_dir: str, tables: dict[str, StructType]) -> list[str]:
    """Delete replaced publications of ``tables`` and join the small files of current ones.

    Each month keeps its last two publications, with every copy of their rows,
    so a reader who opened either finishes.  Only what this process published
    is deleted.  The folders of older ones that are no longer needed are
    returned, for the store's own expiry rules.
    """
    for table, schema in tables.items():
        _join_files(spark, out_dir, table, schema, commits(spark, out_dir))
    found, others = commits(spark, out_dir), []
    publications: dict[tuple, set] = {}
    for commit in found:
        publications.setdefault((commit.table_name, commit.month_key), set()).add(commit.publication)

    def is_kept(commit: Commit) -> bool:
        known = publications[commit.table_name, commit.month_key]
        return commit.table_name not in tables or commit.publication in sorted(known)[-KEPT_PUBLICATIONS:]

    numbers = {commit.number for commit in found if is_kept(commit)}
    for commit in found:
        if is_kept(commit):
            continue
        if commit.run_id not in _OWN_RUNS:
            others.append(commit.folder(out_dir))
            continue
        storage.remove(spark, commit.folder(out_dir))
        if commit.number not in numbers:
            storage.remove(spark, f"{out_dir}/{COMMITS_TABLE}/number={commit.number:09d}")
    return others
