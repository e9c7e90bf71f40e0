"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "closewise",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, submit with the cluster's own master and a shared
    ``spark.checkpoint.dir``; this helper is for local runs and tests.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    Jobs write their published tables and lineage checkpoints below it.  A
    local session without the setting gets a fresh private folder, which is
    then also registered as the checkpoint folder; a cluster session without
    it is refused, since a machine-local folder is not shared.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="closewise-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_folder(spark)}/closewise/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` as Parquet under the shared folder and read it back.

    Used for results that are read many times, so later plans start from the
    stored rows, and the rows survive the loss of any executor.  One job; the
    read is lazy.  The folder lasts as long as the session's JVM, which then
    deletes it.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_one_task(df: DataFrame) -> DataFrame:
    """``df`` for reductions and business tables, whose rows are few whatever the volume.

    One task then groups and joins them without a shuffle or broadcast, each of
    which would cost a Spark job for some hundred rows.
    """
    return df.coalesce(1).hint("merge")


def materialize_small(df: DataFrame) -> DataFrame:
    """``materialize`` for a result of few rows."""
    return in_one_task(materialize(df))
