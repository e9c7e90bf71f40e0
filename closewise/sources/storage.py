"""Folders in whatever store Spark writes to: listing, claiming a name, removing.

All of it goes through Hadoop's file systems, as Spark's own reads and writes do.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def entries(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(name, bytes) of what lies directly in ``folder``, hidden entries left out; none if there is no such folder."""
    path, store = _path(spark, folder)
    if not store.exists(path):
        return []
    found = [(status.getPath().getName(), status.getLen()) for status in store.listStatus(path)]
    return sorted((name, size) for name, size in found if name[0] not in "._")


def claim(spark: SparkSession, written: str, name: str) -> bool:
    """Rename the folder ``written`` to ``name``; False, and nothing done, if ``name`` is taken.

    Atomic wherever renames are, so of two writers only one gets a name.
    """
    jvm, files = spark._jvm, spark._jvm.org.apache.hadoop.fs
    source, target = files.Path(written), files.Path(name)
    context = files.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    strict = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(source, target, strict)
        return True
    except Py4JJavaError as err:
        if "FileAlreadyExistsException" in err.java_exception.getClass().getName():
            return False
        raise


def remove(spark: SparkSession, folder: str) -> None:
    path, store = _path(spark, folder)
    store.delete(path, True)
