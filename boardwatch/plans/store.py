"""Where jobs keep the tables they write: versions of stored tables, checkpoints and published results.

The root folder is, in order: the ``boardwatch.work.dir`` setting, Spark's
``spark.checkpoint.dir`` (a shared folder on a cluster), or, for a local
master only, a new temporary folder of the session.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boardwatch.checkpoints import work_root


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts."""
    return os.path.join(work_root(spark), "checkpoints")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's FileSystem (works for any store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables in ``folder`` whose write was completed."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [status.getPath().getParent().getName() for status in found or []]


def date_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """The date folders of a written table, by date."""
    dates = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "date=*")
    found = dates.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(dates)
    paths = [status.getPath().toString() for status in found or []]
    return {path.rsplit("date=", 1)[1]: path for path in paths}


def merged_table(spark: SparkSession, folder: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Write ``merge(stored)`` as the next version of the table kept in ``folder`` and return it, read back.

    ``stored`` is the last finished version, None at first.  Each version has a
    folder of its own, so a stopped run leaves the table as it was.
    """
    versions = sorted(finished_tables(spark, folder))
    stored = spark.read.parquet(os.path.join(folder, versions[-1])) if versions else None
    number = int(versions[-1].split("-")[0]) + 1 if versions else 1
    path = os.path.join(folder, f"{number:08d}-{uuid.uuid4().hex[:12]}")
    merge(stored).write.parquet(path)
    return spark.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's checkpoint folder; set one under the work root only if none is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "lineage"))
