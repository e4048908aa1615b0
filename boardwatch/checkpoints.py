"""The shared folder of a session, and checkpoints in it.

A checkpoint cuts a table's lineage: what follows reads the written rows, from
any executor, and a lost one recomputes nothing before them.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "boardwatch.work.dir"


def work_root(spark: SparkSession) -> str:
    """Folder for tables that jobs write themselves: boardwatch.work.dir, or else spark.checkpoint.dir.

    Both are unset only in trial runs on one machine; these get a new folder for
    the session. On a cluster one of them must be set.
    """
    for key in (WORK_DIR_CONF, "spark.checkpoint.dir"):
        if value := spark.conf.get(key, None):
            return value
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    spark.conf.set(WORK_DIR_CONF, tempfile.mkdtemp(prefix="boardwatch-work-"))
    return spark.conf.get(WORK_DIR_CONF)


def written(df: DataFrame) -> DataFrame:
    """The rows of `df`, written once as Parquet to the shared folder, for results that read them several times."""
    path = os.path.join(work_root(df.sparkSession), "checkpoints", "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of `df`, written once to the session's checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(os.path.join(work_root(df.sparkSession), "checkpoints", "lineage"))
    return df.checkpoint(eager=True)
