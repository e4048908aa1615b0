"""Saved JSON files read straight from storage.

``read_page_files`` reads every matching file whole (one row per file, as the
``snapshot_files`` table holds them) so the same parsing rules apply: an
optional byte order mark, a JSON array of pages, error pages without a
ranking, and truncated files set aside instead of failing the job.  Files are
read in parallel, one task per file at most, never through the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_page_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows (file_name, saved_at, body) for the given files, folders or globs."""
    raw = spark.read.text(paths, wholetext=True)
    meta = F.col("_metadata")
    return raw.select(
        F.element_at(F.split(meta.getField("file_path"), "/"), -1).alias("file_name"),
        meta.getField("file_modification_time").alias("saved_at"),
        F.col("value").alias("body"),
    )


def dated_paths(folder: str, dates: list[str], pattern: str = "ranking_{date}*.json") -> list[str]:
    """Glob patterns selecting the files of the given dates in ``folder``."""
    return [os.path.join(folder, pattern.format(date=d)) for d in dates]
