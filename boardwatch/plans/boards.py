"""Publishing of daily results board by board, each only once its pages were collected in full.

A board is one world's leaderboard of one date. Every run writes the rows of the
boards that have become complete to folders of its own, and lists these boards
last: rows of a stopped run are never read, and the next run writes them again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.plans.publish import MODEL_TABLES, build_models
from boardwatch.plans.store import finished_tables

#: Result tables that need only the board itself; the others also need the world's board of the day before.
ONE_DAY_TABLES = ("class_distribution", "class_trace")
BOARD = ["table_name", "date", "world_name"]
LIST_SCHEMA = "table_name string, date date, world_name string, rows bigint"


def _lists(spark: SparkSession, out_dir: str) -> list[str]:
    return sorted(finished_tables(spark, os.path.join(out_dir, "boards")))


def published_boards(spark: SparkSession, out_dir: str) -> DataFrame:
    """Boards published so far in each result table, and the number of their rows."""
    paths = [os.path.join(out_dir, "boards", run) for run in _lists(spark, out_dir)]
    return spark.read.schema(LIST_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LIST_SCHEMA)


def published_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The rows of a result table that were published so far."""
    root = os.path.join(out_dir, table)
    return spark.read.option("basePath", root).parquet(*[os.path.join(root, run) for run in _lists(spark, out_dir)]).drop("run")


def publish_complete_boards(spark: SparkSession, boards: DataFrame, snapshot: DataFrame, pairs: DataFrame, curve: DataFrame,
                            out_dir: str) -> DataFrame:
    """Write the result tables of all boards that are complete and not yet published; returns every board's state.

    ``boards`` tells of each date and world the missing pages, and whether the
    world's board of the day before is complete.
    """
    ready = F.col("missing_pages") == 0
    tables = F.explode(F.array(*map(F.lit, MODEL_TABLES))).alias("table_name")
    states = boards.select("*", tables).select(
        *BOARD, "missing_pages", (ready & (F.col("table_name").isin(*ONE_DAY_TABLES) | F.col("previous_complete"))).alias("published"))
    due = states.where("published").join(published_boards(spark, out_dir), BOARD, "left_anti").select(*BOARD).persist()
    dates = sorted(r["date"] for r in due.select("date").distinct().collect())
    if dates:
        run = f"run={len(_lists(spark, out_dir)) + 1:08d}-{uuid.uuid4().hex[:12]}"
        models = build_models(snapshot.where(F.col("date").isin(dates)), curve, dates[0], dates[-1], pairs=pairs.where(F.col("date").isin(dates)))
        written = []
        for name, rows in models.items():
            path = os.path.join(out_dir, name, run)
            mine = due.where(F.col("table_name") == name).select("date", "world_name")
            rows.join(mine, ["date", "world_name"], "left_semi").select(rows.columns).write.partitionBy("date").option("compression", "zstd").parquet(path)
            stored = spark.read.schema(rows.schema).parquet(path)
            written.append(stored.groupBy(F.lit(name).alias("table_name"), "date", "world_name").agg(F.count("*").alias("rows")))
        counts = written[0]
        for more in written[1:]:
            counts = counts.union(more)
        due.join(counts, BOARD, "left").select(*BOARD, F.coalesce("rows", F.lit(0)).alias("rows")).write.parquet(os.path.join(out_dir, "boards", run))
    due.unpersist()
    held = states.join(published_boards(spark, out_dir), BOARD, "left")
    return held.select(*BOARD, "missing_pages", "published", F.when(F.col("published"), F.coalesce("rows", F.lit(0))).otherwise(0).alias("rows"))
