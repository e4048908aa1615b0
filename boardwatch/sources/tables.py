"""Typed readers for the landed Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet``.  Reading with the fixed
schema lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from boardwatch import schemas

_SCHEMAS = {
    "rank_pages": schemas.RANK_PAGES,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "page_fetches": schemas.PAGE_FETCHES,
    "level_curve": schemas.LEVEL_CURVE,
    "guild_memberships": schemas.GUILD_MEMBERSHIPS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, files: list[str] | None = None) -> DataFrame:
    """Read one landed table, or only the given files of it, with its declared schema."""
    reader = spark.read.schema(_SCHEMAS[name])
    if files is None:
        return reader.parquet(table_path(tables_dir, name))
    return reader.option("basePath", tables_dir).parquet(*files) if files else spark.createDataFrame([], _SCHEMAS[name])


def rank_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rank_pages")


def snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_files")


def page_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_fetches")


def level_curve_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "level_curve")


def guild_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "guild_memberships")
