"""Page archives: landed pages and saved files merged into JSON-lines units.

Every page becomes one record, duplicates kept: a page fetched twice, or
repeated inside a merged file, gives two records.  Each record carries its
provenance and the page itself (``ranking`` and ``error``), so a snapshot built
from ``archive_entries`` equals the direct one.  Files that do not parse
give no records and are listed by ``sources.pages.unreadable_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardwatch import schemas
from boardwatch.functions.columns import length_or_zero
from boardwatch.sources import pages as P

# World name inside a file name: ranking_<date>[_<date>]_<world>_<first page>.json
FILE_WORLD = r"^ranking_(?:\d{4}-\d{2}-\d{2}_)+(.+)_\d+\.json$"

# Keeps the microseconds, which decide between copies.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: Pages in one archive file, at most.
PAGES_PER_FILE = 5000

ARCHIVE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("page_index", T.IntegerType()),
        T.StructField("world_name", T.StringType()),
        T.StructField("page_date", T.StringType()),
        T.StructField("source_dates", T.ArrayType(T.StringType())),
        T.StructField("source_time", T.TimestampType()),
        T.StructField("ranking", T.ArrayType(schemas.ENTRY)),
        T.StructField("error", schemas.ERROR),
    ]
)


def all_pages(rank_pages: DataFrame, snapshot_files: DataFrame) -> DataFrame:
    """One row per page of both sources, in the archive layout."""
    fetched = rank_pages.select(
        F.concat(F.lit("fetch:"), F.col("fetch_id").cast("string")).alias("source"),
        F.lit(0).alias("page_index"),
        "world_name",
        F.col("file_date").alias("page_date"),
        F.array("file_date").alias("source_dates"),
        F.col("fetched_at").alias("source_time"),
        "ranking",
        "error",
    )
    files = P.file_pages(snapshot_files).select(
        F.concat(F.lit("file:"), F.col("file_name")).alias("source"),
        F.col("page_index").cast("int"),
        F.regexp_extract("file_name", FILE_WORLD, 1).alias("world_name"),
        F.get("source_dates", F.lit(0)).alias("page_date"),
        "source_dates",
        F.col("saved_at").alias("source_time"),
        F.col("page.ranking").alias("ranking"),
        F.col("page.error").alias("error"),
    )
    return fetched.unionByName(files)


def page_index(pages: DataFrame) -> DataFrame:
    """source, page_index, n_entries (0 when empty or absent) and has_ranking."""
    return pages.select(
        "source",
        "page_index",
        length_or_zero("ranking").cast("int").alias("n_entries"),
        F.col("ranking").isNotNull().alias("has_ranking"),
    )


def write_archive(pages: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write pages as gzipped JSON lines (UTF-8, text unescaped), optionally one folder per unit.

    A compressed file is read by one task, so each holds a bounded number of pages.

    By default an existing archive at ``path`` is an error rather than replaced.
    """
    if partition_by:
        writer = pages.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    else:
        writer = pages.write
    writer.mode(mode).option("timestampFormat", TIME_FORMAT).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).json(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive back (JSON lines, one page per line; no multi-line mode)."""
    return spark.read.schema(ARCHIVE).option("mode", "FAILFAST").option("timestampFormat", TIME_FORMAT).json(path)


def archive_entries(archive: DataFrame) -> DataFrame:
    """Raw entries of an archive, with the columns of ``sources.pages.raw_entries``."""
    fetched = F.col("source").startswith("fetch:")
    return archive.select("*", F.posexplode("ranking").alias("entry_index", "e")).select(
        *[F.col("e").getField(name).alias(name) for name in P.ENTRY_FIELDS],
        F.when(fetched, "fetch").otherwise("file").alias("source_kind"),
        F.when(fetched, F.substr("source", F.lit(7)).try_cast("long")).alias("fetch_id"),
        F.when(~fetched, F.substr("source", F.lit(6))).alias("file_name"),
        "source_time",
        F.col("page_date").alias("source_date"),
        "source_dates",
        "page_index",
        "entry_index",
    )


def period_summary(pages: DataFrame, unit: str = "week") -> DataFrame:
    """Pages, entries and error pages per (period_start, world_name)."""
    if unit not in ("week", "month"):
        raise ValueError("unit must be 'week' or 'month'")
    start = F.date_trunc(unit, F.col("page_date").try_cast("date")).cast("date")
    return pages.withColumn("period_start", start).groupBy("period_start", "world_name").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(length_or_zero("ranking")).cast("long").alias("entries"),
        F.count_if(F.col("ranking").isNull()).alias("error_pages"),
    )


def with_period(pages: DataFrame, unit: str = "week") -> DataFrame:
    return pages.withColumn("period_start", F.date_trunc(unit, F.col("page_date").try_cast("date")).cast("date"))
