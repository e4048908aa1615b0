"""The snapshot table: one row per (date, world_name, character_name).

Raw entries carry duplicates (pages fetched twice, boards shifting while paging,
merged archives) and a few entries without a date, name or world, or whose date
is no calendar date.  The snapshot
quarantines the latter and keeps one entry per key, preferring in order:

1. an entry whose date is one of its source's dates (file_date or a date in
   the file name) over a stale one;
2. the latest fetched_at / saved_at;
3. the lowest board position (``ranking``);
4. the largest fetch_id, then the greatest file name;
5. the last position in the source.

The choice is one ``max(struct(preference..., entry...))`` per key after a single
shuffle by character, so hot worlds or classes cannot pile up in one task, and
what follows a character from day to day needs no further shuffle.  Few
keys have copies: merging them before the shuffle would sort all entries of a
large file, on disk, and hardly save any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.columns import effective_class
from boardwatch.schemas import SNAPSHOT_COLUMNS
from boardwatch.sources import pages as P

KEY = ["date", "world_name", "character_name"]

# Reasons an entry is set aside, each with the expression that is then NULL, checked in this order.
QUARANTINE_RULES = (
    ("null_date", "date"),
    ("null_name", "character_name"),
    ("null_world", "world_name"),
    ("unreadable_date", "try_cast(date AS DATE)"),
)

VALUE_FIELDS = [
    "ranking",
    "character_level",
    "character_exp",
    "class_name",
    "sub_class_name",
    "character_popularity",
    "character_guildname",
]


def quarantine_reason() -> Column:
    return F.coalesce(*[F.when(F.expr(value).isNull(), F.lit(reason)) for reason, value in QUARANTINE_RULES])


def with_reason(entries: DataFrame) -> DataFrame:
    """Raw entries with ``reason`` set for quarantined ones, NULL for good ones."""
    return entries.withColumn("reason", quarantine_reason())


def good_entries(entries: DataFrame) -> DataFrame:
    """Entries that pass quarantine, with ``date`` as a DATE."""
    dated = entries.withColumn("date_text", F.col("date")).withColumn("date", F.col("date").try_cast("date"))
    return dated.where(F.col("date").isNotNull() & F.col("character_name").isNotNull() & F.col("world_name").isNotNull())


def quarantined_entries(entries: DataFrame) -> DataFrame:
    """Entries set aside by the snapshot, with their reason and source."""
    return with_reason(entries).where(F.col("reason").isNotNull())


def _preference() -> list[Column]:
    return [
        F.array_contains("source_dates", F.col("date_text")).alias("p_date_match"),
        F.col("source_time").alias("p_time"),
        (-F.col("ranking")).alias("p_rank"),
        F.col("fetch_id").alias("p_fetch"),
        F.col("file_name").alias("p_file"),
        F.col("page_index").alias("p_page"),
        F.col("entry_index").alias("p_pos"),
    ]


def candidates(entries: DataFrame) -> DataFrame:
    """Good entries as their key and ``best``, which orders the copies of a key by preference."""
    return entries.select(*KEY, F.struct(*_preference(), *[F.col(c) for c in VALUE_FIELDS]).alias("best"))


def preferred(copies: DataFrame) -> DataFrame:
    """The preferred copy of each key.  Merging parts first, in any grouping, gives the same rows."""
    character = ["world_name", "character_name"]
    return copies.repartition(*character).groupBy(*character, "date").agg(F.max("best").alias("best")).select(*KEY, "best")


def snapshot_rows(best: DataFrame) -> DataFrame:
    """Preferred copies as snapshot rows."""
    out = best.select(*KEY, *[F.col("best").getField(c).alias(c) for c in VALUE_FIELDS])
    return out.withColumn("class", effective_class()).select(*SNAPSHOT_COLUMNS)


def deduplicate(entries: DataFrame) -> DataFrame:
    """Keep one preferred entry per key from good entries (see module doc)."""
    return entries.transform(candidates).transform(preferred).transform(snapshot_rows)


def build_snapshot(rank_pages: DataFrame, snapshot_files: DataFrame | None = None) -> DataFrame:
    """Snapshot rows from landed pages and (optionally) saved files."""
    return deduplicate(good_entries(P.raw_entries(rank_pages, snapshot_files)))


def build_snapshot_range(rank_pages: DataFrame, snapshot_files: DataFrame | None, start, end) -> DataFrame:
    """Snapshot rows dated [start, end], reading only the raw data that can hold them.

    An entry dated D sits on a page collected for D or, when stale, for any
    later day, so pages are filtered on file_date from start on (pushed into the
    Parquet scan); files are kept when a date in their name is not before it.
    Every copy of a key in the range is among the rows read, so the preferred
    copy is the same as in a full build.
    """
    import datetime as dt

    start = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    end = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
    pages = rank_pages.where(F.col("file_date") >= start.isoformat())
    files = None
    if snapshot_files is not None:
        names = P.file_dates(F.col("file_name"))
        files = snapshot_files.where(F.exists(names, lambda d: d >= start.isoformat()))
    snap = build_snapshot(pages, files)
    return snap.where(F.col("date").between(F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date")))


def write_snapshot(snapshot: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the snapshot partitioned by date; a rerun replaces only its dates.

    Dynamic partition overwrite rewrites exactly the date partitions present in
    ``snapshot`` and leaves every other date untouched, so reruns and late
    corrections are idempotent.  Large dates are written by several tasks.
    """
    (
        snapshot.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .format(fmt)
        .save(path)
    )


def read_snapshot(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read a written snapshot, pruning date partitions to [start, end]."""
    from boardwatch.schemas import SNAPSHOT

    df = spark.read.schema(SNAPSHOT).parquet(path)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end).cast("date"))
    return df.select(*SNAPSHOT_COLUMNS)


def quarantine_report(entries: DataFrame) -> DataFrame:
    """Quarantined entries per collection date and reason."""
    q = quarantined_entries(entries)
    return q.groupBy(F.col("source_date").try_cast("date").alias("source_date"), "reason").agg(
        F.count(F.lit(1)).alias("entries")
    )


def duplicate_entries(entries: DataFrame) -> DataFrame:
    """Keys listed more than once among good raw entries, and whether copies agree.

    Two aggregations instead of distinct counts: per (key, source page) the
    copies and the smallest and largest entry, then per key.  Copies agree
    exactly when the smallest and largest entry are equal (NULL fields compare
    equal).  Both follow one shuffle of the raw entries by key.
    """
    good = good_entries(entries).repartition(*KEY)
    fields = ["date_text", "ranking", "character_name", "world_name", "class_name", "sub_class_name",
              "character_level", "character_exp", "character_popularity", "character_guildname"]
    source = F.when(F.col("source_kind") == "fetch", F.concat(F.lit("fetch:"), F.col("fetch_id").cast("string"))).otherwise(
        F.concat(F.lit("file:"), F.col("file_name"), F.lit("#"), F.col("page_index").cast("string"))
    )
    entry = F.struct(*fields)
    per_source = good.groupBy(*KEY, source.alias("__source")).agg(
        F.count(F.lit(1)).alias("__n"), F.min(entry).alias("__lo"), F.max(entry).alias("__hi")
    )
    per_key = per_source.groupBy(*KEY).agg(
        F.sum("__n").alias("copies"),
        F.count(F.lit(1)).alias("sources"),
        F.min("__lo").alias("__lo"),
        F.max("__hi").alias("__hi"),
    )
    return per_key.where(F.col("copies") >= 2).select(
        *KEY, F.col("copies").cast("long"), F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical"), "sources"
    )
