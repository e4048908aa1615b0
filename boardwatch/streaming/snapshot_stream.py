"""Streaming snapshot ingest with upserts, class counts and band-entry alerts.

Landed pages arrive as Parquet files in a landing folder (in fetch order, late
pages included).  Each micro-batch writes only folders of its own, named by its
batch id:

1. the entries it sets aside (without a name, world or readable date);
2. the preferred copies per (date, world_name, character_name) of every date it
   touched, together with the preference columns: its own copies merged with
   those stored before, as in the batch ingest, so the result does not depend on
   how pages are grouped into batches.  The day after a touched date is written
   again too, as each row carries the character's level of the day before;
3. tables derived from these rows: class counts per (date, world_name, class)
   and band-entry alerts per character and day.

Readers take a date from the last batch that wrote it.  One shuffle by character
serves all of a batch's tables, and reading the snapshot needs none.

Nothing written before is changed, so a crash at any point loses nothing, and a
replayed batch overwrites its own folders only.  Every ``compact_every`` batches
the copies are gathered in a new folder; batches up to it are no longer read and
may be removed by the storage's own retention.  Batch ids come from the
streaming checkpoint, so a folder of tables belongs to one checkpoint.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardwatch import schemas
from boardwatch.config import DEFAULT_SETTINGS, Settings
from boardwatch.functions.columns import band_entry_crossing, effective_class
from boardwatch.operators import snapshot as S
from boardwatch.operators.pairs import with_previous_day
from boardwatch.plans import store
from boardwatch.sources import pages as P

COUNTS = "date date, world_name string, class string, characters bigint"
ALERTS = ("date date, world_name string, character_name string, status_change string, "
          "prev_level bigint, character_level bigint")
STATE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("world_name", T.StringType()),
        T.StructField("character_name", T.StringType()),
        T.StructField(
            "best",
            T.StructType(
                [
                    T.StructField("p_date_match", T.BooleanType()),
                    T.StructField("p_time", T.TimestampType()),
                    T.StructField("p_rank", T.LongType()),
                    T.StructField("p_fetch", T.LongType()),
                    T.StructField("p_file", T.StringType()),
                    T.StructField("p_page", T.IntegerType()),
                    T.StructField("p_pos", T.IntegerType()),
                ]
                + [schemas.ENTRY[name] for name in S.VALUE_FIELDS]
            ),
        ),
        T.StructField("prev_level", T.LongType()),
    ]
)


def read_page_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Landed pages as a stream of Parquet files, oldest files first.

    Each batch works out the derived tables of its dates anew, so a batch should
    take all files that land together.
    """
    return (
        spark.readStream.schema(schemas.RANK_PAGES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def _write(df: DataFrame, path: str) -> None:
    """Write a batch's own folder, one sub-folder per date, from where the rows are: they are not shuffled for it."""
    df.write.mode("overwrite").partitionBy("date").parquet(path)


def _with_previous_level(copies: DataFrame) -> DataFrame:
    """Preferred copies with the character's level of the day before."""
    level = "character_level"
    found = with_previous_day(copies.withColumn(level, F.col("best").getField(level)), [level])
    return found.withColumnRenamed(f"prev_{level}", "prev_level").select(*STATE.names)


class SnapshotStream:
    """Tables maintained by the streaming ingest under one folder."""

    def __init__(self, spark: SparkSession, out_dir: str, settings: Settings = DEFAULT_SETTINGS, compact_every: int = 100):
        self.spark = spark
        self.settings = settings
        self.compact_every = compact_every
        self.copies_path = os.path.join(out_dir, "copies")
        self.merged_path = os.path.join(out_dir, "merged")
        self.quarantine_path = os.path.join(out_dir, "quarantine")
        self.counts_path = os.path.join(out_dir, "class_counts")
        self.alerts_path = os.path.join(out_dir, "band_entry_alerts")

    def process_batch(self, pages: DataFrame, batch_id: int) -> None:
        own = f"batch={batch_id}"
        entries = P.page_entries(pages)
        seen = Observation()
        S.with_reason(entries).select(
            "source_date", "reason", "fetch_id", "entry_index", "date", "world_name", "character_name"
        ).observe(seen, F.collect_set(F.when(F.col("reason").isNull(), F.col("date"))).alias("dates")).where(
            F.col("reason").isNotNull()
        ).write.mode("overwrite").parquet(os.path.join(self.quarantine_path, own))

        if dates := seen.get["dates"]:
            near = self.spark.range(1).select(F.explode(F.array(*map(F.lit, dates))).alias("date")).select(
                *[F.date_add(F.col("date").cast("date"), n).cast("string") for n in (0, 1, -1)]).collect()
            touched = {day for on, after, _ in near for day in (on, after)}
            self._write_tables(entries, touched, touched | {before for _, _, before in near}, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            _write(self._copies(self._copy_folders(batch_id, batch_id + 1)), os.path.join(self.merged_path, f"upto={batch_id}"))

    def _write_tables(self, entries: DataFrame, touched: set[str], near: set[str], batch_id: int) -> None:
        """The tables of the ``touched`` dates; ``near`` has the days before them as well."""
        own = f"batch={batch_id}"
        copies = entries.transform(S.good_entries).transform(S.candidates)
        stored = {date: path for date, path in self._copy_folders(batch_id, batch_id).items() if date in near}
        if stored:
            copies = copies.unionByName(self._copies(stored).drop("prev_level"))
        rows = copies.transform(S.preferred).transform(_with_previous_level)
        path = os.path.join(self.copies_path, own)
        _write(rows.where(F.col("date").cast("string").isin(*touched)), path)

        written = self.spark.read.schema(STATE).parquet(path)
        level = F.col("best").getField("character_level")
        of_class = effective_class(*[F.col("best").getField(c) for c in ("class_name", "sub_class_name")])
        counts = written.groupBy("date", "world_name", of_class.alias("class")).agg(F.count(F.lit(1)).alias("characters"))
        _write(counts, os.path.join(self.counts_path, own))
        alerts = written.select(
            "date", "world_name", "character_name", band_entry_crossing("prev_level", level, self.settings).alias("status_change"),
            "prev_level", level.alias("character_level"),
        ).where(F.col("status_change") != self.settings.stay_label)
        # One marker row per touched date, so that an alert that no longer holds
        # disappears even when its date ends up with no alert at all.
        markers = self.spark.range(1).select(F.explode(F.array(*[F.lit(d).cast("date") for d in sorted(touched)])).alias("date"))
        _write(alerts.unionByName(markers, allowMissingColumns=True).hint("rebalance", "date"), os.path.join(self.alerts_path, own))

    def _copy_folders(self, merges_before: int, batches_before: int) -> dict[str, str]:
        """The folder that holds each date: of the last batch that wrote it, or else of the last merge; only finished ones."""
        def finished(path: str, before: int) -> list[int]:
            numbers = (int(name.split("=")[1]) for name in store.finished_tables(self.spark, path))
            return sorted(n for n in numbers if n < before)

        merges = finished(self.merged_path, merges_before)[-1:]
        folders = [os.path.join(self.merged_path, f"upto={n}") for n in merges]
        folders += [os.path.join(self.copies_path, f"batch={n}") for n in finished(self.copies_path, batches_before) if not merges or n > merges[0]]
        return {date: path for folder in folders for date, path in store.date_folders(self.spark, folder).items()}

    def _copies(self, folders: dict[str, str]) -> DataFrame:
        """Stored copies of the dates in ``folders``."""
        copies = None
        for root, kind in ((self.copies_path, "batch="), (self.merged_path, "upto=")):
            if paths := [path for path in folders.values() if path.split("/")[-2].startswith(kind)]:
                found = self.spark.read.schema(STATE).option("basePath", root).parquet(*paths).select(*STATE.names)
                copies = found if copies is None else copies.unionByName(found)
        return self.spark.createDataFrame([], STATE) if copies is None else copies

    def snapshot(self) -> DataFrame:
        """The snapshot over all batches."""
        return S.snapshot_rows(self._copies(self._copy_folders(sys.maxsize, sys.maxsize)))

    def _latest(self, path: str, schema: str) -> DataFrame:
        """Each date's rows of the last batch that wrote it."""
        if not store.path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(path)
        last = rows.groupBy("date").agg(F.max("batch").alias("batch"))
        return rows.join(last, ["date", "batch"]).select(*T.StructType.fromDDL(schema).names)

    def class_counts(self) -> DataFrame:
        return self._latest(self.counts_path, COUNTS)

    def alerts(self) -> DataFrame:
        return self._latest(self.alerts_path, ALERTS).where(F.col("character_name").isNotNull())

    # -- running ------------------------------------------------------------------
    def run(self, landing_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1, available_now: bool = True):
        """Start the stream; with ``available_now`` process what has landed and stop."""
        stream = read_page_stream(self.spark, landing_dir, max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query
