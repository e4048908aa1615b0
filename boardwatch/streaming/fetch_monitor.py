"""Streaming collector monitor: requests and failures per world in ten-minute windows.

The request log is read as a stream; ``window`` buckets requests into
ten-minute windows aligned to the epoch (so to 00:00 UTC).  Requests may land any
time later, so windows are never closed: the state keeps one small row per window
and world, whatever the number of requests.  In update mode each micro-batch
emits the windows it changed with their full totals, and ``foreachBatch``
replaces those windows in a date-partitioned table, so replays are harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch import schemas
from boardwatch.plans import store

RESULT = "window_start timestamp, world_name string, requests bigint, failures bigint, slowest_ms int, date date"


def window_counts(fetches: DataFrame, minutes: int = 10) -> DataFrame:
    status = F.col("http_status")
    return (
        fetches.groupBy(F.window("requested_at", f"{minutes} minutes").alias("w"), "world_name")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(status.isNull() | (status != 200)).alias("failures"),
            F.max("elapsed_ms").alias("slowest_ms"),
        )
        .select(F.col("w.start").alias("window_start"), "world_name", "requests", "failures", "slowest_ms")
    )


class FetchMonitor:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.path = os.path.join(out_dir, "fetch_windows")

    def process_batch(self, updates: DataFrame, batch_id: int) -> None:
        spark = self.spark
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(os.path.join(store.checkpoint_root(spark), "lineage"))
        upd = updates.withColumn("date", F.to_date(F.from_unixtime(F.unix_seconds("window_start"), "yyyy-MM-dd"))).persist()
        try:
            dates = [r["date"] for r in upd.select("date").distinct().collect()]
            if not dates:
                return
            if store.path_exists(spark, self.path):
                old = spark.read.schema(RESULT).parquet(self.path).where(F.col("date").isin([F.lit(d) for d in dates]))
                kept = old.join(upd.select("window_start", "world_name"), ["window_start", "world_name"], "left_anti")
                merged = kept.unionByName(upd.select(*old.columns))
            else:
                merged = upd
            (
                merged.checkpoint(eager=True)
                .repartition("date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("date")
                .parquet(self.path)
            )
        finally:
            upd.unpersist()

    def result(self) -> DataFrame:
        cols = ["window_start", "world_name", "requests", "failures", "slowest_ms"]
        if not store.path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], RESULT).select(*cols)
        return self.spark.read.schema(RESULT).parquet(self.path).select(*cols)

    def run(self, landing_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1):
        stream = (
            self.spark.readStream.schema(schemas.PAGE_FETCHES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir)
        )
        query = (
            window_counts(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query
