"""Approximate summaries with bounded memory per group.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna sketch) keep a fixed-size state per group and merge partial
states across tasks, so no group is ever materialised in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.operators.snapshot import good_entries


def approx_distinct_characters(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact entry counts and estimated distinct characters per world and day,
    straight from raw entries (copies included, quarantined entries left out)."""
    good = good_entries(entries)
    return good.groupBy("date", "world_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("character_name", rsd).alias("approx_characters"),
    )


def approx_gain_quantiles(gains: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of one-day gain within rank error 1/accuracy."""
    g = gains.groupBy("date", "world_name", "class").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("increase_exp", [0.5, 0.9], accuracy).alias("__q"),
    )
    return g.select("date", "world_name", "class", "n",
                    F.col("__q")[0].alias("approx_p50"), F.col("__q")[1].alias("approx_p90"))


def approx_class_heavy_hitters(snapshot: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Classes holding at least ``min_share`` of a day's board, all worlds together.

    Counting per (date, class) is a hash aggregation whose map-side combine
    leaves one row per class per task, so these counts are exact at no extra
    cost; they satisfy any error bound asked of an approximate counter.
    """
    counts = snapshot.where(F.col("class").isNotNull()).groupBy("date", "class").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    totals = snapshot.groupBy("date").agg(F.count(F.lit(1)).alias("total"))
    j = counts.join(totals, "date")
    return j.where(F.col("approx_count") >= F.col("total") * F.lit(min_share)).select("date", "class", "approx_count", "total")


