"""The daily result tables and their variants.

Inputs are the snapshot (see ``operators.snapshot``), day pairs and the
validated level curve.  Every grouping and window includes ``date`` (and the
world), so one call covers a single day or a whole range in the same plan.
The curve is broadcast; it is validated and size-checked when loaded.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.config import DEFAULT_SETTINGS, Settings
from boardwatch.functions.columns import (
    band,
    band_entry_crossing,
    band_entry_exact,
    band_or_level,
    dash_key,
    date_text,
    forecast_text,
)
from boardwatch.operators.ordering import positions, rank_desc, top_k

DAY = ["date", "world_name"]


def _curve(curve: DataFrame) -> DataFrame:
    return F.broadcast(curve.select("level", "need_exp"))


def level_bands(snapshot: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every snapshot row with its band (or level as text) and a date-class key."""
    return snapshot.select(
        "date",
        "world_name",
        "character_name",
        "class",
        "character_level",
        band_or_level("character_level", settings).alias("status"),
        dash_key(date_text("date"), "class").alias("key"),
    )


def class_distribution(snapshot: DataFrame, settings: Settings = DEFAULT_SETTINGS, fill_zero: bool = False) -> DataFrame:
    """Characters per class in each named band, per world and day, with total and rank.

    Band cells with no characters are NULL (so is the total) unless ``fill_zero``.
    The band columns are conditional counts in one aggregation (a pivot would
    aggregate twice), and every band column exists even when a band is empty.
    """
    names = list(settings.band_names)
    b = band("character_level", settings)
    counts = [F.count_if(b == n).alias(n) for n in names]
    grouped = snapshot.groupBy(*DAY, "class").agg(*counts)
    cells = [F.col(n) if fill_zero else F.when(F.col(n) > 0, F.col(n)) for n in names]
    total = functools.reduce(operator.add, cells)
    # Classes per world and day are few, so this window is small.
    w = Window.partitionBy(*DAY).orderBy(F.desc_nulls_last("sum"))
    out = grouped.select(
        dash_key(date_text("date"), "class").alias("key_value"),
        *[c.cast("long").alias(n) for c, n in zip(cells, names)],
        total.cast("long").alias("sum"),
        "date",
        "world_name",
        "class",
    )
    return out.select("key_value", *names, "sum", F.rank().over(w).alias("rank"), "date", "world_name", "class")


def exp_gain(pairs: DataFrame, curve: DataFrame) -> DataFrame:
    """One-day exp gain across a level reset, ranked within world and day.

    Same level: exp - prev_exp.  Any other level change: need_exp(prev_level)
    - prev_exp + exp, skipped levels not added.  Pairs whose prev_level has no
    curve row are dropped.
    """
    joined = pairs.join(_curve(curve), F.col("prev_level") == F.col("level"), "inner")
    gain = F.when(
        F.col("level_up_amount") == 0, F.col("character_exp") - F.col("prev_exp")
    ).otherwise(F.col("need_exp") - F.col("prev_exp") + F.col("character_exp"))
    gains = joined.select(
        "date", "world_name", "character_name", "class", "character_level",
        gain.alias("increase_exp"), "level_up_amount",
    )
    return rank_desc(gains, DAY, "increase_exp", "exp_rank").select(
        "date", "world_name", "character_name", "class", "character_level", "increase_exp", "level_up_amount",
        F.col("exp_rank").cast("int"),
    )


def lifetime_exp(df: DataFrame, lifetime: DataFrame, level: str, exp: str, out: str) -> DataFrame:
    """Add ``out`` = exp of all curve levels below ``level`` plus ``exp``; rows with a
    level that has no lifetime row (below the curve) are dropped."""
    lt = F.broadcast(lifetime.select(F.col("level").alias("__lvl"), F.col("base").alias("__base")))
    return df.join(lt, F.col(level) == F.col("__lvl"), "inner").withColumn(out, F.col("__base") + F.col(exp)).drop("__lvl", "__base")


def exp_gain_exact(pairs: DataFrame, lifetime: DataFrame) -> DataFrame:
    """One-day gain as the difference of lifetime totals; exact across jumps and drops."""
    a = lifetime_exp(pairs, lifetime, "character_level", "character_exp", "__now")
    b = lifetime_exp(a, lifetime, "prev_level", "prev_exp", "__before")
    gains = b.select(
        "date", "world_name", "character_name", "class", "character_level",
        (F.col("__now") - F.col("__before")).alias("increase_exp"), "level_up_amount",
    )
    return rank_desc(gains, DAY, "increase_exp", "exp_rank").select(
        "date", "world_name", "character_name", "class", "character_level", "increase_exp", "level_up_amount",
        F.col("exp_rank").cast("int"),
    )


def lifetime_exp_index(snapshot: DataFrame, lifetime: DataFrame) -> DataFrame:
    s = snapshot.select("date", "world_name", "character_name", "character_level", "character_exp")
    return lifetime_exp(s, lifetime, "character_level", "character_exp", "lifetime_exp")


def active_gainers(gains: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Gains at or above the hunting threshold."""
    return gains.where(F.col("increase_exp") >= settings.min_gain).select(
        "date", "world_name", "character_name", "class", "character_level", "increase_exp"
    )


def class_gain_ranking(gains: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Gain statistics per class and band for gains over the threshold, ranked by
    the average within the band.  Sums are decimal(38,0), so they cannot overflow."""
    kept = gains.where(F.col("increase_exp") >= settings.min_gain).withColumn(
        "status", band_or_level("character_level", settings)
    )
    stats = kept.groupBy(*DAY, "status", "class").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col("increase_exp").cast("decimal(38,0)")).cast("decimal(38,0)").alias("increase_exp_sum"),
        F.max("increase_exp").alias("increase_exp_max"),
        F.avg("increase_exp").alias("increase_exp_avg"),
    )
    # One row per class in a band and day: a small window.
    w = Window.partitionBy(*DAY, "status").orderBy(F.desc("increase_exp_avg"))
    return stats.select(
        "class", "status", "count", "increase_exp_sum", "increase_exp_max", "increase_exp_avg",
        "date", "world_name",
        dash_key("class", "status", date_text("date")).alias("key_value"),
        F.rank().over(w).alias("hunting_rank"),
    )


def level_up_forecast(gains: DataFrame, curve: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Exp left to the next level and days to it at the latest one-day pace."""
    joined = gains.join(_curve(curve), F.col("character_level") == F.col("level"), "inner")
    remaining = (F.col("need_exp") - F.col("character_exp")) if "character_exp" in gains.columns else None
    if remaining is None:
        raise ValueError("gains must carry character_exp; use gains_with_exp()")
    out = joined.withColumn("need_exp_level_up", remaining)
    return out.select(
        "character_name", "class", "character_level", "need_exp_level_up", "increase_exp", "date", "world_name",
        forecast_text("need_exp_level_up", "increase_exp", settings).alias("need_day_level_up"),
        dash_key("character_name", date_text("date")).alias("key_value"),
    )


def gains_for_forecast(pairs: DataFrame, curve: DataFrame) -> DataFrame:
    """exp_gain rows with today's exp kept, as the forecast needs it."""
    joined = pairs.join(_curve(curve), F.col("prev_level") == F.col("level"), "inner")
    gain = F.when(
        F.col("level_up_amount") == 0, F.col("character_exp") - F.col("prev_exp")
    ).otherwise(F.col("need_exp") - F.col("prev_exp") + F.col("character_exp"))
    return joined.select(
        "date", "world_name", "character_name", "class", "character_level", "character_exp", gain.alias("increase_exp")
    )


def gain_rows(snapshot: DataFrame, curve: DataFrame) -> DataFrame:
    """Every snapshot row with ``increase_exp`` as exp_gain defines it, NULL when
    the row has no pair or its previous level has no curve row."""
    from boardwatch.operators.pairs import with_previous_day

    s = with_previous_day(snapshot, ["character_level", "character_exp"])
    j = s.join(_curve(curve), F.col("prev_character_level") == F.col("level"), "left")
    same = F.col("character_level") == F.col("prev_character_level")
    gain = F.when(F.col("prev_date").isNull() | F.col("need_exp").isNull(), F.lit(None).cast("long")).when(
        same, F.col("character_exp") - F.col("prev_character_exp")
    ).otherwise(F.col("need_exp") - F.col("prev_character_exp") + F.col("character_exp"))
    return j.select(*snapshot.columns, gain.alias("increase_exp"))


def closest_to_level_up(forecast: DataFrame, k: int = 10) -> DataFrame:
    """The k characters per world and day with the least exp left to level up."""
    top = top_k(forecast, DAY, [F.asc("need_exp_level_up"), F.asc("character_name")], k)
    return top.select(
        "date", "world_name", "position", "character_name", "class", "character_level",
        "need_exp_level_up", "increase_exp", "need_day_level_up",
    )


def forecast_listing(forecast: DataFrame) -> DataFrame:
    """Forecasts numbered in display order within each world and day: by level, then by the days' text, then by name."""
    order = [F.desc("character_level"), F.asc_nulls_first("need_day_level_up"), F.asc("character_name")]
    return positions(forecast, DAY, order).select(
        *DAY, "position", "character_name", "class", "character_level", "need_exp_level_up", "increase_exp", "need_day_level_up")


def period_class_distribution(snapshot: DataFrame, unit: str = "week", settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The class distribution of every date, ranked among all dates of its week (from Monday) or month."""
    daily = class_distribution(snapshot, settings).withColumn("period_start", F.date_trunc(unit, "date").cast("date"))
    # A few classes on each date of the period: a small window.
    w = Window.partitionBy("period_start", "world_name").orderBy(F.desc_nulls_last("sum"))
    return daily.withColumn("rank", F.rank().over(w)).select(
        "period_start", "key_value", *settings.band_names, "sum", "rank", "date", "world_name", "class")


def class_trace(snapshot: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily raw sub-class of every adventurer (no fallback to the family)."""
    kept = snapshot.where(F.col("class_name").isin(list(settings.families)))
    return kept.select(
        "character_name", "character_level", F.col("sub_class_name").alias("class"), "date", "world_name",
        dash_key("character_name", date_text("date")).alias("key_value"),
    )


def band_transitions(pairs: DataFrame, settings: Settings = DEFAULT_SETTINGS, crossing: bool = False) -> DataFrame:
    """Per class and day, pairs that stepped into a higher band and pairs that stayed."""
    label = (band_entry_crossing if crossing else band_entry_exact)("prev_level", "character_level", settings)
    return pairs.select("class", *DAY, label.alias("status_change")).groupBy("class", *DAY, "status_change").agg(
        F.count(F.lit(1)).alias("count")
    )


# Display order of each result table.  Sorting is for presentation only, so it
# is applied to final output and never feeds a join, aggregate or window.
DISPLAY_ORDER = {
    "day_pairs": [("level_up_amount", "desc")],
    "active_gainers": [("increase_exp", "asc")],
    "exp_gain": [("increase_exp", "desc")],
    # need_day_level_up is text, so '15.0' sorts before '3.0'.
    "level_up_forecast": [("character_level", "desc"), ("need_day_level_up", "asc")],
}


def for_display(name: str, df: DataFrame) -> DataFrame:
    """``df`` sorted in the display order of result table ``name`` (by date first)."""
    keys = [F.desc(c) if d == "desc" else F.asc(c) for c, d in DISPLAY_ORDER.get(name, [])]
    lead = [F.asc("date")] if "date" in df.columns else []
    return df.orderBy(*lead, *keys)
