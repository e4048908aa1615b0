"""Analyses over the snapshot, day pairs and gains.

Groups are (date, world_name, ...) throughout, and a NULL class is a group of
its own.  Windows are used only where a partition is small by nature (the
classes or levels of one world and day, one character's history); ranks and
percentiles over characters go through ``operators.ordering``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.config import DEFAULT_SETTINGS, Settings
from boardwatch.functions.columns import band
from boardwatch.operators.ordering import exact_percentiles, null_safe_join, rank_desc, top_k
from boardwatch.operators.pairs import with_previous_day

DAY = ["date", "world_name"]


def class_share(snapshot: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of each class among a band's characters, per world and day."""
    banded = snapshot.select(*DAY, "class", band("character_level", settings).alias("status")).where(
        F.col("status").isNotNull()
    )
    counts = banded.groupBy(*DAY, "status", "class").agg(F.count(F.lit(1)).alias("count"))
    # One row per class of a band: a small window.
    total = F.sum("count").over(Window.partitionBy(*DAY, "status"))
    return counts.select(*DAY, "status", "class", "count", (F.col("count") / total).alias("share"))


def churn_rate(gains: DataFrame) -> DataFrame:
    """Share of characters with zero one-day gain per class, world and day."""
    g = gains.groupBy(*DAY, "class").agg(
        F.count(F.lit(1)).alias("characters"), F.count_if(F.col("increase_exp") == 0).alias("idle")
    )
    return g.select(*DAY, "class", "characters", "idle", (F.col("idle") / F.col("characters")).alias("churn_rate"))


def class_changes(trace: DataFrame) -> DataFrame:
    """Sub-class changes of each adventurer over its trace (NULL equals NULL)."""
    w = Window.partitionBy("world_name", "character_name").orderBy("date")
    t = trace.withColumn("__prev", F.lag("class").over(w)).withColumn("__n", F.row_number().over(w))
    changed = (F.col("__n") > 1) & ~F.col("class").eqNullSafe(F.col("__prev"))
    return t.groupBy("world_name", "character_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("class", "date").alias("first_class"),
        F.max_by("class", "date").alias("last_class"),
        F.count_if(changed).alias("changes"),
    )


def top_gainers_per_class(gains: DataFrame, k: int = 3) -> DataFrame:
    """The k biggest one-day gainers per class, world and day."""
    top = top_k(gains, [*DAY, "class"], [F.desc("increase_exp"), F.asc("character_name")], k)
    return top.select(*DAY, "class", "position", "character_name", "increase_exp", "character_level")


def global_gain_rank(gains: DataFrame) -> DataFrame:
    """Rank of every gain among all worlds of its day, and its percent rank.

    A day is never gathered in one task: see ``operators.ordering.rank_desc``.
    """
    g = gains.select(*DAY, "character_name", "increase_exp")
    ranked = rank_desc(g, ["date"], "increase_exp", "global_rank", with_group_size="__n")
    pr = F.when(F.col("__n") <= 1, F.lit(0.0)).otherwise((F.col("global_rank") - 1) / (F.col("__n") - 1))
    return ranked.select(*DAY, "character_name", "increase_exp", "global_rank", pr.alias("percent_rank"))


def world_daily_summary(snapshot: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Board size, level spread and band populations per world and day."""
    b = band("character_level", settings)
    aggs = [
        F.count(F.lit(1)).alias("characters"),
        F.min("character_level").alias("min_level"),
        F.max("character_level").alias("max_level"),
        F.avg("character_level").alias("avg_level"),
        F.count_if(F.col("character_level") == settings.top_level).alias("at_top"),
    ]
    aggs += [F.count_if(b == name).alias(name) for name in settings.band_names]
    aggs.append(F.count_distinct("class").alias("classes"))
    return snapshot.groupBy(*DAY).agg(*aggs)


def level_histogram(snapshot: DataFrame) -> DataFrame:
    """Characters per level, and at that level or higher, per world and day."""
    h = snapshot.groupBy(*DAY, "character_level").agg(F.count(F.lit(1)).alias("characters"))
    # A world and day has at most a few dozen levels: a small window.
    w = Window.partitionBy(*DAY).orderBy(F.desc_nulls_last("character_level")).rowsBetween(Window.unboundedPreceding, 0)
    return h.select(*DAY, "character_level", "characters", F.sum("characters").over(w).alias("cumulative"))


def band_transition_matrix(pairs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Pairs moving from each band to each band, per world and day."""
    below = F.lit("below")
    m = pairs.select(
        *DAY,
        band("prev_level", settings, otherwise=below).alias("from_band"),
        band("character_level", settings, otherwise=below).alias("to_band"),
    )
    return m.groupBy(*DAY, "from_band", "to_band").agg(F.count(F.lit(1)).alias("pairs"))


def new_and_departed(snapshot: DataFrame) -> DataFrame:
    """Characters who joined or left a world's board between consecutive days.

    Only days where the world has rows on both D-1 and D count.  The previous
    and next rows of each character come from one window over its history.
    """
    s = snapshot.select(*DAY, "character_name", "character_level", "class")
    w = Window.partitionBy("world_name", "character_name").orderBy("date")
    h = s.withColumn("__prev", F.lag("date").over(w)).withColumn("__next", F.lead("date").over(w))
    present = snapshot.select(*DAY).distinct()
    prev_day = present.select(F.date_add("date", 1).alias("date"), "world_name", F.lit(True).alias("__prev_day"))
    next_day = present.select(F.date_sub("date", 1).alias("date"), "world_name", F.lit(True).alias("__next_day"))
    new = (
        h.where(F.col("__prev").isNull() | (F.col("__prev") != F.date_sub("date", 1)))
        .join(prev_day, DAY, "left_semi")
        .select(*DAY, "character_name", F.lit("new").alias("change"), "character_level", "class")
    )
    gone = (
        h.where(F.col("__next").isNull() | (F.col("__next") != F.date_add("date", 1)))
        .join(next_day, DAY, "left_semi")
        .select(F.date_add("date", 1).alias("date"), "world_name", "character_name", F.lit("departed").alias("change"), "character_level", "class")
    )
    return new.unionByName(gone)


def guild_summary(snapshot: DataFrame, gain_rows: DataFrame) -> DataFrame:
    """Members, average level and one-day gains of each guild per world and day.

    ``gain_rows`` is the snapshot with ``increase_exp`` (NULL without a gain), so
    no join back to the snapshot is needed.
    """
    g = gain_rows.where(F.col("character_guildname").isNotNull())
    return g.groupBy(*DAY, "character_guildname").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("character_level").alias("avg_level"),
        F.count_if(F.col("increase_exp") > 0).alias("gainers"),
        F.coalesce(F.sum(F.col("increase_exp").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("total_gain"),
    )


def guild_gain_ranking(summary: DataFrame, min_members: int = 5) -> DataFrame:
    """Guilds with at least ``min_members`` ranked by total gain in their world and day."""
    kept = summary.where(F.col("members") >= min_members).select(*DAY, "character_guildname", "members", "total_gain")
    return rank_desc(kept, DAY, "total_gain", "guild_rank").select(
        *DAY, "character_guildname", "members", "total_gain", F.col("guild_rank").cast("int")
    )


def rank_movement(snapshot: DataFrame) -> DataFrame:
    """Board positions gained (positive) or lost since the previous calendar day."""
    s = with_previous_day(snapshot.select(*DAY, "character_name", "ranking"), ["ranking"])
    kept = s.where(F.col("prev_date").isNotNull() & F.col("prev_ranking").isNotNull() & F.col("ranking").isNotNull())
    return kept.select(*DAY, "character_name", "prev_ranking", "ranking", (F.col("prev_ranking") - F.col("ranking")).alias("moved"))


def top_rank_climbers(movement: DataFrame, k: int = 10) -> DataFrame:
    top = top_k(
        movement.where(F.col("moved") > 0), DAY, [F.desc("moved"), F.asc("ranking"), F.asc("character_name")], k
    )
    return top.select(*DAY, "position", "character_name", "moved", "ranking")


def class_population_trend(snapshot: DataFrame) -> DataFrame:
    """Characters per class, world and day with the change since the day before."""
    counts = snapshot.groupBy(*DAY, "class").agg(F.count(F.lit(1)).alias("characters"))
    prev = counts.select(F.date_add("date", 1).alias("date"), "world_name", "class", F.col("characters").alias("prev_characters"))
    worlds_prev = snapshot.select(F.date_add("date", 1).alias("date"), "world_name").distinct().withColumn("__had", F.lit(True))
    j = null_safe_join(counts, prev, [*DAY, "class"], "left").join(worlds_prev, DAY, "left")
    prev_chars = F.when(F.col("__had").isNull(), F.lit(None).cast("long")).otherwise(F.coalesce("prev_characters", F.lit(0)).cast("long"))
    return j.select(*DAY, "class", "characters", prev_chars.alias("prev_characters"),
                    (F.col("characters") - prev_chars).alias("change"))


def world_class_rollup(snapshot: DataFrame) -> DataFrame:
    """Counts by world and class with world, class and day subtotals (grouping sets)."""
    g = snapshot.groupingSets(
        [["date", "world_name", "class"], ["date", "world_name"], ["date", "class"], ["date"]],
        "date", "world_name", "class",
    ).agg(F.count(F.lit(1)).alias("characters"), F.grouping_id().alias("__gid"))
    # grouping_id bits: date (always grouped), world_name = 2, class = 1.
    lod = (
        F.when(F.col("__gid") == 0, "world_class").when(F.col("__gid") == 1, "world")
        .when(F.col("__gid") == 2, "class").otherwise("all")
    )
    return g.select("date", lod.alias("level_of_detail"), "world_name", "class", "characters")


def weekly_class_gain(gains: DataFrame) -> DataFrame:
    """Weekly (Monday-based) gain totals and active characters per class and world."""
    w = gains.withColumn("week_start", F.date_trunc("week", "date").cast("date"))
    return w.groupBy("week_start", "world_name", "class").agg(
        F.count(F.lit(1)).alias("gain_rows"),
        F.sum(F.col("increase_exp").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_gain"),
        F.count_distinct(F.when(F.col("increase_exp") > 0, F.col("character_name"))).alias("active_characters"),
    )


def level_up_events(pairs: DataFrame) -> DataFrame:
    """Observed level-ups and the days since the character's previous one."""
    ups = pairs.where(F.col("level_up_amount") > 0)
    w = Window.partitionBy("world_name", "character_name").orderBy("date")
    return ups.select(
        *DAY, "character_name",
        F.col("prev_level").alias("from_level"), F.col("character_level").alias("to_level"),
        F.col("level_up_amount").alias("levels"),
        F.datediff("date", F.lag("date").over(w)).alias("days_since_previous"),
    )


def band_first_reached(snapshot: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """First date (and level that day) each character is seen in each band."""
    b = snapshot.select("world_name", "character_name", "date", "character_level", band("character_level", settings).alias("band"))
    first = b.where(F.col("band").isNotNull()).groupBy("world_name", "character_name", "band").agg(
        F.min(F.struct("date", "character_level")).alias("__f")
    )
    return first.select("world_name", "character_name", "band", F.col("__f.date").alias("first_date"), F.col("__f.character_level").alias("level"))


def popularity_level_correlation(snapshot: DataFrame) -> DataFrame:
    """Pearson correlation of level and popularity per class, world and day."""
    s = snapshot.where(F.col("character_popularity").isNotNull())
    x, y = F.col("character_level").cast("double"), F.col("character_popularity").cast("double")
    g = s.groupBy(*DAY, "class").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("__c"),
        F.var_pop(x).alias("__vl"),
        F.var_pop(y).alias("__vp"),
    )
    # corr() would divide by a zero variance, which ANSI mode turns into an error.
    ok = (F.col("n") >= 2) & (F.col("__vl") > 0) & (F.col("__vp") > 0)
    r = F.col("__c") / F.sqrt(F.col("__vl") * F.col("__vp"))
    return g.select(*DAY, "class", "n", F.when(ok, r).alias("correlation"))


def gain_percentiles(gains: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of one-day gain per class, world and day."""
    p = exact_percentiles(gains, [*DAY, "class"], "increase_exp", {"p50": 50, "p90": 90})
    return p.select(*DAY, "class", "n", "p50", "p90")


def gain_outliers(gains: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Gains more than ``threshold`` robust deviations (median, MAD) from their class."""
    group = [*DAY, "class"]
    med = exact_percentiles(gains, group, "increase_exp", {"__m": 50}).drop("n")
    with_m = null_safe_join(gains.select(*group, "character_name", "increase_exp"), med, group)
    dev = with_m.withColumn("__dev", F.abs(F.col("increase_exp") - F.col("__m")))
    mad = exact_percentiles(dev, group, "__dev", {"__mad": 50}).drop("n")
    scored = null_safe_join(dev, mad, group).where(F.col("__mad") > 0).withColumn(
        "score", (F.col("increase_exp") - F.col("__m")) / (F.lit(1.4826) * F.col("__mad"))
    )
    return scored.where(F.abs("score") > threshold).select(*DAY, "character_name", "class", "increase_exp", "score")


def class_rank_changes(distribution: DataFrame) -> DataFrame:
    """Each class's population rank today against the day before, per world."""
    cur = distribution.select(*DAY, "class", "rank")
    prev = cur.select(F.date_add("date", 1).alias("date"), "world_name", "class", F.col("rank").alias("prev_rank"))
    j = null_safe_join(cur, prev, [*DAY, "class"], "left")
    return j.select(*DAY, "class", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rank_change"))


def level_up_rate(pairs: DataFrame) -> DataFrame:
    """Share of paired characters whose level rose since the day before, per class,
    world and day: the counterpart of the churn rate among characters still on the board."""
    g = pairs.groupBy(*DAY, "class").agg(
        F.count(F.lit(1)).alias("characters"), F.count_if(F.col("level_up_amount") > 0).alias("levelled_up")
    )
    return g.select(*DAY, "class", "characters", "levelled_up",
                    (F.col("levelled_up") / F.col("characters")).alias("level_up_rate"))
