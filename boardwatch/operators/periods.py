"""Analyses over spans of days: guild retention, stays at a level, patch days, gain forecasts and character periods.

Histories of one character (its dates, its stays in a guild) are held as arrays,
whose length is bounded by the number of days.  Everything else is summed per
day first, so each gain is read once however many spans it belongs to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.checkpoints import checkpointed
from boardwatch.config import DEFAULT_SETTINGS, Settings
from boardwatch.functions.columns import band_or_level
from boardwatch.operators.models import lifetime_exp

CHAR = ["world_name", "character_name"]


def guild_retention(memberships: DataFrame, snapshot: DataFrame, max_offset: int = 7) -> DataFrame:
    """Members of each guild on a date, by whether they are on the board and in the guild 1..``max_offset`` days later.

    Who is in a guild is read from ``memberships``, never from the board.
    Repeated and overlapping stays count once; stays without a name count never.
    """
    named = memberships.where("guild_name IS NOT NULL AND character_name IS NOT NULL AND world_name IS NOT NULL")
    stay = F.struct(F.col("joined_on").try_cast("date").alias("joined"), F.col("left_on").try_cast("date").alias("left"))
    stays = named.groupBy("guild_name", *CHAR).agg(F.collect_set(stay).alias("stays"))
    boards = snapshot.groupBy(*CHAR).agg(F.collect_set("date").alias("dates"))

    def in_guild(day):
        return F.exists("stays", lambda s: (s["joined"] <= day) & (s["left"].isNull() | (s["left"] > day)))

    members = stays.join(boards, CHAR).select("*", F.explode("dates").alias("date")).where(in_guild(F.col("date")))
    # All days ahead are counted side by side: one group and one row for each of a guild's dates, not ``max_offset``.
    offsets = range(1, max_offset + 1)

    def state(k: int):
        """2 for a place on the board ``k`` days later, plus 1 for one in the guild."""
        day = F.date_add("date", k)
        return F.array_contains("dates", day).cast("int") * 2 + F.coalesce(in_guild(day), F.lit(False)).cast("int")

    states = members.select("date", "world_name", "guild_name", *[state(k).alias(f"state_{k}") for k in offsets])
    names = {"stayed": 3, "left_guild": 2, "left_board": 1, "left_both": 0}
    counts = states.groupBy("date", "world_name", "guild_name").agg(
        F.count("*").alias("members"), *[F.count_if(F.col(f"state_{k}") == v).alias(f"{name}_{k}") for k in offsets for name, v in names.items()])
    days = F.array(*[F.struct(F.lit(k).alias("day_offset"), *[F.col(f"{name}_{k}").alias(name) for name in names]) for k in offsets])
    counted = counts.select("date", "world_name", "guild_name", "members", F.explode(days).alias("ahead")).select(
        "date", "world_name", "guild_name", "ahead.day_offset", "members", *[f"ahead.{name}" for name in names])
    seen = snapshot.select(F.col("world_name").alias("in_world"), F.col("date").alias("on_date")).distinct()
    later = F.date_add("date", F.col("day_offset"))
    return counted.join(seen, (F.col("world_name") == F.col("in_world")) & (later == F.col("on_date")), "left_semi")


def level_stay_lengths(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per level and number of days: stays that ended then, stays at least as long, and the share that lasts longer.

    A stay begins with a character's first level-up to the level and ends with
    its next one to a higher level. Stays that have not ended yet count among
    those at risk for as long as they have lasted (the product-limit estimate).
    """
    ups = events.groupBy(*CHAR).agg(F.collect_list(F.struct("date", "to_level")).alias("ups"))
    last = snapshot.groupBy(*CHAR).agg(F.max("date").alias("last"))

    def dates(of):
        return F.transform(F.filter("ups", of), lambda up: up["date"])

    stays = (ups.join(last, CHAR).select("*", F.explode(F.array_distinct(F.transform("ups", lambda up: up["to_level"]))).alias("level"))
             .withColumn("start", F.array_min(dates(lambda up: up["to_level"] == F.col("level"))))
             .withColumn("end", F.array_min(dates(lambda up: (up["to_level"] > F.col("level")) & (up["date"] > F.col("start"))))))
    days = F.datediff(F.coalesce("end", "last"), "start")
    counts = stays.groupBy("level", days.alias("days")).agg(F.count("*").alias("stays"), F.count("end").alias("levelled"))
    # One row per level and number of days: small windows.
    by_level = Window.partitionBy("level")
    at_risk = F.sum("stays").over(by_level.orderBy(F.desc("days")))
    ended = counts.withColumn("at_risk", at_risk).where("levelled > 0")
    lasting = F.collect_list(1 - F.col("levelled") / F.col("at_risk")).over(by_level.orderBy("days"))
    return ended.select("level", "days", "at_risk", "levelled", F.aggregate(lasting, F.lit(1.0), lambda a, b: a * b).alias("still_there"))


def _daily_gains(gains: DataFrame) -> DataFrame:
    """Rows and exact sum of all known gains per date and class."""
    return gains.where("increase_exp IS NOT NULL").groupBy("date", "class").agg(
        F.count("*").alias("n"), F.sum(F.col("increase_exp").cast("decimal(38,0)")).alias("total"))


def _mean(total, n):
    return total.cast("double") / n


def patch_gain_comparison(gains: DataFrame, days: int = 7) -> DataFrame:
    """Mean gain of each class in the ``days`` before a day and in those from it on, for every day with both spans on record."""
    daily = _daily_gains(gains)
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if first is None:
        first = last = dt.date.min
    spans = F.explode(F.sequence(F.lit(1 - days), F.lit(days))).alias("shift")  # to the days that a gain is compared for
    moved = daily.select("*", spans).withColumn("day", F.date_add("date", F.col("shift")))
    moved = moved.where(F.col("day").between(F.date_add(F.lit(first), days), F.date_sub(F.lit(last), days - 1)))
    before, after = F.col("shift") > 0, F.col("shift") <= 0
    sums = moved.groupBy(F.col("day").alias("date"), "class").agg(*[
        F.sum(F.when(side, F.col(c))).alias(f"{name}_{c}") for name, side in (("before", before), ("after", after)) for c in ("n", "total")])
    means = sums.where("before_n > 0 AND after_n > 0").select(
        "date", "class", F.col("before_n").alias("before_rows"), F.col("after_n").alias("after_rows"),
        _mean(F.col("before_total"), F.col("before_n")).alias("before_avg"), _mean(F.col("after_total"), F.col("after_n")).alias("after_avg"))
    return means.withColumn("ratio", F.when(F.col("before_avg") != 0, F.col("after_avg") / F.col("before_avg")))


def class_gain_forecast(gains: DataFrame, horizon: int = 7, memory: float = 0.9) -> DataFrame:
    """Mean gain of each class on the last ``horizon`` days, beside its forecast from the days before them.

    The forecast is the class's mean over all earlier gains, where each day back
    weighs ``memory`` times the next: recent days lead, single odd ones don't.
    """
    daily = _daily_gains(gains.where("class IS NOT NULL"))
    last = daily.agg(F.max("date")).first()[0] or dt.date.max
    cut = F.date_sub(F.lit(last), horizon)
    weight = F.pow(F.lit(memory), F.datediff(cut, "date"))
    past = (daily.where(F.col("date") <= cut).groupBy(F.col("class").alias("of_class"))
            .agg((F.sum(weight * F.col("total").cast("double")) / F.sum(weight * F.col("n"))).alias("predicted_avg")))
    return daily.where(F.col("date") > cut).join(past, F.col("class") == F.col("of_class")).select(
        "date", "class", _mean(F.col("total"), F.col("n")).alias("actual_avg"), "predicted_avg")


def gap_filled_daily_gain(snapshot: DataFrame, lifetime: DataFrame) -> DataFrame:
    """One row per character and calendar date after its first: days without data share the gain across their gap evenly.

    ``observed`` tells the days on record from those filled in.  Each row carries
    the class held at the end of its gap.
    """
    totals = lifetime_exp(snapshot, lifetime, "character_level", "character_exp", "total").where("total IS NOT NULL")
    w = Window.partitionBy(*CHAR).orderBy("date")
    steps = totals.select(*CHAR, "class", "date", "total", F.lag("date").over(w).alias("from_date"), F.lag("total").over(w).alias("from_total"))
    steps = steps.where("from_date IS NOT NULL").withColumn("gap_days", F.datediff("date", "from_date"))
    gain = (F.col("total") - F.col("from_total")).cast("double") / F.col("gap_days")
    days = steps.withColumn("gain", gain).withColumn("day", F.explode(F.sequence(F.lit(1), F.col("gap_days"))))
    observed = F.col("day") == F.col("gap_days")
    return days.select(
        F.date_add("from_date", F.col("day")).alias("date"), *CHAR, "class", observed.alias("observed"), "gap_days", "gain",
        F.when(observed, F.col("total").cast("double")).otherwise(F.col("from_total") + F.col("gain") * F.col("day")).alias("lifetime_exp"))


def class_change_effect(trace: DataFrame, gains: DataFrame, days: int = 7) -> DataFrame:
    """Mean daily gain in the ``days`` up to and after a class change, beside that of characters who kept the old class.

    Traces and gains are shuffled once, by character.  What the keepers gained is
    summed per class and day before it meets the changes.
    """
    known = trace.where("class IS NOT NULL AND class != ''").select(*CHAR, "date", "class", F.lit(None).cast("long").alias("gain"))
    gained = gains.where("increase_exp IS NOT NULL").select(*CHAR, "date", F.lit(None).cast("string").alias("class"), F.col("increase_exp").alias("gain"))
    character = Window.partitionBy(*CHAR)
    near = character.orderBy(F.unix_date("date"))
    rows = known.union(gained).select(
        "*", F.min("class").over(character).alias("lowest"), F.max("class").over(character).alias("highest"),
        F.avg("gain").over(near.rangeBetween(1 - days, 0)).alias("up_to"), F.avg("gain").over(near.rangeBetween(1, days)).alias("following"))

    # A row is either a trace row, which may end a change, or a gain, which counts for a keeper: both are summed in one pass.
    traced = F.col("class").isNotNull()
    last = Window.partitionBy(*CHAR, traced).orderBy("date")
    steps = rows.select(
        F.when(traced, F.lag("class").over(last)).otherwise(F.col("lowest")).alias("from_class"), F.col("class").alias("to_class"),
        F.when(traced, F.lag("date").over(last)).alias("left_on"), F.col("date").alias("joined_on"),
        F.lag("up_to").over(last).alias("before"), F.col("following").alias("after"), "gain", (F.col("lowest") == F.col("highest")).alias("keeps"))
    steps = steps.where("CASE WHEN to_class IS NULL THEN keeps ELSE from_class != to_class AND before IS NOT NULL AND after IS NOT NULL END")
    # Changes between the same two dates share the keepers they are compared with.
    change = ["from_class", "left_on", "joined_on"]
    summed = checkpointed(steps.groupBy(*change, "to_class").agg(
        F.count("*").alias("n"), F.sum(F.when(F.col("to_class").isNotNull(), F.col("before"))).alias("before"),
        F.sum(F.when(F.col("to_class").isNotNull(), F.col("after"))).alias("after"), F.sum(F.col("gain").cast("decimal(38,0)")).alias("total")))
    changes = summed.where("to_class IS NOT NULL").drop("total")
    keepers = summed.where("to_class IS NULL").select("from_class", F.col("joined_on").alias("date"), F.col("n").alias("rows"), "total")
    spans = F.concat(F.sequence(F.date_sub("left_on", days - 1), F.col("left_on")), F.sequence(F.date_add("joined_on", 1), F.date_add("joined_on", days)))
    met = changes.select(*change).distinct().select("*", F.explode(spans).alias("date")).join(keepers, ["from_class", "date"])

    def mean(side):
        return _mean(F.sum(F.when(side, F.col("total"))), F.sum(F.when(side, F.col("rows"))))

    kept = met.groupBy(*change).agg(mean(F.col("date") <= F.col("left_on")).alias("keeper_before"), mean(F.col("date") > F.col("joined_on")).alias("keeper_after"))
    compared = changes.join(kept.where("keeper_before IS NOT NULL AND keeper_after IS NOT NULL"), change)
    effect = F.col("after") - F.col("before") - F.col("n") * (F.col("keeper_after") - F.col("keeper_before"))
    n = F.sum("n")
    return compared.groupBy("from_class", "to_class").agg(
        n.alias("changes"), (F.sum("before") / n).alias("before_avg"), (F.sum("after") / n).alias("after_avg"), (F.sum(effect) / n).alias("effect"))


PERIOD_VALUES = ["class", "status", "character_guildname"]


def history_of(days: DataFrame) -> DataFrame:
    """Stored periods from one row per character and date: the values, and the dates seen with them in a row."""
    w = Window.partitionBy(*CHAR).orderBy("date")
    values = F.struct(*PERIOD_VALUES)
    begins = F.lag("date").over(w).isNull() | ~values.eqNullSafe(F.lag(values).over(w))
    numbered = days.withColumn("begins", begins).withColumn("period", F.sum(F.col("begins").cast("int")).over(w))
    return numbered.groupBy(*CHAR, "period").agg(F.first(values).alias("held"), F.sort_array(F.collect_list("date")).alias("dates")).select(
        *CHAR, "held.*", "dates")


def merge_history(stored: DataFrame | None, snapshot: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Merge whole dates of the snapshot into stored periods, replacing what was stored of these dates.

    Late and corrected dates split and join periods. The order of merges, and a
    date merged twice, make no difference.
    """
    new = snapshot.select(*CHAR, "date", "class", band_or_level("character_level", settings).alias("status"), "character_guildname")
    if stored is None:
        return history_of(new)
    replaced = [r[0] for r in new.select("date").distinct().collect()]
    kept = stored.select(*CHAR, F.explode("dates").alias("date"), *PERIOD_VALUES).where(~F.col("date").isin(replaced) if replaced else F.lit(True))
    return history_of(kept.unionByName(new))


def character_history(stored: DataFrame) -> DataFrame:
    """The published view of stored periods: each lasts until the day before the character's next one."""
    start = F.array_min("dates")
    following = F.lead(start).over(Window.partitionBy(*CHAR).orderBy(start))
    return stored.select(*CHAR, start.alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), *PERIOD_VALUES,
                         F.size("dates").cast("long").alias("days_seen"))
