"""Renames: matching departed characters to new names, and chaining them.

A rename shows as a character that leaves a world's board on day D while a new
name joins it the same day.  A match must agree exactly on world, day, class
family, sub-class, guild and popularity (NULL equal to NULL): these are the
join keys, so candidates are only ever formed inside such a block, never as
all pairs of a world or day.  Inside a block, the new name's level must be the
old level or one more, and its lifetime exp (from the curve) must not be
lower.  Each side keeps its best partner by the smallest lifetime-exp gap
(then by name), and only mutual best pairs are reported.

``identity_chains`` follows matches backwards (new name -> old name) until
every name points at the first name of its chain.  Each round doubles the
distance covered (pointer jumping) and is checkpointed to cut the lineage, so
the loop runs O(log longest chain) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.checkpoints import checkpointed
from boardwatch.operators.ordering import null_safe_join

CHAR = ["world_name", "character_name"]
BLOCK = ["date", "world_name", "class_name", "sub_class_name", "character_guildname", "character_popularity"]


def _edges(snapshot: DataFrame) -> DataFrame:
    """New rows of D and departed rows (as of D, values from D-1), each with its block key.

    A new name was never seen before D and a departed one never again, so a
    character that comes back after a gap is neither.
    """
    s = snapshot.select(*CHAR, "date", "class_name", "sub_class_name", "character_guildname",
                        "character_popularity", "character_level", "character_exp")
    w = Window.partitionBy(*CHAR).orderBy("date")
    h = s.withColumn("__prev", F.lag("date").over(w)).withColumn("__next", F.lead("date").over(w))
    days = snapshot.select("date", "world_name").distinct()
    new = (
        h.where(F.col("__prev").isNull())
        .join(days.select(F.date_add("date", 1).alias("date"), "world_name"), ["date", "world_name"], "left_semi")
        .drop("__prev", "__next")
    )
    gone = (
        h.where(F.col("__next").isNull())
        .join(days.select(F.date_sub("date", 1).alias("date"), "world_name"), ["date", "world_name"], "left_semi")
        .withColumn("date", F.date_add("date", 1))
        .drop("__prev", "__next")
    )
    return new, gone


def rename_candidates(snapshot: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Mutually best (departed, new) pairs per world and day; see module doc."""
    new, gone = _edges(snapshot)
    lt = F.broadcast(lifetime.select(F.col("level").alias("__lvl"), F.col("base").alias("__base")))

    def with_lifetime(df, prefix):
        j = df.join(lt, F.col("character_level") == F.col("__lvl"), "left")
        return j.select(
            *BLOCK,
            F.col("character_name").alias(f"{prefix}_name"),
            F.col("character_level").alias(f"{prefix}_level"),
            (F.col("__base") + F.col("character_exp")).alias(f"{prefix}_lifetime"),
        )

    old = with_lifetime(gone, "old")
    cur = with_lifetime(new, "new")
    pairs = null_safe_join(old, cur, BLOCK).where(
        (F.col("new_level").between(F.col("old_level"), F.col("old_level") + 1))
        & (F.col("new_lifetime") >= F.col("old_lifetime"))
    ).withColumn("exp_gap", F.col("new_lifetime") - F.col("old_lifetime"))
    by_old = Window.partitionBy("date", "world_name", "old_name").orderBy("exp_gap", "new_name")
    by_new = Window.partitionBy("date", "world_name", "new_name").orderBy("exp_gap", "old_name")
    best = pairs.withColumn("__o", F.row_number().over(by_old)).withColumn("__n", F.row_number().over(by_new))
    return best.where((F.col("__o") == 1) & (F.col("__n") == 1)).select(
        "date", "world_name", "old_name", "new_name", "class_name", "sub_class_name",
        "old_level", "new_level", "exp_gap",
    )


def identity_chains(snapshot: DataFrame, matches: DataFrame) -> DataFrame:
    """Every name with the first name of its rename chain.

    Columns: world_name, character_name, identity (first name of the chain),
    renames (matches between the two) and renamed_on (the day this name
    appeared through a rename; NULL for a chain's first name).
    """
    names = snapshot.groupBy(*CHAR).agg(F.min("date").alias("first_seen"))
    # A name only points at a name first seen earlier, so pointers never cycle.
    first = names.select("world_name", F.col("character_name").alias("old_name"), F.col("first_seen").alias("__old_first"))
    links = (
        matches.select("world_name", F.col("new_name").alias("character_name"), "old_name", F.col("date").alias("renamed_on"))
        .join(first, ["world_name", "old_name"])
        .join(names, CHAR)
        .where(F.col("__old_first") < F.col("first_seen"))
        .select(*CHAR, "old_name", "renamed_on")
    )
    state = (
        names.join(links, CHAR, "left")
        .select(*CHAR, "renamed_on", F.coalesce("old_name", "character_name").alias("root"),
                F.when(F.col("old_name").isNotNull(), 1).otherwise(0).alias("renames"))
    )
    state = checkpointed(state)
    changed = True
    while changed:
        parent = state.select("world_name", F.col("character_name").alias("root"),
                              F.col("root").alias("__proot"), F.col("renames").alias("__pren"))
        step = state.join(parent, ["world_name", "root"], "left")
        moved = F.col("__proot").isNotNull() & (F.col("__proot") != F.col("root"))
        nxt = checkpointed(step.select(
            *CHAR, "renamed_on",
            F.when(moved, F.col("__proot")).otherwise(F.col("root")).alias("root"),
            F.when(moved, F.col("renames") + F.col("__pren")).otherwise(F.col("renames")).alias("renames"),
            moved.alias("__moved"),
        ))
        changed = nxt.where("__moved").limit(1).count()
        state = nxt.drop("__moved")
    return state.select(*CHAR, F.col("root").alias("identity"), F.col("renames").cast("int"), "renamed_on")
