"""Dealing groups of any size to tiles in which some of their members meet all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_tiles(groups: DataFrame, ratio: float, held: int) -> DataFrame:
    """Deal the members of groups (pivot, member, asks, label, size) to tiles in which those that ask meet all others.

    Sets whose sizes differ by more than the factor `ratio` need not meet. Each
    tile (pivot, level, ask_tile, member_tile) holds about `held` units of size
    of either kind, however large its group is; in it, every member counts as
    one that does not ask.
    """
    level = F.floor(F.log("size") / F.log(F.lit(ratio))).cast("int")
    asked = groups.where("asks").withColumn("level", F.explode(F.array(level - 1, level, level + 1)))
    entries = asked.union(groups.withColumn("asks", F.lit(False)).withColumn("level", level))
    tiles = (entries.groupBy(F.col("pivot").alias("in_pivot"), F.col("level").alias("in_level"))
             .agg(*[F.ceil(F.sum(F.when(F.col("asks") == asks, F.col("size"))) / held).cast("int").alias(name)
                    for asks, name in ((True, "ask_tiles"), (False, "member_tiles"))])
             .where("ask_tiles > 0 and member_tiles > 0"))

    def places(tiles_of: str, whole: bool):
        own = F.array(F.pmod(F.xxhash64("member"), F.col(tiles_of)).cast("int"))
        return F.explode(F.when(F.col("asks") == whole, own).otherwise(F.sequence(F.lit(0), F.col(tiles_of) - 1)))

    return (entries.join(tiles, (F.col("pivot") == F.col("in_pivot")) & (F.col("level") == F.col("in_level")))
            .withColumn("ask_tile", places("ask_tiles", True)).withColumn("member_tile", places("member_tiles", False))
            .select("pivot", "level", "ask_tile", "member_tile", "member", "asks", "label"))
