"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.checkpoints import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id of the links (a, b): columns id and component.

    Each round points the larger neighbours of every id to its smallest one,
    then the smaller ones too, until the links are stars around the smallest
    ids. Links of an id to itself count for nothing.
    """
    def larger_first(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))

    def are_stars(links: DataFrame) -> bool:
        """Whether each id has one link, and those it leads to have none."""
        ends = links.union(links.select("b", "b")).groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"))
        return ends.where("least < most").isEmpty()

    links = larger_first(links).distinct().transform(checkpointed)
    while not are_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
        links = larger_first(both.join(least, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                             .union(least.select("of", "least")))
        least = links.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "of")
        links = larger_first(links.join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                             .union(least)).distinct().transform(checkpointed)
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
