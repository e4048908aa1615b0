"""Ranks, exact percentiles and top-k per group without funnelling a group.

``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sends every row of a group to
one task.  With one world holding a tenth of a day's board (or a third, in the
worst case we plan for) that task becomes the whole job.  The functions here
compute the same numbers with shuffles whose partitions stay bounded.  Ranks cut
a group by the magnitude of its values (see ``rank_desc``).  Percentiles count
values first:

1. ``counts``: rows per distinct (g, v), with partial aggregation, so a hot value
   (say a gain of 0) is collapsed map-side.
2. The counts are range-partitioned by (g, v): a hot group spreads over many
   partitions.  The partition is the row's bucket; a checkpoint fixes it.
3. Rows per (g, bucket), and the number of rows in earlier buckets: a window over
   at most as many rows per group as there are shuffle partitions.
4. Within a bucket, rows with a strictly larger value: a window over one
   bucket's distinct values.

The rows larger than v are those in earlier buckets and the larger ones inside its
own, exactly, and percentiles follow from these counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.checkpoints import checkpointed


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` treating NULL as a value (a NULL class is a group)."""
    r = right
    renamed = {}
    for k in keys:
        renamed[k] = f"__r_{k}"
        r = r.withColumnRenamed(k, renamed[k])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*renamed.values())


def _value_ranks(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per distinct (group, value): n_equal, n_larger (rows with a larger value)
    and n_group (rows of the group).

    NULL values rank after every non-NULL value, as in a descending sort.
    """
    counts = checkpointed(
        df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n"))
        .repartitionByRange(*group, F.desc_nulls_last(value))
        .withColumn("__bucket", F.spark_partition_id())
    )
    before = Window.unboundedPreceding, -1
    per_bucket = counts.groupBy(*group, "__bucket").agg(F.sum("__n").alias("__bn"))
    w = Window.partitionBy(*group)
    above = per_bucket.select(
        *group, "__bucket",
        F.coalesce(F.sum("__bn").over(w.orderBy("__bucket").rowsBetween(*before)), F.lit(0)).alias("__above"),
        F.sum("__bn").over(w).alias("__total"),
    )
    in_bucket = Window.partitionBy(*group, "__bucket").orderBy(F.desc_nulls_last(value)).rowsBetween(*before)
    within = counts.withColumn("__within", F.coalesce(F.sum("__n").over(in_bucket), F.lit(0)))
    return null_safe_join(within, above, [*group, "__bucket"]).select(
        *group,
        value,
        F.col("__n").alias("n_equal"),
        (F.col("__above") + F.col("__within")).alias("n_larger"),
        F.col("__total").alias("n_group"),
    )


def _magnitude(value: str) -> Column:
    """A small whole number that never falls as the value rises: 0 for 0 alone, else eight steps for each doubling."""
    v = F.col(value).cast("double")
    return F.when(v == 0, 0).otherwise(F.signum(v) * (1 + F.floor(F.log2(1 + F.abs(v)) * 8))).cast("int")


def rank_desc(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    out: str = "rank",
    with_group_size: str | None = None,
) -> DataFrame:
    """``df`` plus ``out`` = rank() by ``value`` descending within ``group``.

    Ties share a rank and the next rank skips, NULLs come last, exactly as the
    SQL window function.  A group is cut by magnitude and each part ranked on its
    own, after a marker row with the number of rows in larger parts.  Rows of 0
    or NULL, often very many, all share one rank and are dealt over several parts.
    """
    g, parts = list(group), 32
    tied = F.col("__size").isNull() | (F.col("__size") == 0)
    sized = df.withColumn("__size", _magnitude(value))
    w = Window.partitionBy(*g)
    larger = w.orderBy(F.desc_nulls_last("__size")).rowsBetween(Window.unboundedPreceding, -1)
    markers = sized.groupBy(*g, "__size").agg(F.count(F.lit(1)).alias("__n")).select(
        *g, "__size", F.coalesce(F.sum("__n").over(larger), F.lit(0)).alias("__above"), F.sum("__n").over(w).alias("__total"))
    markers = markers.withColumn("__part", F.explode(F.when(tied, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))))
    rows = sized.withColumn("__part", F.when(tied, F.pmod(F.xxhash64(*df.columns), F.lit(parts)).cast("int")).otherwise(0))
    part = Window.partitionBy(*g, "__size", "__part").orderBy(F.col("__above").isNull(), F.desc_nulls_last(value))
    ranked = rows.unionByName(markers, allowMissingColumns=True).select(
        "*", (F.rank().over(part) - 1 + F.max("__above").over(part)).alias(out), F.max("__total").over(part).alias("__rows"))
    size = [F.col("__rows").alias(with_group_size)] if with_group_size else []
    return ranked.where("__above IS NULL").select(*df.columns, out, *size)


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    percents: dict[str, int],
) -> DataFrame:
    """Per group: n and, for each name -> p, the smallest value v of the group
    with at least p% of the group's non-NULL values <= v.

    Computed from per-value counts (see module doc), so a group is never
    gathered in one task; the answer is exact and always a value of the group.
    """
    g = list(group)
    vals = df.where(F.col(value).isNotNull())
    ranks = _value_ranks(vals, g, value)
    at_most = F.col("n_group") - F.col("n_larger")  # rows with value <= v
    aggs = [F.max("n_group").alias("n")]
    for name, pct in percents.items():
        aggs.append(F.min(F.when(at_most * 100 >= F.col("n_group") * pct, F.col(value))).alias(name))
    return ranks.groupBy(*g).agg(*aggs)


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """First ``k`` rows per group in ``order``, numbered 1..k in ``position``.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so each group sends at most k rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def positions(df: DataFrame, group: Sequence[str], order: Sequence[Column], position: str = "position") -> DataFrame:
    """``df`` plus ``position``, which numbers the rows of each group from 1 in ``order``, without gaps.

    Rows are range-partitioned by group and order, so that a large group spreads
    over several tasks, and sorted in each part.  The ids that Spark gives out
    rise along this order, so a row's distance from the first id of its group in
    the part, and the number of rows in the parts before it, give its position.
    The rows are shuffled once, and stay in this order.  ``order`` should leave no ties.
    """
    g = list(group)
    dealt = checkpointed(df.repartitionByRange(*g, *order).sortWithinPartitions(*g, *order)
                         .withColumn("__part", F.spark_partition_id()).withColumn("__id", F.monotonically_increasing_id()))
    before = Window.partitionBy(*g).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*g, "__part").agg(F.count("*").alias("__n"), F.min("__id").alias("__first")).select(
        *g, "__part", (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    # One row per group, and one more for each part that begins inside a group.
    return null_safe_join(dealt, F.broadcast(offsets), [*g, "__part"]).withColumn(
        position, F.col("__id") + F.col("__shift")).drop("__part", "__id", "__shift")
