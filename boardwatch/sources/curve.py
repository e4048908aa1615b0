"""The level curve: exp needed to finish each level.

The curve is a small dimension (one row per level; the game has tens of them).
``curve_violations`` lists every rule it breaks; ``load_curve`` runs that check
and fails, writing nothing, on any violation.  A validated curve is broadcast
into the models, after checking that it is no larger than
``Settings.max_curve_rows``, so a fact table never shuffles to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.config import DEFAULT_SETTINGS, Settings
from boardwatch.schemas import LEVEL_CURVE_CSV


class CurveError(ValueError):
    """The level curve breaks a validation rule."""


def read_curve_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the curve CSV (unnamed index column, header, CRLF endings)."""
    return (
        spark.read.schema(LEVEL_CURVE_CSV)
        .option("header", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def curve_violations(curve: DataFrame, settings: Settings = DEFAULT_SETTINGS, first_level: int = 260, last_level: int = 299) -> DataFrame:
    """One row per (level, rule) the curve breaks; empty for a clean curve.

    Rules: duplicate_level, null_value, non_positive, not_increasing (need_exp
    not above that of the nearest lower level present) and missing_level (each
    level in [first_level, last_level] without a row).
    """
    c = curve.select("level", "need_exp")
    dup = c.where(F.col("level").isNotNull()).groupBy("level").count().where(F.col("count") > 1).select(
        "level", F.lit("duplicate_level").alias("rule")
    )
    nulls = c.where(F.col("level").isNull() | F.col("need_exp").isNull()).select("level", F.lit("null_value").alias("rule"))
    nonpos = c.where(F.col("need_exp") <= 0).select("level", F.lit("non_positive").alias("rule"))
    # Per distinct level, the need_exp values it holds; compare against the
    # nearest lower level present.  The curve is tiny, so an unpartitioned
    # window over its distinct levels is fine.
    per_level = c.where(F.col("level").isNotNull()).groupBy("level").agg(
        F.min("need_exp").alias("lo"), F.max("need_exp").alias("hi")
    )
    w = Window.orderBy("level")
    inc = (
        per_level.withColumn("prev_hi", F.lag("hi").over(w))
        .where(F.col("prev_hi").isNotNull() & F.col("lo").isNotNull() & (F.col("lo") <= F.col("prev_hi")))
        .select("level", F.lit("not_increasing").alias("rule"))
    )
    spark = curve.sparkSession
    expected = spark.range(first_level, last_level + 1).select(F.col("id").alias("level"))
    missing = expected.join(c.select("level").distinct(), "level", "left_anti").select(
        "level", F.lit("missing_level").alias("rule")
    )
    return dup.unionByName(nulls).unionByName(nonpos).unionByName(inc).unionByName(missing).distinct()


def load_curve(curve: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Validated (level, need_exp); raises CurveError on any violation.

    The curve is a dimension of a few dozen rows.  At most ``max_curve_rows``
    + 1 rows are fetched (more is itself an error), checked on the driver and
    returned as a local relation: Catalyst then knows its exact size and
    broadcasts it into every join.
    """
    limit = settings.max_curve_rows
    rows = curve.select("level", "need_exp").limit(limit + 1).collect()
    if len(rows) > limit:
        raise CurveError(f"level curve has more than {limit} rows")
    problems = []
    seen = set()
    for r in rows:
        if r["level"] is None or r["need_exp"] is None:
            problems.append(f"null_value@{r['level']}")
        elif r["need_exp"] <= 0:
            problems.append(f"non_positive@{r['level']}")
        if r["level"] is not None:
            if r["level"] in seen:
                problems.append(f"duplicate_level@{r['level']}")
            seen.add(r["level"])
    ordered = sorted((r for r in rows if r["level"] is not None and r["need_exp"] is not None), key=lambda r: r["level"])
    for lower, upper in zip(ordered, ordered[1:]):
        if upper["level"] != lower["level"] and upper["need_exp"] <= lower["need_exp"]:
            problems.append(f"not_increasing@{upper['level']}")
    if problems:
        raise CurveError("level curve is invalid: " + ", ".join(problems))
    return curve_relation(curve.sparkSession, [(r["level"], r["need_exp"]) for r in ordered])


def curve_relation(spark: SparkSession, rows: list[tuple[int, int]]) -> DataFrame:
    """A validated curve as an inline table, whose exact size the planner knows."""
    if not rows:
        return spark.createDataFrame([], "level bigint, need_exp bigint")
    values = ", ".join(f"({int(level)}, {int(need)})" for level, need in rows)
    return spark.sql(
        "SELECT CAST(level AS BIGINT) AS level, CAST(need_exp AS BIGINT) AS need_exp "
        f"FROM VALUES {values} AS t(level, need_exp)"
    )


def lifetime_table(curve: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per level: need_exp and ``base``, the exp of all curve levels below it.

    A row for ``top_level`` (no need_exp) carries the total of every level, so
    lifetime exp at the top is the whole curve plus the character's exp.  The
    curve is a validated dimension of at most ``max_curve_rows`` rows, so the
    running sums are taken over its rows on the driver and returned as an
    inline table, like the curve itself.
    """
    limit = settings.max_curve_rows
    rows = curve.select("level", "need_exp").limit(limit + 1).collect()
    if len(rows) > limit:
        raise CurveError(f"level curve has more than {limit} rows")
    out, base = [], 0
    for r in sorted(rows, key=lambda r: r["level"]):
        out.append((int(r["level"]), int(r["need_exp"]), base))
        base += int(r["need_exp"])
    out.append((settings.top_level, None, base))
    spark = curve.sparkSession
    values = ", ".join(f"({lvl}, {'NULL' if need is None else need}, {b})" for lvl, need, b in out)
    return spark.sql(
        "SELECT CAST(level AS BIGINT) AS level, CAST(need_exp AS BIGINT) AS need_exp, CAST(base AS BIGINT) AS base "
        f"FROM VALUES {values} AS t(level, need_exp, base)"
    )
