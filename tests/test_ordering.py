"""The distributed rank and percentiles against brute force.

The session's shuffle partitions are the buckets a group is cut into.  Rows are random with heavy ties, NULL values and
a NULL group key, and one hot group holding most rows.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from boardwatch.operators.ordering import exact_percentiles, rank_desc, top_k


def _rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["hot"] * 6 + ["a", "b", None])
        v = rnd.choice([None, 0, 0, 0, 5, -3]) if rnd.random() < 0.3 else rnd.randint(-50, 50)
        rows.append((i, g, v))
    return rows


@pytest.fixture
def uncoalesced(spark):
    """Keep small partitions apart, so groups are really cut into buckets."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def test_rank_desc_matches_window(spark, uncoalesced):
    df = spark.createDataFrame(_rows(1), "id int, g string, v long")
    got = rank_desc(df, ["g"], "v", "r", with_group_size="n")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.desc_nulls_last("v")))).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("g"))
    )
    a = sorted(got.select("id", "r", "n").collect())
    b = sorted(want.select("id", "r", "n").collect())
    assert a == b


def _brute_percentile(values, pct):
    vals = sorted(v for v in values if v is not None)
    n = len(vals)
    for v in vals:
        if sum(1 for x in vals if x <= v) * 100 >= pct * n:
            return v
    return None


def test_exact_percentiles_match_brute_force(spark, uncoalesced):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "id int, g string, v long")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"p50": 50, "p90": 90}).collect()}
    for g in {r[1] for r in rows}:
        vals = [r[2] for r in rows if r[1] == g]
        assert got[g]["n"] == sum(v is not None for v in vals)
        assert got[g]["p50"] == _brute_percentile(vals, 50)
        assert got[g]["p90"] == _brute_percentile(vals, 90)


def test_top_k_keeps_first_rows_in_order(spark):
    df = spark.createDataFrame([(g, i, i % 3) for g in "xy" for i in range(8)], "g string, i int, v int")
    got = top_k(df, ["g"], [F.desc("v"), F.asc("i")], 3).orderBy("g", "position").collect()
    assert [(r.g, r.i, r.position) for r in got] == [
        ("x", 2, 1), ("x", 5, 2), ("x", 1, 3), ("y", 2, 1), ("y", 5, 2), ("y", 1, 3),
    ]


def test_single_row_group(spark):
    df = spark.createDataFrame([(1, "solo", 7)], "id int, g string, v long")
    r = rank_desc(df, ["g"], "v", "r", with_group_size="n").first()
    assert (r.r, r.n) == (1, 1)
    assert not math.isnan(r.r)


def test_rank_meets_no_table_of_values(spark):
    """Gains are mostly distinct, so a table of values is as long as the rows."""
    df = spark.createDataFrame(_rows(4), "id int, g string, v long")
    assert "Join" not in rank_desc(df, ["g"], "v")._jdf.queryExecution().executedPlan().toString()
