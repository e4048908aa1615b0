"""Physical-plan guards: what must never appear in a query's plan.

No cartesian product or nested-loop join, no Python UDF evaluation, no
exchange into a single partition (an unpartitioned window or global sort
would put all rows in one task), and the level curve always broadcast.
"""

from __future__ import annotations

import pytest

from boardwatch.plans import jobs
from tests.conftest import data_dir

QUERIES = [
    "snapshot_ingest", "day_pairs", "exp_gain", "exp_gain_exact", "lifetime_exp_index", "level_bands",
    "class_distribution", "class_gain_ranking", "level_up_forecast", "closest_to_level_up", "class_trace",
    "band_transitions", "collection_resume", "quarantine_report", "duplicate_entries", "stale_entries",
    "error_page_summary", "late_pages", "json_file_validation", "fetch_health", "exp_anomalies", "rank_consistency",
    "class_share", "churn_rate", "class_changes", "top_gainers_per_class", "global_gain_rank", "world_daily_summary",
    "level_histogram", "band_transition_matrix", "new_and_departed", "guild_summary", "guild_gain_ranking",
    "rank_movement", "top_rank_climbers", "class_population_trend", "world_class_rollup", "weekly_class_gain",
    "level_up_events", "band_first_reached", "popularity_level_correlation", "gain_percentiles", "gain_outliers",
    "class_rank_changes", "activity_streaks", "idle_spells", "rolling_pace_forecast", "tallahart_eta",
    "retention_cohorts", "forecast_backtest", "latest_character_state", "approx_distinct_characters",
    "approx_gain_quantiles", "approx_class_heavy_hitters", "rename_candidates", "level_up_rate",
    "gap_filled_daily_gain", "class_change_effect",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_forbidden_operator(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


@pytest.mark.parametrize("name", ["exp_gain", "level_up_forecast", "tallahart_eta", "exp_anomalies"])
def test_curve_is_broadcast(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "LocalTableScan" in plan


def test_copies_of_a_key_are_shuffled_once_and_not_merged_before(spark):
    """Merging nearly unique keys before the shuffle sorts whole input files."""
    from boardwatch.operators.snapshot import deduplicate, good_entries
    from boardwatch.plans.inputs import Inputs

    above, exchange, below = _plan(deduplicate(good_entries(Inputs(spark, data_dir("sf0.001")).entries))).partition("Exchange ")
    assert "Aggregate" in above and exchange and "Aggregate" not in below and "Exchange " not in below


def test_listed_copies_are_counted_after_one_shuffle(spark):
    assert _plan(jobs.duplicate_entries(spark, data_dir("sf0.001"))).count("Exchange ") == 1


def test_rows_are_shuffled_once_for_their_positions(spark):
    """The listing's rows stay where they were sorted; only the row counts of groups are shuffled or sent around."""
    from pyspark.sql import functions as F

    from boardwatch.operators.ordering import positions

    rows = spark.range(2000).select((F.col("id") % 3).alias("g"), F.hash("id").alias("v"), "id")
    numbered = positions(rows, ["g"], [F.desc("v"), F.asc("id")])
    assert "hashpartitioning(g" in _plan(numbered) and _plan(numbered).count("Window ") == 1  # of the counts
    assert "SortMergeJoin" not in _plan(numbered) and "row_number" not in _plan(numbered)
    got = {r["id"]: r["position"] for r in numbered.collect()}
    by_group = {}
    for r in sorted(rows.collect(), key=lambda r: (r["g"], -r["v"], r["id"])):
        by_group.setdefault(r["g"], []).append(r["id"])
    assert got == {i: n for ids in by_group.values() for n, i in enumerate(ids, 1)}


def test_class_changes_and_keepers_are_summed_in_one_pass(spark):
    """Traces and gains of a character are shuffled and sorted once: what is read twice afterwards are the sums."""
    plan = _plan(jobs.class_change_effect(spark, data_dir("sf0.001")))
    assert "Union" not in plan and "character_name" not in plan


def test_stored_snapshot_and_day_pairs_are_written_with_zstd(spark):
    for name in ("class_trace", "day_pairs"):
        assert all(".zstd" in path for path in getattr(jobs, name)(spark, data_dir("sf0.001")).inputFiles()), name


def test_day_pairs_follow_the_copies_without_a_shuffle_of_their_own(spark):
    from boardwatch.operators.pairs import day_pairs
    from boardwatch.plans.inputs import Inputs

    assert _plan(day_pairs(Inputs(spark, data_dir("sf0.001")).built_snapshot)).count("Exchange ") == 1


def test_day_pairs_are_read_from_the_stored_snapshot(spark):
    plan = _plan(jobs.day_pairs(spark, data_dir("sf0.001")))
    assert "Exchange " not in plan and "Window" not in plan


def test_guild_members_are_counted_before_the_days_ahead_are_listed(spark):
    above, counted, _ = _plan(jobs.guild_retention(spark, data_dir("sf0.001"))).partition("HashAggregate(keys=[date")
    assert counted and "Generate explode" in above


def test_forecasts_and_later_levels_meet_in_one_shuffle(spark):
    plan = _plan(jobs.forecast_backtest(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning(") == 1 and "SortMergeJoin" not in plan
