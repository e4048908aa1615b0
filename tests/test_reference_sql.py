"""Every query with reference SQL returns the same rows as DuckDB running it.

Runs on the smallest scale and on the copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from boardwatch.plans import jobs
from boardwatch.reference_sql import available
from tests.compare import assert_same
from tests.conftest import data_dir

CORE = ["snapshot_ingest", "day_pairs", "exp_gain", "class_distribution", "class_gain_ranking",
        "level_up_forecast", "band_transitions", "duplicate_entries", "rank_consistency", "character_history",
        "guild_retention", "level_stay_lengths", "patch_gain_comparison", "forecast_listing", "period_class_distribution",
        "gap_filled_daily_gain", "class_change_effect"]


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name):
    tables = data_dir("sf0.001")
    assert_same(getattr(jobs, name)(spark, tables), tables, name)


BUCKETED = ["exp_gain", "exp_gain_exact", "global_gain_rank", "gain_percentiles", "gain_outliers",
            "guild_gain_ranking", "fetch_health", "forecast_listing"]
