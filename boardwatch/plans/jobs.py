"""One function per result table, each taking (spark, tables_dir).

``tables_dir`` holds the landed tables (rank_pages, snapshot_files,
page_fetches, level_curve) as ``<name>.parquet``.  Each function returns the
result as a lazy DataFrame built from those tables.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.operators import analyses as A
from boardwatch.operators import approx as AP
from boardwatch.operators import histories as H
from boardwatch.operators import identity as ID
from boardwatch.operators import learning as LR
from boardwatch.operators import models as M
from boardwatch.operators import periods as PD
from boardwatch.operators import quality as Q
from boardwatch.operators import snapshot as S
from boardwatch.plans import archive as AR
from boardwatch.plans import boards as BD
from boardwatch.plans import corrections as CR
from boardwatch.plans import publish as PB
from boardwatch.plans import refresh as RF
from boardwatch.plans import store
from boardwatch.plans.inputs import Inputs
from boardwatch.sources import tables
from boardwatch.sources.curve import curve_violations, load_curve, read_curve_csv
from boardwatch.sources.json_files import dated_paths, read_page_files
from boardwatch.sources.pages import file_dates, file_entries, unreadable_files


def snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the date-partitioned snapshot (with quarantined entries and the
    list of unreadable files beside it) and return the written snapshot."""
    return Inputs(spark, tables_dir).ingest()


def day_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).pairs


def exp_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).gains


def exp_gain_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return M.exp_gain_exact(i.pairs, i.lifetime)


def lifetime_exp_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return M.lifetime_exp_index(i.snapshot, i.lifetime)


def level_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.level_bands(Inputs(spark, tables_dir).snapshot)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.class_distribution(Inputs(spark, tables_dir).snapshot)


def class_distribution_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.class_distribution(Inputs(spark, tables_dir).snapshot, fill_zero=True)


def active_gainers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.active_gainers(Inputs(spark, tables_dir).gains_plain)


def class_gain_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.class_gain_ranking(Inputs(spark, tables_dir).gains_plain)


def level_up_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).forecast


def closest_to_level_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.closest_to_level_up(Inputs(spark, tables_dir).forecast)


def class_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.class_trace(Inputs(spark, tables_dir).snapshot)


def band_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.band_transitions(Inputs(spark, tables_dir).pairs)


def band_transitions_crossing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.band_transitions(Inputs(spark, tables_dir).pairs, crossing=True)


# Data quality and collector health ----------------------------------------


def curve_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_curve(Inputs(spark, tables_dir).curve_table)


def curve_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curve_violations(Inputs(spark, tables_dir).curve_table)


def collection_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.collection_coverage(Inputs(spark, tables_dir).snapshot)


def collection_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return Q.collection_resume(i.page_fetches, i.rank_pages)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.quarantine_report(Inputs(spark, tables_dir).entries)


def duplicate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.duplicate_entries(Inputs(spark, tables_dir).entries)


def stale_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.stale_entries(Inputs(spark, tables_dir).rank_pages)


def error_page_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.error_page_summary(Inputs(spark, tables_dir).rank_pages)


def late_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_pages(Inputs(spark, tables_dir).rank_pages)


def ingest_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.ingest_lag_report(Inputs(spark, tables_dir).rank_pages)


def json_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.json_file_validation(Inputs(spark, tables_dir).snapshot_files)


def fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.fetch_health(Inputs(spark, tables_dir).page_fetches)


def exp_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return Q.exp_anomalies(i.snapshot, i.curve)


def rank_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rank_consistency(Inputs(spark, tables_dir).snapshot)


# Analyses --------------------------------------------------------------------


def class_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.class_share(Inputs(spark, tables_dir).snapshot)


def churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.churn_rate(Inputs(spark, tables_dir).gains_plain)


def class_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.class_changes(M.class_trace(Inputs(spark, tables_dir).snapshot))


def top_gainers_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_gainers_per_class(Inputs(spark, tables_dir).gains_plain)


def global_gain_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.global_gain_rank(Inputs(spark, tables_dir).gains_plain)


def world_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.world_daily_summary(Inputs(spark, tables_dir).snapshot)


def level_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.level_histogram(Inputs(spark, tables_dir).snapshot)


def band_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.band_transition_matrix(Inputs(spark, tables_dir).pairs)


def new_and_departed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.new_and_departed(Inputs(spark, tables_dir).snapshot)


def guild_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return A.guild_summary(i.snapshot, i.gain_rows)


def guild_gain_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return A.guild_gain_ranking(A.guild_summary(i.snapshot, i.gain_rows))


def rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rank_movement(Inputs(spark, tables_dir).snapshot)


def top_rank_climbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_rank_climbers(A.rank_movement(Inputs(spark, tables_dir).snapshot))


def class_population_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.class_population_trend(Inputs(spark, tables_dir).snapshot)


def world_class_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.world_class_rollup(Inputs(spark, tables_dir).snapshot)


def weekly_class_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekly_class_gain(Inputs(spark, tables_dir).gains_plain)


def level_up_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.level_up_events(Inputs(spark, tables_dir).pairs)


def band_first_reached(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.band_first_reached(Inputs(spark, tables_dir).snapshot)


def popularity_level_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.popularity_level_correlation(Inputs(spark, tables_dir).snapshot)


def gain_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.gain_percentiles(Inputs(spark, tables_dir).gains_plain)


def gain_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.gain_outliers(Inputs(spark, tables_dir).gains_plain)


def level_up_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.level_up_rate(Inputs(spark, tables_dir).pairs)


def class_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.class_rank_changes(M.class_distribution(Inputs(spark, tables_dir).snapshot, fill_zero=True))


# Character histories -----------------------------------------------------------


def activity_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.activity_streaks(Inputs(spark, tables_dir).gains_plain)


def idle_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.idle_spells(Inputs(spark, tables_dir).gains_plain)


def rolling_pace_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    r = H.rolling_pace_forecast(i.gains_plain, i.forecast)
    return r.select("date", "world_name", "character_name", "need_exp_level_up", "days_used", "pace", "need_day_level_up")


def tallahart_eta(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return H.tallahart_eta(H.rolling_pace_forecast(i.gains_plain, i.forecast), i.snapshot, i.lifetime)


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.retention_cohorts(Inputs(spark, tables_dir).snapshot)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return H.forecast_backtest(i.forecast, i.snapshot)


def _snapshot_of(spark: SparkSession, tables_dir: str, dates: list[dt.date] | None) -> DataFrame:
    snapshot = Inputs(spark, tables_dir).snapshot
    return snapshot if dates is None else snapshot.where(F.col("date").isin(dates))


def latest_character_state(spark: SparkSession, tables_dir: str, state_dir: str | None = None, dates: list[dt.date] | None = None) -> DataFrame:
    """Merge the given dates (default: all) into the stored state (default: a new one) and return it."""
    new = _snapshot_of(spark, tables_dir, dates)
    return H.latest_character_state(store.merged_table(
        spark, state_dir or _run_dir(spark, "character-state"), lambda stored: H.merge_state(stored, new)))


def character_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None, dates: list[dt.date] | None = None) -> DataFrame:
    """Merge the given dates (default: all) into the stored history (default: a new one) and return its periods."""
    new = _snapshot_of(spark, tables_dir, dates)
    return PD.character_history(store.merged_table(
        spark, history_dir or _run_dir(spark, "character-history"), lambda stored: PD.merge_history(stored, new)))


def guild_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PD.guild_retention(tables.guild_memberships(spark, tables_dir), Inputs(spark, tables_dir).snapshot)


def level_stay_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return PD.level_stay_lengths(A.level_up_events(i.pairs), i.snapshot)


def patch_gain_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PD.patch_gain_comparison(Inputs(spark, tables_dir).gains_plain)


def class_gain_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PD.class_gain_forecast(Inputs(spark, tables_dir).gains_plain)


def gap_filled_daily_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return PD.gap_filled_daily_gain(i.snapshot, i.lifetime)


def class_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return PD.class_change_effect(M.class_trace(i.snapshot), i.gains_plain)


# Publishing and archives ----------------------------------------------------------


def _run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output under the work root."""
    return os.path.join(store.work_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _memory_database(spark: SparkSession) -> tuple[str, dict]:
    """An embedded in-memory database living in this Spark application."""
    name = f"boardwatch_{spark.sparkContext.applicationId}".replace("-", "_")
    return f"jdbc:derby:memory:{name};create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def daily_relational_load(spark: SparkSession, tables_dir: str, date=None, url: str | None = None,
                          properties: dict | None = None, replace: bool = False) -> DataFrame:
    """Day D (default: the latest) to relational tables; only D and D - 1 are read from the stored snapshot.

    Without ``url`` an embedded in-memory database is used.
    """
    i = Inputs(spark, tables_dir)
    if url is None:
        url, properties = _memory_database(spark)
    return PB.daily_relational_load(spark, i.snapshot, i.curve, url, date, properties, replace)


def daily_search_load(spark: SparkSession, tables_dir: str, date=None, hosts: str | None = None,
                      fallback_dir: str | None = None) -> DataFrame:
    """Day D to four search indices, read like the relational load; without ``hosts`` the documents go to JSON lines."""
    i = Inputs(spark, tables_dir)
    if hosts is None and fallback_dir is None:
        fallback_dir = _run_dir(spark, "search")
    return PB.daily_search_load(spark, i.snapshot, i.curve, date, hosts, None, fallback_dir)


def daily_from_files(spark: SparkSession, folder: str, curve_csv: str, date, out_dir: str) -> DataFrame:
    """Day D's six result tables from the saved files ranking_<date>*.json of D and D - 1 and the curve CSV."""
    day = dt.date.fromisoformat(str(date))
    return daily_from_saved(spark, read_page_files(spark, dated_paths(folder, [str(day - dt.timedelta(days=1)), str(day)])), curve_csv, day, out_dir)


def daily_from_saved(spark: SparkSession, files: DataFrame, curve_csv: str, date=None, out_dir: str | None = None) -> DataFrame:
    """Day D's six result tables from saved files (file_name, saved_at, body) and the curve CSV, without landed pages.

    D is by default the latest date in any file name.  Only files whose name
    holds D or the day before are read.  Each table becomes a CSV folder under
    ``out_dir``, in display order.  Files that don't parse are listed in a table
    beside it, ``<out_dir>-unreadable``.  Returns the rows written per table.
    """
    names = file_dates(F.col("file_name"))
    date = date or files.agg(F.max(F.array_max(names))).first()[0]
    day, out_dir = dt.date.fromisoformat(str(date)), out_dir or _run_dir(spark, "from-files")
    files = files.where(F.arrays_overlap(names, F.array(F.lit(str(day)), F.lit(str(day - dt.timedelta(days=1))))))
    snapshot = S.deduplicate(S.good_entries(file_entries(files)))
    kept, written = [], []
    try:
        for name, rows in PB.build_models(snapshot, load_curve(read_curve_csv(spark, curve_csv)), day, day, keep=kept).items():
            count = PB.count_and_write(M.for_display(name, rows), lambda df, name=name: df.write.option("header", True).csv(os.path.join(out_dir, name)))
            written.append((name, day, count))
    finally:
        for frame in kept:
            frame.unpersist()
    unreadable_files(files).write.option("header", True).csv(f"{out_dir}-unreadable")
    return spark.createDataFrame(written, "table_name string, date date, rows bigint")


def incremental_snapshot_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None, days: list[dt.date] | None = None,
                                 results_dir: str | None = None) -> DataFrame:
    """Apply what arrived on the given days (default: all, to a new store) to the stored snapshot, and report the changes.

    Then the daily result tables of the dates touched, and of the days after
    them, are rebuilt from the stored snapshot.
    """
    i = Inputs(spark, tables_dir)
    store_dir = store_dir or _run_dir(spark, "snapshot")
    days = RF.arrival_days(i.rank_pages, i.snapshot_files) if days is None else sorted(days)
    dates = RF.apply_arrivals(spark, store_dir, i.rank_pages, i.snapshot_files, *days) if days else []
    touched = {date + dt.timedelta(days=later) for date in dates for later in (0, 1)}
    if touched:
        PB.rebuild_dates(spark, RF.stored_snapshot(spark, store_dir), i.curve, sorted(touched), results_dir or f"{store_dir}-results")
    return RF.changes(spark, store_dir, days)


def forecast_listing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each world's forecasts of a day as one listing of gzipped JSON lines, in order of position, and return them all."""
    listing = M.forecast_listing(Inputs(spark, tables_dir).forecast)
    place = ["date", "world_name", "position"]
    # The rows come in ranges of this order already.
    (listing.sortWithinPartitions(*place)
     .write.partitionBy("date", "world_name").option("compression", "gzip").json(out_dir or _run_dir(spark, "forecasts")))
    return listing


def period_class_distribution(spark: SparkSession, tables_dir: str, unit: str = "week", out_dir: str | None = None) -> DataFrame:
    """Write the merged page archive and build the class distribution of whole periods from it alone."""
    i = Inputs(spark, tables_dir)
    path = out_dir or _run_dir(spark, "archive")
    AR.write_archive(AR.all_pages(i.rank_pages, i.snapshot_files), path)
    return M.period_class_distribution(S.deduplicate(S.good_entries(AR.archive_entries(AR.read_archive(spark, path)))), unit)


def complete_board_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the result tables of all boards that were collected in full, and tell the state of every board."""
    i = Inputs(spark, tables_dir)
    return BD.publish_complete_boards(
        spark, Q.board_completeness(i.page_fetches, i.rank_pages), i.snapshot, i.pairs, i.curve, out_dir or _run_dir(spark, "boards"))


def published_result_corrections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct the published result tables after late pages, and count what differs from each date's first publication."""
    i = Inputs(spark, tables_dir)
    return CR.correct_published(spark, S.good_entries(i.entries), i.snapshot, i.pairs, i.curve, out_dir or _run_dir(spark, "published"))


def date_range_backfill(spark: SparkSession, tables_dir: str, start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """Rebuild all result tables for [start, end] (default: every snapshot date)."""
    i = Inputs(spark, tables_dir)
    if start is None or end is None:
        lo, hi = Q.snapshot_date_bounds(i.snapshot)
        start, end = start or lo, end or hi
    return PB.date_range_backfill(spark, i.snapshot, i.curve, start, end, out_dir or _run_dir(spark, "backfill"), pairs=i.pairs)


def snapshot_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all pages into one JSON-lines archive and return its page index, read back.

    Files that do not parse are listed in a table beside it, ``<archive>-unreadable``.
    """
    i = Inputs(spark, tables_dir)
    path = out_dir or _run_dir(spark, "archive")
    unreadable_files(i.snapshot_files).write.parquet(f"{path}-unreadable")
    AR.write_archive(AR.all_pages(i.rank_pages, i.snapshot_files), path)
    return AR.page_index(AR.read_archive(spark, path))


def period_merge(spark: SparkSession, tables_dir: str, unit: str = "week", out_dir: str | None = None) -> DataFrame:
    """One archive unit per period and world, and the counts per unit, read back."""
    i = Inputs(spark, tables_dir)
    path = out_dir or _run_dir(spark, f"archive-{unit}")
    pages = AR.with_period(AR.all_pages(i.rank_pages, i.snapshot_files), unit)
    AR.write_archive(pages, path, ["period_start", "world_name"])
    return AR.period_summary(AR.read_archive(spark, path), unit)


# Approximate summaries --------------------------------------------------------------


def approx_distinct_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.approx_distinct_characters(Inputs(spark, tables_dir).entries)


def approx_gain_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.approx_gain_quantiles(Inputs(spark, tables_dir).gains_plain)


def approx_class_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.approx_class_heavy_hitters(Inputs(spark, tables_dir).snapshot)


# Renames -------------------------------------------------------------------------------


def rename_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return ID.rename_candidates(i.snapshot, i.lifetime)


def identity_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return ID.identity_chains(i.snapshot, ID.rename_candidates(i.snapshot, i.lifetime))


# Learned models ------------------------------------------------------------------------


def churn_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    _, last = Q.snapshot_date_bounds(i.snapshot)
    return LR.churn_prediction(i.gains_plain, last)


def days_to_level_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return LR.days_to_level_regression(i.gains_plain, i.forecast, i.snapshot)


def player_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return LR.player_segments(i.gains_plain, i.snapshot)
