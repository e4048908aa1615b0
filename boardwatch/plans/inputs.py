"""Lazy access to the landed tables and the frames every job derives from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from boardwatch.config import DEFAULT_SETTINGS, Settings
from boardwatch.operators import models as M
from boardwatch.operators.pairs import day_pairs
from boardwatch.operators.snapshot import deduplicate, good_entries
from boardwatch.plans.landed import LandedTables
from boardwatch.sources import pages as P
from boardwatch.sources import tables
from boardwatch.sources.curve import lifetime_table, load_curve


class Inputs:
    """The landed tables of one folder and the snapshot, pairs and gains built on them.

    Nothing is computed on construction; each property builds a lazy plan
    (loading the curve runs its small validation job).
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        use_files: bool = True,
        materialize: bool = True,
    ):
        self.spark = spark
        self.materialize = materialize
        self.tables_dir = tables_dir
        self.settings = settings
        self.use_files = use_files

    @cached_property
    def rank_pages(self) -> DataFrame:
        return tables.rank_pages(self.spark, self.tables_dir)

    @cached_property
    def snapshot_files(self) -> DataFrame:
        return tables.snapshot_files(self.spark, self.tables_dir)

    @cached_property
    def page_fetches(self) -> DataFrame:
        return tables.page_fetches(self.spark, self.tables_dir)

    @cached_property
    def curve_table(self) -> DataFrame:
        return tables.level_curve_table(self.spark, self.tables_dir)

    @cached_property
    def curve(self) -> DataFrame:
        return load_curve(self.curve_table, self.settings)

    @cached_property
    def lifetime(self) -> DataFrame:
        return lifetime_table(self.curve, self.settings)

    @cached_property
    def entries(self) -> DataFrame:
        return P.raw_entries(self.rank_pages, self.snapshot_files if self.use_files else None)

    @cached_property
    def built_snapshot(self) -> DataFrame:
        """The snapshot computed from the landed tables in this plan."""
        return deduplicate(good_entries(self.entries))

    @cached_property
    def landed(self) -> LandedTables:
        return LandedTables(self.spark, self.tables_dir, self.use_files)

    @cached_property
    def snapshot(self) -> DataFrame:
        """The stored snapshot table, after it took in the landed files that are new."""
        return self.landed.snapshot() if self.materialize else self.built_snapshot

    def ingest(self) -> DataFrame:
        """Bring the stored snapshot, quarantined entries and list of unreadable files up to date; returns the snapshot."""
        self.landed.quarantine()
        self.landed.unreadable_files()
        return self.snapshot

    @cached_property
    def pairs(self) -> DataFrame:
        """Day pairs, stored beside the snapshot."""
        return self.landed.day_pairs() if self.materialize else day_pairs(self.snapshot)

    @cached_property
    def gains(self) -> DataFrame:
        return M.exp_gain(self.pairs, self.curve)

    @cached_property
    def forecast(self) -> DataFrame:
        return M.level_up_forecast(M.gains_for_forecast(self.pairs, self.curve), self.curve, self.settings)

    @cached_property
    def gain_rows(self) -> DataFrame:
        return M.gain_rows(self.snapshot, self.curve)

    @cached_property
    def gains_plain(self) -> DataFrame:
        """exp_gain rows without the rank, for consumers that do not need it."""
        return M.gains_for_forecast(self.pairs, self.curve)
