"""Tables built from the landed files, brought up to date by reading only what is new.

A stored table consists of folders, one per date or one per run, and of a list
that names these folders and the files already taken in. New files cost their
own dates: their entries are merged with the stored copies of the same dates,
and only these dates are written again, to a folder of the run's own. The list
is written last, so a stopped run leaves the table as it was, and of two runs at
once the later list counts, which is complete in itself. If a file was changed
or removed, or the code of the rules differs, the table is built anew.

Snapshot rows carry the character's values of the day before, found in the
shuffle that picks the copies. Day pairs are read from them. Only the pairs of
a date whose day before was written later are worked out and stored apart.

Folders that a later run replaced stay for readers at work; the shared folder's
own retention rules can remove them.
"""

from __future__ import annotations

import hashlib
import inspect
import os
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardwatch import schemas
from boardwatch.checkpoints import work_root
from boardwatch.functions import columns
from boardwatch.operators import pairs, snapshot
from boardwatch.functions.columns import effective_class
from boardwatch.operators.pairs import PREVIOUS, day_pairs, pair_rows, with_previous_day
from boardwatch.operators.snapshot import KEY, candidates, good_entries, preferred, quarantined_entries, snapshot_rows
from boardwatch.plans.store import date_folders, finished_tables
from boardwatch.sources import pages, tables

#: Modules whose rules decide what the stored tables hold.
RULES = (schemas, columns, pages, snapshot, pairs)
QUARANTINE_COLUMNS = ["source_date", "reason", "source_kind", "fetch_id", "file_name", "page_index", "entry_index",
                      "date", "world_name", "character_name"]


def _files(spark: SparkSession, path: str) -> dict[str, str]:
    """Path of each data file under ``path``, by its path, size and modification time."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, listed = {}, fs.listFiles(root, True)
    while listed.hasNext():
        status = listed.next()
        if not status.getPath().getName().startswith(("_", ".")):
            name = status.getPath().toString()
            found[f"{name}:{status.getLen()}:{status.getModificationTime()}"] = name
    return found


def _day_before(date: str) -> str:
    """The day before, also of years that Python's dates don't reach."""
    return SparkSession.active().sparkContext._jvm.java.time.LocalDate.parse(date).minusDays(1).toString()


def _as_copies(stored: DataFrame) -> DataFrame:
    """Stored columns as key and ``best``, which orders the copies of a key by preference."""
    return stored.select(*KEY, F.struct(*[F.col(c) for c in stored.columns if c not in KEY and not c.startswith("prev_")]).alias("best"))


def _with_day_before(copies: DataFrame) -> DataFrame:
    """Preferred copies in the columns that are stored, with the character's values of the day before."""
    return with_previous_day(copies.select(*KEY, "best.*").withColumn("class", effective_class()), PREVIOUS).drop("class")


class LandedTables:
    """The stored snapshot, day pairs, quarantined entries and unreadable files of one folder of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, use_files: bool = True):
        self.spark, self.tables_dir = spark, tables_dir
        names = ["rank_pages", "snapshot_files"] if use_files else ["rank_pages"]
        self.files = {name: _files(spark, tables.table_path(tables_dir, name)) for name in names}
        rules = "".join([*map(inspect.getsource, RULES), tables_dir, *names])
        self.root = os.path.join(work_root(spark), "tables", hashlib.sha256(rules.encode()).hexdigest()[:20])

    def _take_in(self, name: str, inputs: set[str], write: Callable[[set[str], dict[str, str], str], None],
                 by_date: bool = True, replaceable: bool = False) -> dict[str, str]:
        """Folders of the stored table ``name`` after it took in all ``inputs``.

        ``write(new, held, folder)`` writes what the new inputs add or alter;
        ``held`` are the folders so far. ``replaceable`` inputs may be gone
        without a new build, as long as any stay: what came in their place is
        among the new ones.
        """
        lists = os.path.join(self.root, name, "lists")
        versions = sorted(finished_tables(self.spark, lists))
        schema = "input string, part string, path string"
        rows = self.spark.read.schema(schema).parquet(os.path.join(lists, versions[-1])).collect() if versions else []
        known = {r["input"] for r in rows if r["input"] is not None}
        held = {r["part"]: r["path"] for r in rows if r["part"] is not None}
        if versions and known == inputs:
            return held
        if not (known & inputs if replaceable else known <= inputs):
            known, held = set(), {}
        version = f"{int(versions[-1].split('-')[0]) + 1 if versions else 1:08d}-{uuid.uuid4().hex[:12]}"
        folder = os.path.join(self.root, name, "rows", f"version={version}")
        write(inputs - known, held, folder)
        held = held | (date_folders(self.spark, folder) if by_date else {version: folder})
        listed = [(i, None, None) for i in inputs] + [(None, part, path) for part, path in held.items()]
        self.spark.createDataFrame(listed, schema).coalesce(1).write.parquet(os.path.join(lists, version))
        return held

    def _read(self, name: str, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).option("basePath", os.path.join(self.root, name, "rows")).parquet(*folders)
        return stored.select(*schema.fieldNames())

    def _landed(self, name: str, new: set[str]) -> DataFrame:
        """Rows of the new files of a landed table."""
        return tables.read_table(self.spark, self.tables_dir, name, [path for key, path in self.files.get(name, {}).items() if key in new])

    def _entries(self, new: set[str]) -> DataFrame:
        return pages.raw_entries(self._landed("rank_pages", new), self._landed("snapshot_files", new))

    @cached_property
    def _inputs(self) -> set[str]:
        return set().union(*self.files.values())

    def _copies(self, new: set[str]) -> DataFrame:
        """The preferred copy of each key in the new files."""
        return self._entries(new).transform(good_entries).transform(candidates).transform(preferred)

    @cached_property
    def snapshot_folders(self) -> dict[str, str]:
        """The folder that holds each date of the snapshot, all landed files taken in."""
        def write(new: set[str], held: dict[str, str], folder: str) -> None:
            copies = self._copies(new)
            if held:
                copies = copies.persist()
                dates = {r["date"] for r in copies.select(F.col("date").cast("string")).distinct().collect()}
                near = dates | set(map(_day_before, dates))
                stored = self._read("snapshot", [path for date, path in held.items() if date in near], self._snapshot_schema)
                merged = copies.union(_as_copies(stored)).transform(preferred).transform(_with_day_before).where(F.col("date").cast("string").isin(*dates))
            else:
                merged = _with_day_before(copies)
            merged.write.partitionBy("date").option("compression", "zstd").parquet(folder)
            copies.unpersist()

        return self._take_in("snapshot", self._inputs, write)

    @cached_property
    def _snapshot_schema(self) -> StructType:
        return _with_day_before(self._copies(set())).schema

    def _stored_snapshot(self, dates: set[str]) -> DataFrame:
        return self._read("snapshot", [path for date, path in self.snapshot_folders.items() if date in dates], self._snapshot_schema)

    def snapshot(self) -> DataFrame:
        """The snapshot of all landed files."""
        return self._stored_snapshot(set(self.snapshot_folders)).transform(_as_copies).transform(snapshot_rows)

    def day_pairs(self) -> DataFrame:
        """Day pairs of the whole snapshot."""
        folders = self.snapshot_folders
        # Paths hold the number of the run that wrote them, which rises.
        late = {date: f"{folders[before]} {path}" for date, path in folders.items()
                if os.path.dirname(folders.get(before := _day_before(date), "")) > os.path.dirname(path)}
        found = self._stored_snapshot(set(folders) - set(late)).withColumn("class", effective_class()).transform(pair_rows)
        if not late:
            return found

        def write(new: set[str], held: dict[str, str], folder: str) -> None:
            dates = {date for date, both in late.items() if both in new}
            near = self._stored_snapshot(dates | set(map(_day_before, dates))).transform(_as_copies).transform(snapshot_rows)
            pairs = day_pairs(near).where(F.col("date").cast("string").isin(*dates))
            pairs.write.partitionBy("date").option("compression", "zstd").parquet(folder)

        apart = self._take_in("day_pairs", set(late.values()), write, replaceable=True)
        return found.union(self._read("day_pairs", [path for date, path in apart.items() if date in late], found.schema))

    def _appended(self, name: str, inputs: set[str], build: Callable[[set[str]], DataFrame]) -> DataFrame:
        """A table to which each run adds the rows of what is new."""
        folders = self._take_in(name, inputs, lambda new, held, folder: build(new).write.parquet(folder), by_date=False)
        return self._read(name, list(folders.values()), build(set()).schema)

    def quarantine(self) -> DataFrame:
        """Entries set aside by the snapshot, with reason and source."""
        return self._appended("quarantine", self._inputs, lambda new: quarantined_entries(self._entries(new)).select(*QUARANTINE_COLUMNS))

    def unreadable_files(self) -> DataFrame:
        """Saved files that do not parse."""
        return self._appended("unreadable_files", set(self.files.get("snapshot_files", {})),
                              lambda new: pages.unreadable_files(self._landed("snapshot_files", new)))
