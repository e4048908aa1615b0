"""Pages and ranking entries from landed pages and saved JSON files.

Two sources feed the snapshot:

* ``rank_pages`` rows, one per API response; ``ranking`` is NULL for an error
  body.
* ``snapshot_files`` rows, one per saved file whose ``body`` is a JSON array of
  pages, usually behind a UTF-8 byte order mark.  Truncated bodies do not parse.

A body is split into its pages with ``from_json(..., array<string>)``: it yields
NULL unless the text is a JSON array, and keeps each element as raw JSON so an
odd element cannot spoil its neighbours.  Each page is then parsed on its own.
Everything is a column expression, so each file is parsed inside the task that
reads it and no file passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardwatch import schemas

BOM = "﻿"
DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
ENTRY_FIELDS = [f.name for f in schemas.ENTRY.fields]


def strip_bom(body: Column) -> Column:
    """The body without one leading byte order mark."""
    return F.when(F.startswith(body, F.lit(BOM)), F.substr(body, F.lit(2))).otherwise(body)


def split_pages(body: Column) -> Column:
    """Array of raw page texts, or NULL when the body is not a JSON array."""
    return F.from_json(strip_bom(body), T.ArrayType(T.StringType()))


def file_dates(file_name: Column) -> Column:
    """All yyyy-MM-dd dates written in a file name, in order."""
    return F.regexp_extract_all(file_name, F.lit(DATE_PATTERN), 0)


def file_pages(snapshot_files: DataFrame) -> DataFrame:
    """One row per page of every parseable file.

    Columns: file_name, saved_at, source_dates (dates in the file name),
    page_index (0-based), page_text (raw JSON of the page), page (parsed).
    """
    files = snapshot_files.select(
        "file_name",
        "saved_at",
        file_dates(F.col("file_name")).alias("source_dates"),
        split_pages(F.col("body")).alias("pages"),
    ).where(F.col("pages").isNotNull())
    return files.select(
        "file_name",
        "saved_at",
        "source_dates",
        F.posexplode("pages").alias("page_index", "page_text"),
    ).withColumn("page", F.from_json("page_text", schemas.PAGE))


def unreadable_files(snapshot_files: DataFrame) -> DataFrame:
    """Files whose body is not a JSON array of pages, kept aside for review."""
    return snapshot_files.where(split_pages(F.col("body")).isNull()).select(
        "file_name", "saved_at", F.length("body").alias("body_chars")
    )


def _entry_columns() -> list[Column]:
    return [F.col("e").getField(name).alias(name) for name in ENTRY_FIELDS]


def page_entries(rank_pages: DataFrame) -> DataFrame:
    """Raw entries of the landed pages with their provenance.

    Provenance columns: source_kind 'fetch', fetch_id, file_name NULL,
    source_time (fetched_at), source_date (file_date), source_dates,
    page_index 0 and entry_index (0-based position in the page).
    """
    pages = rank_pages.where(F.col("ranking").isNotNull()).select(
        "fetch_id", "file_date", "fetched_at", F.posexplode("ranking").alias("entry_index", "e")
    )
    return pages.select(
        *_entry_columns(),
        F.lit("fetch").alias("source_kind"),
        F.col("fetch_id"),
        F.lit(None).cast("string").alias("file_name"),
        F.col("fetched_at").alias("source_time"),
        F.col("file_date").alias("source_date"),
        F.array(F.col("file_date")).alias("source_dates"),
        F.lit(0).alias("page_index"),
        F.col("entry_index"),
    )


def file_entries(snapshot_files: DataFrame) -> DataFrame:
    """Raw entries of every parseable saved file, with the same provenance columns."""
    pages = file_pages(snapshot_files).select(
        "file_name",
        "saved_at",
        "source_dates",
        "page_index",
        F.posexplode(F.col("page").getField("ranking")).alias("entry_index", "e"),
    )
    return pages.select(
        *_entry_columns(),
        F.lit("file").alias("source_kind"),
        F.lit(None).cast("bigint").alias("fetch_id"),
        F.col("file_name"),
        F.col("saved_at").alias("source_time"),
        F.element_at("source_dates", 1).alias("source_date"),
        F.col("source_dates"),
        F.col("page_index"),
        F.col("entry_index"),
    )


def raw_entries(rank_pages: DataFrame, snapshot_files: DataFrame | None = None) -> DataFrame:
    """All raw entries of both sources, duplicates and bad entries included."""
    entries = page_entries(rank_pages)
    if snapshot_files is not None:
        entries = entries.unionByName(file_entries(snapshot_files))
    return entries
