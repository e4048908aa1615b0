"""Readers of saved JSON bodies and the level curve.

The bodies below are made up for the tests: with and without a byte order
mark, truncated, not an array, with error pages and an empty page.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boardwatch.operators.snapshot import build_snapshot
from boardwatch.schemas import RANK_PAGES, SNAPSHOT_FILES
from boardwatch.sources import pages as P
from boardwatch.sources.curve import CurveError, curve_violations, load_curve

ENTRY = '{"date": "2024-08-08", "ranking": %d, "character_name": "%s", "world_name": "w", "class_name": "전사", "sub_class_name": "%s", "character_level": 280, "character_exp": %d, "extra": 1}'


def _body(*pages, bom=True):
    return ("﻿" if bom else "") + "[\n\t" + ",\n\t".join(pages) + "\n]"


def _files(spark):
    good = _body('{"ranking": [%s, %s]}' % (ENTRY % (1, "가", "히어로", 5), ENTRY % (2, "b", "", 7)),
                 '{"error": {"name": "E", "message": "made-up"}}', '{"ranking": []}')
    plain = _body('{"ranking": [%s]}' % (ENTRY % (3, "c", "팔라딘", 1)), bom=False)
    truncated = good[: len(good) // 2]
    rows = [
        ("ranking_2024-08-08_w_000001.json", None, good),
        ("ranking_2024-08-08_w_000201.json", None, plain),
        ("ranking_2024-08-08_w_000401.json", None, truncated),
        ("ranking_2024-08-08_w_000601.json", None, '{"ranking": []}'),
    ]
    return spark.createDataFrame(rows, SNAPSHOT_FILES)


def test_file_entries_with_and_without_bom(spark):
    e = P.file_entries(_files(spark)).collect()
    assert sorted((r.character_name, r.page_index, r.entry_index) for r in e) == [("b", 0, 1), ("c", 0, 0), ("가", 0, 0)]
    assert {r.source_date for r in e} == {"2024-08-08"}


def test_unreadable_files_are_listed(spark):
    bad = {r.file_name for r in P.unreadable_files(_files(spark)).collect()}
    assert bad == {"ranking_2024-08-08_w_000401.json", "ranking_2024-08-08_w_000601.json"}


def test_snapshot_from_files_and_class_fallback(spark):
    empty_pages = spark.createDataFrame([], RANK_PAGES)
    snap = {r.character_name: r["class"] for r in build_snapshot(empty_pages, _files(spark)).collect()}
    assert snap == {"가": "히어로", "b": "전사", "c": "팔라딘"}


def test_curve_validation_reports_and_load_fails(spark):
    bad = spark.createDataFrame(
        [(0, 260, 100), (1, 261, 90), (2, 261, 95), (3, 263, None), (4, 264, -1)], "idx int, level bigint, need_exp bigint"
    )
    found = {(r.level, r.rule) for r in curve_violations(bad, first_level=260, last_level=265).collect()}
    assert {(261, "duplicate_level"), (261, "not_increasing"), (263, "null_value"), (264, "non_positive"),
            (262, "missing_level"), (265, "missing_level")} <= found
    with pytest.raises(CurveError):
        load_curve(bad)
    good = spark.createDataFrame([(i, 260 + i, 100 + i) for i in range(40)], "idx int, level bigint, need_exp bigint")
    assert load_curve(good).count() == 40
    assert curve_violations(good).count() == 0


def test_reading_with_explicit_schema_prunes_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, "2024-08-08", "w", 1, None, None, None)], RANK_PAGES)
    path = str(tmp_path / "rank_pages.parquet")
    df.write.parquet(path)
    from boardwatch.sources.tables import rank_pages

    plan = rank_pages(spark, str(tmp_path)).select("fetch_id").where(F.col("page_no") == 1)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page_no), EqualTo(page_no,1)]" in plan
    assert "ranking" not in plan.split("ReadSchema:")[1]


def test_reading_saved_files_from_disk(spark, tmp_path):
    from boardwatch.sources.json_files import read_page_files

    body = _body('{"ranking": [%s]}' % (ENTRY % (1, "가", "히어로", 5)))
    (tmp_path / "ranking_2024-08-08_w_000001.json").write_text(body, encoding="utf-8")
    (tmp_path / "ranking_2024-08-09_w_000001.json").write_text(body[:20], encoding="utf-8")
    files = read_page_files(spark, str(tmp_path / "ranking_*.json"))
    assert {r.file_name for r in P.unreadable_files(files).collect()} == {"ranking_2024-08-09_w_000001.json"}
    entries = P.file_entries(files).collect()
    assert [(e.character_name, e.source_date) for e in entries] == [("가", "2024-08-08")]


def test_curve_csv_with_unnamed_index_and_crlf(spark, tmp_path):
    from boardwatch.sources.curve import read_curve_csv

    lines = [",level,need_exp"] + [f"{i},{260 + i},{(i + 5) * 1000}" for i in range(40)]
    path = tmp_path / "curve.csv"
    path.write_bytes(("\r\n".join(lines) + "\r\n").encode())
    curve = load_curve(read_curve_csv(spark, str(path)))
    rows = curve.orderBy("level").collect()
    assert len(rows) == 40 and (rows[0].level, rows[0].need_exp) == (260, 5000) and rows[-1].level == 299
