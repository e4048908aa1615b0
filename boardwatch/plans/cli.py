"""Command-line entry for spark-submit.

    spark-submit -m boardwatch.plans.cli ingest   --tables DIR --out DIR [--start D --end D]
    spark-submit -m boardwatch.plans.cli daily    --tables DIR [--date D] --jdbc-url URL [--replace] [--snapshot DIR]
    spark-submit -m boardwatch.plans.cli search   --tables DIR [--date D] (--es-nodes HOSTS | --out DIR)
    spark-submit -m boardwatch.plans.cli backfill --tables DIR --start D --end D --out DIR
    spark-submit -m boardwatch.plans.cli files    --folder DIR --curve CSV --date D --out DIR
    spark-submit -m boardwatch.plans.cli query    --tables DIR --name NAME --out DIR

Database users and passwords are read from the environment variables named by
--jdbc-user-env and --jdbc-password-env; no connection setting lives in code.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from pyspark.sql import SparkSession

from boardwatch.operators.snapshot import build_snapshot_range, read_snapshot, write_snapshot
from boardwatch.plans import jobs, publish
from boardwatch.sources import tables
from boardwatch.sources.curve import load_curve


def _jdbc_properties(args) -> dict:
    props = {}
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    if args.jdbc_user_env:
        props["user"] = os.environ[args.jdbc_user_env]
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    return props


def _from_snapshot(spark: SparkSession, args) -> None:
    """Publish from a written snapshot table, reading only the dates needed."""
    curve = load_curve(tables.level_curve_table(spark, args.tables))
    if args.command == "backfill":
        first = dt.date.fromisoformat(args.start) - dt.timedelta(days=1)
        snap = read_snapshot(spark, args.snapshot, first, args.end)
        publish.date_range_backfill(spark, snap, curve, args.start, args.end, args.out).show()
        return
    if args.date is None:
        raise SystemExit("--date is required with --snapshot")
    day = dt.date.fromisoformat(args.date)
    snap = read_snapshot(spark, args.snapshot, day - dt.timedelta(days=1), day)
    if args.command == "daily":
        publish.daily_relational_load(spark, snap, curve, args.jdbc_url, day, _jdbc_properties(args), args.replace).show()
    else:
        publish.daily_search_load(spark, snap, curve, day, args.es_nodes, None, args.out).show()


def arguments(argv: list[str] | None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="boardwatch")
    p.add_argument("command", choices=["ingest", "daily", "search", "backfill", "files", "query"])
    p.add_argument("--tables", help="folder with the landed tables (all commands but files)")
    p.add_argument("--folder", help="folder with saved ranking_<date>*.json files")
    p.add_argument("--curve", help="level curve CSV for the files command")
    p.add_argument("--date")
    p.add_argument("--start")
    p.add_argument("--end")
    p.add_argument("--out")
    p.add_argument("--name", help="query to run with the 'query' command")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-driver")
    p.add_argument("--jdbc-user-env")
    p.add_argument("--jdbc-password-env")
    p.add_argument("--replace", action="store_true")
    p.add_argument("--es-nodes")
    p.add_argument("--snapshot", help="written snapshot table to read instead of the landed pages")
    args = p.parse_args(argv)
    needed = {"files": ["folder", "curve", "date", "out"], "daily": ["tables", "jdbc_url"]}.get(args.command, ["tables"])
    if missing := [name for name in needed if not getattr(args, name)]:
        p.error(f"{args.command} needs " + ", ".join(f"--{name.replace('_', '-')}" for name in missing))
    return args


def run(spark: SparkSession, argv: list[str] | None = None) -> None:
    """Run one command in a given session."""
    args = arguments(argv)
    if args.command == "ingest":
        if args.start and args.end:
            snap = build_snapshot_range(tables.rank_pages(spark, args.tables), tables.snapshot_files(spark, args.tables),
                                        args.start, args.end)
        else:
            snap = jobs.snapshot_ingest(spark, args.tables)
        write_snapshot(snap, args.out)
    elif args.command == "files":
        jobs.daily_from_files(spark, args.folder, args.curve, args.date, args.out)
    elif args.snapshot and args.command in ("daily", "search", "backfill"):
        _from_snapshot(spark, args)
    elif args.command == "daily":
        jobs.daily_relational_load(spark, args.tables, args.date, args.jdbc_url, _jdbc_properties(args), args.replace).show()
    elif args.command == "search":
        jobs.daily_search_load(spark, args.tables, args.date, args.es_nodes, args.out).show()
    elif args.command == "backfill":
        jobs.date_range_backfill(spark, args.tables, args.start, args.end, args.out).show()
    else:
        getattr(jobs, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


def main(argv: list[str] | None = None) -> None:
    command = arguments(argv).command
    run(SparkSession.builder.appName(f"boardwatch-{command}").getOrCreate(), argv)


if __name__ == "__main__":
    main()
