"""Reference SQL of the queries, for checking them against an independent engine.

Each ``<name>.sql`` file beside the operators states what a query returns in
plain SQL (DuckDB dialect) over the landed tables registered as views under
their own names.  ``_views.sql`` holds the shared views (entries, snapshot,
pairs, gains) every statement may use.  Tests run these statements and compare
their rows with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).parent / "operators" / "sql"]


def _find(name: str) -> Path:
    for d in SQL_DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.stem for d in SQL_DIRS for p in d.glob("*.sql") if not p.stem.startswith("_"))


def compose(body: str) -> str:
    """A statement over the shared views: ``body`` may use any of them."""
    raw = (SQL_DIRS[0] / "_views.sql").read_text()
    views = "\n".join(line for line in raw.splitlines() if not line.lstrip().startswith("--"))
    return f"WITH {views}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n) AS result"


def reference_sql(name: str) -> str:
    """The full statement for ``name``: shared views, then the query."""
    return compose(_find(name).read_text())
