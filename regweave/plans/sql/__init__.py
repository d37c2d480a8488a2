"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file reads the registry and log tables as views named
after them.  The test suite runs each statement in DuckDB over the same
Parquet files and compares its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every statement in this folder."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
