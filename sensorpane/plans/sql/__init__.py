"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file holds one query over the landed tables registered
as views under their table names (telemetry_raw, telemetry_increment,
offset_commits, window_routes, failover_commits).  Tests run them and compare with the jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
