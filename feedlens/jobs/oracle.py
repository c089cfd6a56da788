"""DuckDB SQL stating the expected result of jobs, for testing them.

Each ``<job>.sql`` file beside the job modules is an independent statement of
what that job returns, written over the tables registered as views under
their own names. Jobs whose result includes the run time are stated in
``<job>.untimed.sql``, which leaves the run-time column out.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job whose whole result SQL can state."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql")) if "." not in p.stem}


def untimed_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL of the result without its run-time column."""
    return {p.name.split(".")[0]: p.read_text() for p in sorted(HERE.glob("*.untimed.sql"))}
