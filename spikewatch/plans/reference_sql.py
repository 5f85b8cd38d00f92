"""Reference SQL (DuckDB dialect) for the jobs whose answer plain SQL can state.

Each ``*.sql`` file in this folder is named after the job it checks and reads
the service's tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
