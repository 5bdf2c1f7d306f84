"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file here is DuckDB SQL over the input tables, which
are registered as views under their own names.  Tests compare the Spark
query with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
