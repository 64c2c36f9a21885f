"""SQL statements of the named queries, for checking them with another engine.

Each ``sql/<query>.sql`` file states, in DuckDB SQL over views named after the
tables, what the query of that name returns.  Computed doubles are rounded
with the same expression as the queries (``round(x + 1e-9, 6) + 0.0``).
Queries whose result is approximate by design have no statement.
"""

from __future__ import annotations

from importlib import resources


def load_oracle_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    folder = resources.files("ratecraft.jobs") / "sql"
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in sorted(folder.iterdir(), key=lambda p: p.name)
        if p.name.endswith(".sql")
    }
