"""DuckDB SQL stating what each query returns, one file per query.

The SQL runs over the raw tables registered as views under their names and
serves as an independent statement of each query's result in tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text for every ``<name>.sql`` file in this folder."""
    folder = resources.files(__package__)
    return {entry.name[:-4]: entry.read_text()
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
