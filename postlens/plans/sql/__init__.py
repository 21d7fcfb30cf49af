"""DuckDB SQL stating what the batch jobs return, one file per job.

Each file runs over views named after the tables (``tweets``,
``dump_lines``, ``load_days``); the tests compare every job with its file.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Job names that have a SQL statement."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The SQL statement of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
