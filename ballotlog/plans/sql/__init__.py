"""DuckDB statements of what the jobs compute, used as independent checks.

Each ``<job>.sql`` states one job's result over the same tables, registered
as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The statement for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
