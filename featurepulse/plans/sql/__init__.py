"""SQL statements that state what some named queries return.

Each ``<name>.sql`` file is plain SQL over the warehouse tables registered as
views under their own names (usage_events, daily_rollups, ...).  They are
written for DuckDB and serve as independent checks of the Spark queries of the
same name; none of the Spark code uses them.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of all queries that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
