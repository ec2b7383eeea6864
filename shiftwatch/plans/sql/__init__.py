"""DuckDB statements that state what some plans return, used to test them.

Each ``<name>.sql`` computes the result of the plan of the same name over
tables registered as views ``store_polls``, ``store_zones`` and
``store_hours``. ``{shared}`` in a statement stands for the common
definitions in ``_shared_ctes.sql`` and ``{report}`` for the documented
three-range report in ``_report_ctes.sql``.
"""
from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def statement(name: str) -> str:
    """The DuckDB statement for plan ``name`` with the shared definitions filled in."""
    return filled(_read(f"{name}.sql"))


def filled(text: str) -> str:
    """A statement with the shared definitions it asks for."""
    for key, part in (("{shared}", "_shared_ctes.sql"), ("{report}", "_report_ctes.sql")):
        body = "\n".join(line for line in _read(part).splitlines() if not line.startswith("--"))
        text = text.replace(key, body)
    return text


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
