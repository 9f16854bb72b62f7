"""DuckDB SQL that states what several named queries return, kept beside the queries as
``sql/<name>.sql``. The test suite runs each over the same tables and compares."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("obskit.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("obskit.plans").joinpath("sql", f"{name}.sql").read_text()
