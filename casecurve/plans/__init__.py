"""End-to-end jobs: each takes a SparkSession and the folder holding the tables,
plus its own parameters with the reports' defaults, and returns a DataFrame.

Some jobs ship a DuckDB statement stating the same result over the same tables
(``<job>.sql`` beside this file); the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement for job ``name``, or None when it has none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
