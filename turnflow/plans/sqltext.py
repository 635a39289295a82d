"""Reference SQL statements (DuckDB dialect) that state what some jobs return.

Each ``sql/<job>.sql`` file computes the same rows as the job of that name with
its default parameters, over the input tables registered as views under their
own names. They exist to check the Spark jobs, not to run them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files("turnflow.plans").joinpath("sql", f"{job}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("turnflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
