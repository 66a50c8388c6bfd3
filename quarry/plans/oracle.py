"""DuckDB SQL that states independently what some jobs return.

Each ``NAME.sql`` file beside the job modules computes the result of job
``NAME`` over views named after the raw tables; the tests run it in DuckDB
and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("quarry.plans")
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
