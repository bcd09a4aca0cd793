"""Reference SQL (DuckDB dialect) that states what a job returns.

Each file in ``sql/`` is named after the job it describes and reads the
source tables by their table names. Files may use the building blocks below by
name, which are prepended as common table expressions. The SQL serves as an
independent statement of the expected result in tests; the jobs themselves
never run it.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

BUILDING_BLOCKS = {
    "current_first_round": "prepare_first_round",
    "current_runoff": "prepare_runoff",
    "distinct_measures": "distinct_measures",
    "delivered_first_round": "delivered_first_round",
    "mended_deliveries": "repair_first_round",
    "mended_first_round": "mended_first_round",
    "scenario_coverage": "coverage_summary",
    "scenario_leaders": "latest_leaders",
    "latest_duels": "latest_duel_summary",
}

# Building blocks that no job returns.
BLOCKS_ONLY = ("distinct_measures", "delivered_first_round", "mended_first_round")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in BLOCKS_ONLY)


def compose(body: str, skip: str | None = None) -> str:
    """``body`` with the building blocks it names, and those that they name,
    prepended as CTEs."""
    ctes = {}

    def add(text: str) -> None:
        for rel, block in BUILDING_BLOCKS.items():
            if block != skip and rel not in ctes and re.search(rf"\b{rel}\b", text):
                add(_read(block))
                ctes[rel] = f"{rel} AS (\n{_read(block)}\n)"

    add(body)
    return f"WITH {', '.join(ctes.values())}\n{body}" if ctes else body


def reference_sql(name: str) -> str:
    """The complete SQL statement for job ``name``."""
    return compose(_read(name), skip=name)
