"""DuckDB reference queries that define each job's expected output, for validating Spark plans.

A job's query is stored next to its module as ``<job>.sql``. It favours obvious correctness over
speed, reads the tables as views of the same name, and may select from any other query by name.
Queries shared by several jobs are stored in this directory.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def has_query(name: str) -> bool:
    return name in _load_sql_files()


def build_query(name: str) -> str:
    """Build standalone SQL for the named query, with dependencies as CTEs in topological order."""
    queries = _load_sql_files()
    deps = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[current])
        deps[current] = [source for source in sources if source in queries]
        pending += [source for source in deps[current] if source not in deps]
    ctes = (
        f"{cte} AS (\n{queries[cte]})" for cte in TopologicalSorter(deps).static_order()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
