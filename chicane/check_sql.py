"""DuckDB reference queries that define the expected output of each job.

The queries live in a `check_sql` directory next to the corresponding jobs. They favour readability
over scalability and reference the raw tables by name. The tests compare each job's output with its query's.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load the SQL of every reference query, keyed by file name without the extension."""
    paths = sorted(Path(__file__).parent.glob("*/check_sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def check_sql(name: str) -> str:
    """Build the full query for `name`, including the queries it depends on as common table expressions."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[current])
        dependencies[current] = [table for table in tables if table in statements()]
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = [
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
