"""Reference implementations of the jobs in DuckDB SQL.

Each ``.sql`` file sits next to its job and is written for clarity rather than scale. The queries
are only used by tests to verify job output. A ``-- uses: a, b`` line declares dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _get_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _texts()[name], re.MULTILINE)
    direct_deps = match.group(1).split(", ") if match else []
    return list(
        dict.fromkeys(
            dep
            for direct in direct_deps
            for dep in (*_get_dependencies(direct), direct)
        )
    )


def build_statement(name: str) -> str:
    """Build the named statement as one query over the input tables, with dependencies as CTEs."""
    ctes = [
        f"{cte} as materialized (\n{_texts()[cte]})"
        for cte in (*_get_dependencies(name), name)
    ]
    return "with " + ",\n".join(ctes) + f"\nselect * from {name}"
