"""Reference DuckDB SQL for jobs with an exactly reproducible result under the default settings.

Each statement lives in the ``sql`` directory next to its job and favors clarity over speed, using calendar joins,
self-joins and recursion. Tests compare its result with the job's output. A ``-- uses: a, b`` directive makes
``a.sql`` and ``b.sql`` available as CTEs with those names.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query, with dependencies as CTEs, over views named after the source tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statements()[cte_name]
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
