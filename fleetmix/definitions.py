"""Reference DuckDB SQL for queries, loaded from the `.sql` file next to each query's code.

The statements are written for clarity, not scale, and are independent of the Spark code. The tests
compare the two. A statement can select from the input tables and from other statements by name.
`($name)` inlines another statement, with the caller's CTEs overriding any tables or statements of
the same name.
"""

import re
from collections.abc import Set
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _load_statements()


def build_sql_definition(name: str, overridden: Set[str] = frozenset()) -> str:
    """Build the query's SQL with its dependencies as CTEs, except those in `overridden`."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        sources = set(re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_statements()[current]))
        dependencies[current] = sorted(sources & _load_statements().keys() - overridden)
        pending.extend(
            source for source in dependencies[current] if source not in dependencies
        )
    ctes = (
        f"{cte} AS (\n{_expand_statement(cte)})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _expand_statement(name: str) -> str:
    statement = _load_statements()[name]
    local_ctes = set(re.findall(r"(\w+) AS \(", statement))
    return re.sub(
        r"(?<=\()\$(\w+)",
        lambda match: build_sql_definition(match[1], local_ctes),
        statement,
    )


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
