"""Reference implementations in plain DuckDB SQL, used by the tests to verify the queries.

`<query>.sql` defines that query's expected result, over views named after the tables. A leading
`-- uses: a, b` directive includes `parts/a.sql` and `parts/b.sql` as common table expressions.
Scoring CTEs read from whichever earlier include was aliased as `<part> AS inputs`.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"\A\s*-- uses: (.*)\n")


def load_statements() -> dict[str, str]:
    """Load all available SQL statements with includes expanded, keyed by query name."""
    filenames = sorted(
        file.name for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        name.removesuffix(".sql"): expand_includes(_read_sql_file(name))
        for name in filenames
    }


def expand_includes(statement: str) -> str:
    """Prepend a statement's direct and transitive includes as CTEs."""
    ctes: dict[str, str] = {}
    body = _collect_includes(statement, ctes)
    if not ctes:
        return body
    cte_clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{body})"


def _collect_includes(statement: str, ctes: dict[str, str]) -> str:
    directive = _USES_PATTERN.match(statement)
    for include in directive[1].split(", ") if directive else []:
        part = include.split()[0]
        alias = include.split()[-1]
        if alias not in ctes:
            ctes[alias] = _collect_includes(_read_sql_file(f"parts/{part}.sql"), ctes)
    return _USES_PATTERN.sub("", statement)


def _read_sql_file(path: str) -> str:
    return files(__name__).joinpath(path).read_text(encoding="utf-8")
