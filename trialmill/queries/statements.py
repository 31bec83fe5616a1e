"""DuckDB SQL reference implementations of the queries, used to cross-check results.

Each file in `sql` is a single SELECT over the dataset's tables. It may also depend on other files,
which it declares on a line starting with `-- uses:`. An `alias=file` entry includes a file under a
different name, and the first file bound to an alias takes precedence. This lets the cleaning
statements, which read `raw_rows`, run against different inputs.
"""

import re
from importlib.resources import files

_SQL_DIR = files("trialmill.queries") / "sql"


def has_sql_statement(name: str) -> bool:
    """Return whether the query has a SQL reference implementation."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Build a self-contained SELECT for the query, with all its dependencies as CTEs."""
    sql_by_alias: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        alias = reference.split("=")[0]
        file_stem = reference.split("=")[-1]
        if alias not in sql_by_alias:
            sql = (_SQL_DIR / f"{file_stem}.sql").read_text(encoding="utf-8")
            for dependency in " ".join(
                re.findall(r"^-- uses:(.*)", sql, re.MULTILINE)
            ).split():
                add_cte(dependency)
            sql_by_alias[alias] = sql

    add_cte(name)
    ctes = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in sql_by_alias.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
