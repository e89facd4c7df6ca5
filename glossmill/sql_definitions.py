"""Load the reference DuckDB SQL that the tests compare query results against.

Each package keeps its definitions in its `sql` folder, one query per file, over views named after
the corpus tables. A file declares its dependencies in a line `-- uses: a, b`; `a as b` substitutes
`a` wherever a later file uses `b`.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = {
        file.stem: file
        for directory in search_dirs
        for file in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(source: str, alias: str) -> None:
        if alias in ctes:
            return
        statement = sql_files[source].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(statement):
            for dependency in line.split(", "):
                names = dependency.split(" as ")
                add_cte(names[0], names[-1])
        ctes[alias] = statement

    add_cte(name, name)
    clauses = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{body})" for alias, body in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
