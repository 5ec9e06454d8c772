"""Reference implementations of the jobs in plain DuckDB SQL.

Each statement is stored next to its job as ``sql/<name>.sql`` and reads views named after the input tables. The
statements are not designed to scale. They serve as documentation and provide expected results for the tests.
"""

import re
from importlib.resources import files

_DEFAULT_PACKAGES = ("platbook.plans", "platbook.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str, *packages: str) -> str:
    """Load a SQL statement by name, inlining the dependencies on its ``-- uses:`` line as CTEs.

    Searches the given packages, or the parcel job packages by default.
    """
    for package in packages or _DEFAULT_PACKAGES:
        if (sql_file := files(package) / "sql" / f"{name}.sql").is_file():
            sql = sql_file.read_text(encoding="utf-8")
            dependencies = [
                dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
            ]
            ctes = ",\n".join(
                f"{dep} AS (\n{load_statement(dep, *packages)})" for dep in dependencies
            )
            return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n" if dependencies else sql
    raise KeyError(name)
