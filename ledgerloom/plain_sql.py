"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in the `sql` folder next to the code that they describe. They are written for
clarity, not speed, and the tests compare the Spark jobs against them. A statement references input
tables by name, and other statements by file name after declaring them in a `-- uses:` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str, *extra_folders: Path) -> str:
    """Load `<name>.sql`, with its dependencies inlined as common table expressions."""
    folders = (Path(__file__).parent, *extra_folders)
    files = {path.stem: path for folder in folders for path in folder.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"
