"""Reference SQL for the built-in jobs, in DuckDB's dialect.

Each package has one file per job in its ``sql`` directory. The SQL is written for clarity rather
than scale, and the tests compare every job's output against it. ``{{name}}`` includes the file of
that name as a subquery.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load statements by file stem, expanding includes. They query views named after the inputs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    files = {
        file.stem: file
        for directory in search_dirs
        for file in directory.rglob("*.sql")
    }

    def expand_includes(name: str) -> str:
        sql = files[name].read_text(encoding="utf-8")
        return _INCLUDE.sub(lambda match: f"(\n{expand_includes(match[1])})", sql)

    return {name: expand_includes(name) for name in files}
