"""Reference SQL statements, in DuckDB's dialect, that define the expected output of each job.

Each statement is stored in a ``sql`` directory next to its job, and the tests compare their results.
A statement can include another as a subquery with a ``{{name}}`` placeholder.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> set[str]:
    return {path.stem for path in _PACKAGE_DIR.rglob("*.sql")}


def load_statement(name: str, search_dir: Path = _PACKAGE_DIR) -> str:
    """Load the statement ``name`` from under ``search_dir`` and expand its subquery placeholders."""
    (path,) = search_dir.rglob(f"{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_statement(match[1])})",
        path.read_text(encoding="utf-8"),
    )
