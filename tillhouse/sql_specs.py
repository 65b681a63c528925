"""Reference implementations of the queries in DuckDB SQL, which the tests use to compute expected results.

The statements live in ``sql`` directories next to the code they describe. A ``$name`` placeholder expands to the
statement of that name as a subquery. Statements refer to the loader's tables by name.
"""

import re
from pathlib import Path


def sql_spec(name: str, *extra_dirs: Path) -> str:
    """Load the named statement from this package or ``extra_dirs`` and recursively expand its placeholders."""
    search_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    (sql_file,) = (
        sql_dir / f"{name}.sql"
        for sql_dir in search_dirs
        if (sql_dir / f"{name}.sql").exists()
    )
    template = sql_file.read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z]\w+)",
        lambda match: f"(\n{sql_spec(match[1], *extra_dirs)})",
        template,
    )
