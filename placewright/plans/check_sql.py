"""Independent reference queries in DuckDB SQL, used by the tests to verify job output.

Each query is stored next to its job's module as JOB.sql. It reads the data directory's tables by name and assumes
the default settings. A `{{name}}` placeholder expands to the contents of shared_sql/name.sql.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("shared_sql")


def load_check_sql(job: Callable) -> str | None:
    """Load a job's reference query. Return None for jobs without one (approximations and model output)."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_sql_includes(path) if path.exists() else None


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_expand_sql_includes(_SHARED_SQL_DIR / f'{match[1]}.sql')}\n)",
        sql,
    )
