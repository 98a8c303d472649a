"""Reference DuckDB SQL that defines each job's output, with default settings, in terms of the source tables.

The queries live in a `sql` directory next to the jobs, and shared views live in `plans/sql/views`.
They favor readability over performance, and the tests validate every job against its query.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql_definition(job: Callable) -> bool:
    return _sql_file_path(job).is_file()


def load_sql_definition(job: Callable) -> str:
    return prepend_shared_views(_sql_file_path(job).read_text())


def prepend_shared_views(query: str) -> str:
    """Prepend the shared views that `query` depends on as CTEs, so that it only needs the source tables."""
    views_dir = files("blotter.plans") / "sql" / "views"
    views = {
        file.name.removesuffix(".sql"): file.read_text() for file in views_dir.iterdir()
    }
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", sql):
            if name in views and name not in ctes:
                collect_dependencies(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    collect_dependencies(query)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
        if ctes
        else query
    )


def _sql_file_path(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
