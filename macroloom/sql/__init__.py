"""Reference SQL queries for the jobs, in DuckDB's dialect.

A job's query is stored next to its code as ``<job>.sql`` and reads the landed tables by name. It is
written for clarity rather than scale, and the tests check the job's output against it. Queries
include shared snippets from this directory with ``{{name}}``, or with ``{{name: text}}`` to
substitute text for ``$1``.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SNIPPET_PATTERN = re.compile(r"\{\{(\w+)(?:: ([^{}]+))?\}\}")


def get_job_sql(job: Callable, name: str | None = None) -> str | None:
    """Return the reference SQL for the job with its default options, or None if there is none.

    For a job with approximate results, ``name`` selects a query for the exact underlying values.
    """
    path = files(job.__module__.rpartition(".")[0]) / f"{name or job.__name__}.sql"
    return _expand_snippets(path.read_text("utf-8")) if path.is_file() else None


def _expand_snippets(sql: str) -> str:
    """Recursively replace each snippet placeholder with the snippet's text."""

    def render_snippet(match: re.Match) -> str:
        template = (files(__name__) / f"{match[1]}.sql").read_text("utf-8").strip()
        return _expand_snippets(template.replace("$1", match[2] or ""))

    return _SNIPPET_PATTERN.sub(render_snippet, sql)
