"""Registry of built-in queries and their reference SQL.

A query is a public function taking ``(spark, data_dir)`` in one of the ``queries`` modules. If its
result can be specified exactly, a ``<query>.sql`` file next to the module provides a reference
implementation in DuckDB SQL, written for clarity rather than scale. Tests compare each query
against its reference SQL.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGE = Path(__file__).parent
_SQL_FILES = {path.stem: path for path in _PACKAGE.rglob("*.sql")}

# `{{name}}` includes another SQL file; `{{name: a; b}}` also substitutes its `$1` and `$2`.
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?::([^{}]+))?\}\}")


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover all query functions and return them keyed by name."""
    queries = {}
    for path in sorted(_PACKAGE.rglob("queries.py")):
        module = import_module(
            ".".join(path.relative_to(_PACKAGE.parent).with_suffix("").parts)
        )
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _SQL_FILES


def render_sql(name: str, *args: str) -> str:
    """Render the named SQL template as a self-contained statement over the input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for position, arg in enumerate(args, start=1):
        sql = sql.replace(f"${position}", f"({arg.strip()})")
    return _INCLUDE_PATTERN.sub(_included, sql)


def _included(mention: re.Match[str]) -> str:
    name, args = mention.groups()
    return f"({render_sql(name, *(args.split(';') if args else []))})"
