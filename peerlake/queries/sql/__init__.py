"""Reference DuckDB SQL over the input tables for each deterministic query.

Tests compare the Spark jobs against these statements, which favour clarity over performance and
share no code with the jobs. `{{part a b}}` includes parts/part.sql with a as $1 and b as $2.
"""

import re
from importlib.resources import files

# Columns generated at runtime, which the reference SQL cannot reproduce.
COLUMNS_OMITTED_FROM_SQL = {
    "dim_asset": ["created_at"],
    "gold_daily_fact": ["last_updated"],
    "gold_fact_merge": ["last_updated"],
    "gold_order_fact": ["last_updated"],
    "review_csv_load": ["review_id", "created_at", "updated_at"],
}

_SQL_FOLDER = files(__name__)
_INCLUDE_PATTERN = re.compile(r"\{\{(.+?)\}\}")
_ARGUMENT_PATTERN = re.compile(r"\$(\d)")
_COMMENT_PATTERN = re.compile(r"^--.*\n", re.MULTILINE)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def render_sql(name: str) -> str:
    """Render a query's SQL template as a single SELECT statement."""
    return _expand_template(name)


def _expand_template(name: str, *args: str) -> str:
    sql = _COMMENT_PATTERN.sub(
        "", (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    ).strip()
    sql = _ARGUMENT_PATTERN.sub(lambda match: args[int(match[1]) - 1], sql)
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_template(*f"parts/{match[1]}".split()), sql
    )
