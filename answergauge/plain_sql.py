"""Reference SQL implementations of each query, in DuckDB's dialect.

Each package stores them in its ``sql`` folder, one file per result. They are short, not optimized for
scale, and share no code with the Spark jobs, so they serve as both documentation and test oracles.

A file references another as ``{name}``, or as ``{version.name}`` to run it against one of the snapshot
``VERSIONS``.
"""

import re
from pathlib import Path

from answergauge.sources.schemas import SOURCES

# Tables that replace the raw events, feedback, users and workspaces after deliveries are applied.
VERSIONS = {
    "appended": (
        "appended_events",
        "appended_feedback",
        "appended_users",
        "appended_workspaces",
    ),
    "upcoming": (
        "appended_events",
        "appended_feedback",
        "current_users",
        "current_workspaces",
    ),
    "merged": (
        "screened_events",
        "appended_feedback",
        "current_users",
        "current_workspaces",
    ),
}

_STATEMENT_REFERENCE = re.compile(r"\{(?:(\w+)\.)?(\w+)\}")
_RAW_TABLE = re.compile(rf"\braw_({'|'.join(SOURCES)})\b")


class SqlLibrary:
    """Registry of the SQL files in this package and any additional folders."""

    def __init__(self, *folders: Path):
        roots = (Path(__file__).parent, *folders)
        self._files = {
            path.stem: path for root in roots for path in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Return a self-contained statement with its dependencies included as common table expressions."""
        ctes: dict[str, str] = {}

        def register_cte(version: str | None, name: str) -> str:
            alias = f"{name}_when_{version}" if version else name
            if alias not in ctes:
                sql = self._files[name].read_text(encoding="utf-8")
                sql = _STATEMENT_REFERENCE.sub(
                    lambda match: register_cte(match[1] or version, match[2]), sql
                )
                if version:
                    replacements = dict(zip(SOURCES, VERSIONS[version]))
                    sql = _RAW_TABLE.sub(
                        lambda match: register_cte(None, replacements[match[1]]), sql
                    )
                ctes[alias] = sql
            return alias

        register_cte(None, name)
        cte_sql = ",\n".join(f"{alias} as (\n{sql})" for alias, sql in ctes.items())
        return f"with {cte_sql}\nselect * from {name}"
