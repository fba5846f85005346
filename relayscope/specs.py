"""Reference queries in DuckDB SQL that define the expected output of each job.

Each statement has its own file in the ``sql`` folder next to the code it describes, and favors clarity over
performance. Tests compare job output against them; no job runs them. A statement may reference another by
its file name. ``$name(argument)`` expands to one of the macros below or to a whole statement, with the
argument substituted for each ``@``.
"""

import re
from functools import cache
from pathlib import Path

_DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_SQL_MACROS = {
    "present": "coalesce(@ NOT IN ('', 'null'), false)",
    "text": "(CASE WHEN @ NOT IN ('', 'null') THEN @ END)",
    "int": "(CASE WHEN regexp_full_match(@, ' *[+-]?[0-9]+ *') THEN try_cast(@ AS int) END)",
    **{
        dtype: f"(CASE WHEN regexp_full_match(@, {_DECIMAL_PATTERN}) AND isfinite({cast_expr}) THEN {cast_expr} END)"
        for dtype, cast_expr in (
            ("float", "try_cast(@ AS float)"),
            ("double", "try_cast(@ AS double)"),
        )
    },
    "event_time": "(CASE WHEN regexp_full_match(@, '[0-9]{13}') THEN epoch_ms(try_cast(@ AS bigint)) END)",
    "utc": "make_timestamp(epoch_us(@))",
}


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_spec(name: str) -> bool:
    return name in _load_statements()


def build_spec_sql(name: str) -> str:
    """Build a self-contained query over the input tables for the statement ``name``."""
    return with_definitions(_load_statements()[name])


def with_definitions(query: str) -> str:
    """Expand the macros in ``query`` and prepend the statements it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        sql = _expand_macros(sql)
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if has_spec(name) and name not in ctes:
                ctes[name] = (
                    f"{name} AS (\n{resolve_dependencies(_load_statements()[name])})"
                )
        return sql

    body = resolve_dependencies(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{body})" if ctes else body
    )


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        name, argument = match.groups()
        template = _SQL_MACROS.get(name) or f"(\n{_load_statements()[name]})"
        return template.replace("@", argument)

    return re.sub(r"\$(\w+)\(([^()]*)\)", expand_match, sql)
