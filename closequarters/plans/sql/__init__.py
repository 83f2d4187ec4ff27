"""Unoptimised DuckDB SQL reference implementations of the queries, used by the tests.

A statement's ``-- uses:`` directive lists its dependencies, which are included as CTEs. A directive
such as ``-- reports: completed_reports`` substitutes one statement for another throughout a query.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

_MACROS = {
    "as_mmsi": "if(regexp_full_match({0}, ' *[+-]?[0-9]+ *'), try_cast({0} AS BIGINT), NULL)",
    "as_number": (
        r"CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)? *')"
        " AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"
    ),
    "as_time": (
        "CASE WHEN strftime(try_strptime({0}, '%d/%m/%Y %H:%M:%S'), '%d/%m/%Y %H:%M:%S') = {0}"
        " AND {0} LIKE '__/__/____ __:__:__' AND {0} NOT LIKE '%/0000 %'"
        " THEN try_strptime({0}, '%d/%m/%Y %H:%M:%S') END"
    ),
    "great_circle_m": (
        "(2 * 6371000 * asin(sqrt(pow(sin(radians({2} - {0}) / 2), 2)"
        " + cos(radians({0})) * cos(radians({2})) * pow(sin(radians({3} - {1}) / 2), 2))))"
    ),
    "seconds": "date_diff('second', {0}, {1})",
}


def build_query(name: str, folder: Path = _SQL_DIR) -> str:
    """Build one query from ``<folder>/<name>.sql``, with dependency CTEs and expanded macros."""
    ctes: dict[str, str] = {}

    def read_sql(statement_name: str) -> str:
        path = folder / f"{statement_name}.sql"
        return (
            path if path.exists() else _SQL_DIR / f"{statement_name}.sql"
        ).read_text()

    def resolve_dependencies(sql: str) -> None:
        for dependency in _parse_directive("uses", sql):
            if dependency not in ctes:
                dependency_sql = read_sql(
                    *_parse_directive(dependency, main_sql) or [dependency]
                )
                resolve_dependencies(dependency_sql)
                ctes[dependency] = dependency_sql

    main_sql = read_sql(name)
    resolve_dependencies(main_sql)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in {**ctes, name: main_sql}.items()
    )
    return re.sub(
        rf"\b({'|'.join(_MACROS)})\(([^()]*)\)",
        lambda match: _MACROS[match[1]].format(*map(str.strip, match[2].split(","))),
        f"WITH {cte_definitions}\nSELECT * FROM {name}",
    )


def _parse_directive(directive: str, sql: str) -> list[str]:
    return [
        name
        for line in re.findall(rf"^-- {directive}: (.*)$", sql, re.M)
        for name in line.split(", ")
    ]
