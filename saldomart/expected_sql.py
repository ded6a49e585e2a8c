"""DuckDB reference queries for the expected output of jobs run with default arguments.

The queries are written independently of the Spark plans and are not designed to scale; the tests
compare the results of both. Each is stored in the ``sql`` folder next to its job and reads the raw
tables by name. A query may also select from another SQL file by name, use ``_MACROS``, and write
``{name: table=other}`` to inline the query ``name`` with ``other`` substituted for ``table``.
"""

import re
from functools import cache
from pathlib import Path

# A query that starts with this comment covers only some of its job's columns or computes a bound.
_PARTIAL = "-- Partial:"

_TEXT = (
    r"nullif(regexp_replace(?, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '')"
)
_NUMBER = rf"regexp_extract({_TEXT}, '^[+-]{{0,1}}(\d+|\d+\.\d*|\.\d+)(|[eE][+-]{{0,1}}\d+)$')"
_DATE = rf"""[day for day in [[case
    when regexp_matches(t, '^\d{{4}}-\d\d-\d\d($|[T ])') then try_strptime(t[:10], '%Y-%m-%d')
    when regexp_full_match(t, '\d{{8}}') then try_strptime(t, '%Y%m%d')
    when regexp_full_match(t, '\d{{4}}-\d\d') then try_strptime(t, '%Y-%m')
    when regexp_full_match(t, '\d{{1,2}}[./]\d{{1,2}}[./]\d{{4}}')
        then try_strptime(replace(t, '.', '/'), ['%m/%d/%Y', '%d/%m/%Y'])
    end::date for t in [{_TEXT}]][1]] if year(day) between 1678 and 2261][1]"""

_MACROS = {
    "as_text": _TEXT,
    "as_amount": f"try_cast({_NUMBER} as decimal(18, 2))",
    "as_integer": f"try_cast(trunc(try_cast({_NUMBER} as decimal(38, 18))) as bigint)",
    "as_date": _DATE,
    "as_flag": f"(lower({_TEXT}) in ('true', '1', 'yes', 'ja', 'y'))",
    "first_field": "arg_min(value, field_no) filter (name in (?) and value is not null)",
    "percent_of_plan": """(sign(?) * (
        (abs(?) * 2000000 + abs(plan_amount) * 100)::hugeint
        // nullif(abs(plan_amount) * 200, 0)::hugeint
    )::decimal(30, 0) * 0.01)::decimal(28, 2)""",
    "total": "coalesce(sum(?), 0)::decimal(28, 2)",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_MACROS)})\(((?:[^()]|\([^()]*\))*)\)")
_TEMPLATE_CALL = re.compile(r"\{(\w+):([^}]*)\}")
_TABLE = re.compile(r"(?<=\bfrom |\bjoin )\w+")


def statement(name: str) -> str:
    """Return a self-contained SQL query for a job or an intermediate table."""
    return _MACRO_CALL.sub(
        lambda match: _MACROS[match[1]].replace("?", match[2]), _build_query(name, {})
    )


def names() -> set[str]:
    """Return the names of the jobs and intermediate tables that have a reference query."""
    return set(_load_sql_files())


def get_complete_query_names() -> set[str]:
    """Return the names of the queries that produce the full expected result."""
    return {
        name for name, sql in _load_sql_files().items() if not sql.startswith(_PARTIAL)
    }


def _build_query(name: str, substitutions: dict[str, str]) -> str:
    ctes: dict[str, str] = {}

    def resolve(query_name: str) -> str:
        sql = _load_sql_files()[query_name]
        template_inputs = [
            replacement
            for _, spec in _TEMPLATE_CALL.findall(sql)
            for replacement in _parse_substitutions(spec).values()
        ]
        for table in _TABLE.findall(sql) + template_inputs:
            if (
                table in _load_sql_files()
                and table not in ctes
                and table not in substitutions
            ):
                ctes[table] = resolve(table)
        sql = _TABLE.sub(lambda match: substitutions.get(match[0], match[0]), sql)
        return _TEMPLATE_CALL.sub(
            lambda match: f"({_build_query(match[1], _parse_substitutions(match[2]))})",
            sql,
        )

    main_query = resolve(name)
    cte_definitions = "".join(
        f"{cte_name} as (\n{sql}),\n" for cte_name, sql in ctes.items()
    )
    return f"with {cte_definitions}result as (\n{main_query})\nselect * from result"


def _parse_substitutions(spec: str) -> dict[str, str]:
    return dict(re.findall(r"(\w+)=(\w+)", spec))


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
