"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to compute expected results.

Each file in ``sql/`` is named after its query, implements the definition literally and is not designed to scale.
Statements reference each other by name. A prefix, as in ``delivered.vaccination_events``, selects another raw source.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_TABLE_NAME = re.compile(r"(?<=FROM |JOIN )(?:(\w+)\.)?(\w+)")

# Alternative raw sources that a statement can run against, keyed by prefix.
RAW_SOURCE_SQL = {
    "landed": "FROM bronze_{feed}",
    "delivered": "FROM raw_{feed} UNION ALL FROM bronze_{feed}",
    "before_2025": "FROM raw_{feed} WHERE _loaded_at < TIMESTAMP '2025-01-01'",
    "rolled_back": "FROM raw_{feed} WHERE _loaded_at::DATE <> DATE '2025-06-01'",
}

# Each incremental query must match the batch definition of the table it maintains.
INCREMENTAL_QUERY_DEFINITIONS = {
    "incremental_cleanse_patients": "silver_patients",
    "incremental_cleanse_providers": "silver_providers",
    "incremental_dedup": "silver_vaccinations",
    "incremental_enrich": "vaccination_events",
    "incremental_coverage": "coverage_by_state",
    "incremental_monthly_trends": "monthly_vaccination_trends",
    "incremental_provider_performance": "provider_performance",
    "incremental_quality_summary": "data_quality_summary",
    "incremental_milestones": "childhood_coverage_milestones",
    "continuous_refresh": "delivered.coverage_by_state",
}


def list_defined_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    query_names = [
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.is_file()
    ]
    return sorted([*query_names, *INCREMENTAL_QUERY_DEFINITIONS])


def macro_sql() -> str:
    """Return the SQL that creates the macros used by the definitions."""
    return _read_statement("macros")


def definition_sql(name: str) -> str:
    """Build a single statement over the ``raw_<feed>`` and ``landing_lines`` views, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    final_select = _resolve_dependencies(
        f"SELECT * FROM {INCREMENTAL_QUERY_DEFINITIONS.get(name, name)}", None, ctes
    )
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\n{final_select}"
    )


def _read_statement(name: str) -> str | None:
    candidates = (_SQL_FOLDER / f"{name}.sql", _SQL_FOLDER / "shared" / f"{name}.sql")
    return next((file.read_text() for file in candidates if file.is_file()), None)


def _resolve_dependencies(
    sql: str, default_source: str | None, ctes: dict[str, str]
) -> str:
    """Add the dependencies of ``sql`` to ``ctes`` and rewrite its table references. Unprefixed ones use ``default_source``."""

    def resolve_table(match: re.Match) -> str:
        source = match[1] or default_source
        name = match[2]
        cte_name = f"{source}_{name}" if source else name
        if statement := _read_statement(name):
            ctes.setdefault(cte_name, _resolve_dependencies(statement, source, ctes))
        elif source in RAW_SOURCE_SQL and name.startswith("raw_"):
            ctes.setdefault(
                cte_name,
                _resolve_dependencies(
                    RAW_SOURCE_SQL[source].format(feed=name.removeprefix("raw_")),
                    None,
                    ctes,
                ),
            )
        return cte_name if cte_name in ctes else match[0]

    return _TABLE_NAME.sub(resolve_table, sql)
