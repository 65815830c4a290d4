"""Reference implementations of the jobs in DuckDB SQL, written for clarity rather than scale.

A file in ``sql`` can declare dependencies on its first line, e.g. ``-- uses: tidy_export``, and
then select from them.
"""

from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def _text(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the SQL of each transitive dependency by name, in topological order."""
    first_line = sql.partition("\n")[0]
    dependencies = {}
    for name in (
        first_line.removeprefix(_USES_DIRECTIVE).split()
        if first_line.startswith(_USES_DIRECTIVE)
        else ()
    ):
        dependencies |= _resolve_dependencies(_text(name)) | {name: _text(name)}
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Inline dependencies as CTEs to build a self-contained query over the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return inline_dependencies(_text(name))


def has_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()
