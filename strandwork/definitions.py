"""Reference implementations of the jobs in plain DuckDB SQL over a study's tables.

Each definition is named after its job and lives in the adjacent ``sql`` directory. It prioritises
clarity over performance: it documents the job, and the tests compare the two results.
"""

from importlib.resources import files

_PACKAGE = files(__package__)
_SQL_DIRS = (_PACKAGE / "jobs" / "sql", _PACKAGE / "streaming" / "sql")


def with_shared_ctes(query: str) -> str:
    """Build a complete statement by prepending the shared CTEs in ``terms.sql`` to a query."""
    return f"{(_PACKAGE / 'terms.sql').read_text()}\nSELECT * FROM (\n{query}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Load the reference SQL by job name, for every job that SQL can reproduce exactly."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text())
        for sql_dir in _SQL_DIRS
        for file in sorted(sql_dir.iterdir(), key=str)
    }
