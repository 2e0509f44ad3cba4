"""DuckDB reference queries for verifying the results of reports and jobs.

Each file holds the statement for the function of the same name. It extends the common table
expressions in ``history.sql``, and expects each table to be registered as a view of the same name.
"""

from importlib.resources import files


def common_ctes() -> str:
    """Return the ``WITH`` clause that every statement starts with."""
    return (files(__package__) / "history.sql").read_text("utf-8")


def build_statement(name: str) -> str:
    """Build the complete DuckDB statement for a report or job."""
    return common_ctes() + (files(__package__) / f"{name}.sql").read_text("utf-8")


def names() -> list[str]:
    """Return the sorted names of the reports and jobs that have a reference query."""
    stems = (
        file.name.removesuffix(".sql")
        for file in files(__package__).iterdir()
        if file.name.endswith(".sql")
    )
    return sorted(set(stems) - {"history"})
