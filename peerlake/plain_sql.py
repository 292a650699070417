"""Reference SQL that defines each job's expected output with its default parameters.

The statements are stored next to the jobs, in `<package>/sql/<job>.sql`, and use DuckDB's dialect.
They favor clear correctness over performance, and the tests compare each job with its statement.
"""

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return all reference SQL statements, keyed by job name."""
    folders = [package / "sql" for package in files("peerlake").iterdir()]
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for sql_file in folder.iterdir()
    }
