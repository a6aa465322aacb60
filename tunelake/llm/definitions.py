"""Reference DuckDB SQL for the text queries that can be expressed in SQL."""

from pathlib import Path


def sql_definitions() -> dict[str, str]:
    """Return the reference SQL, keyed by the name of the `queries` function tested against it."""
    files = sorted(Path(__file__).parent.glob("sql/*.sql"))
    return {file.stem: file.read_text("utf-8") for file in files}
