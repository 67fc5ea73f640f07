"""Reference DuckDB queries for cross-checking job results, written for clarity rather than scale.

``plans/sql/NAME.sql`` and ``streaming/sql/NAME.sql`` define the expected output of job NAME, using views
named after the source tables. A first-line directive such as ``-- with: a, b`` prepends the common table
expressions in ``plans/sql/common/a.sql`` and ``b.sql`` to the query.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_DIRECTIVE = "-- with:"


def _load_statement(path: Path) -> str:
    first_line, _, body = (sql := path.read_text()).partition("\n")
    if not first_line.startswith(_INCLUDE_DIRECTIVE):
        return sql
    names = (
        name.strip() for name in first_line.removeprefix(_INCLUDE_DIRECTIVE).split(",")
    )
    ctes = ",\n".join(
        (_PACKAGE_DIR / "plans/sql/common" / f"{name}.sql").read_text().strip()
        for name in names
    )
    return f"WITH RECURSIVE\n{ctes}\nSELECT * FROM (\n{body})"


def load_check_statements() -> dict[str, str]:
    """Load the reference query for every job that has one, keyed by job name."""
    paths = (
        path
        for folder in ("plans", "streaming")
        for path in sorted(_PACKAGE_DIR.glob(f"{folder}/sql/*.sql"))
    )
    return {path.stem: _load_statement(path) for path in paths}
