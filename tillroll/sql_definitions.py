"""Reference SQL definitions of the warehouse queries.

Each is named after its query and stored in a ``sql`` directory next to the query's code. They target DuckDB,
use the queries' default parameters and favor clarity over speed. The tests compare each query with its
reference SQL; the library itself never runs these statements.
"""

from pathlib import Path


def get_sql_definitions() -> dict[str, str]:
    """Return all reference SQL statements, keyed by query name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
