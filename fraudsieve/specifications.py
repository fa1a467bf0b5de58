"""Reference SQL definitions of the reports, in DuckDB's dialect.

Each report's ``.sql`` file sits next to its implementation and defines the expected result as
directly as possible, without optimizing for scale. The tests compare the two.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_specification(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained query over views named after the tables."""
    (sql_path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return with_shared_relations(sql_path.read_text(encoding="utf-8"))


def with_shared_relations(query: str) -> str:
    """Wrap a query so that it can reference the relations in ``shared_relations.sql``."""
    shared_sql = (_PACKAGE_DIR / "shared_relations.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"
