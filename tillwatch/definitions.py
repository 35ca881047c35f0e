"""Reference SQL definitions of the jobs, using the default settings.

Each definition is a DuckDB query in a `.sql` file next to its job. The queries are written for readability, not
scale, and the tests validate the Spark jobs against them. `${name}` expands to the query in `name.sql`.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a job has a SQL definition. Sampling, estimation and model jobs do not."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Return the named query with all placeholders expanded. It expects views named after the source tables."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {key: get_sql_definition(key) for key in template.get_identifiers()}
    )
