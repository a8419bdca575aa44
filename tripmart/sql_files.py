"""Reference SQL queries that define the expected job output.

Most jobs have a ``.sql`` file next to their code with an equivalent DuckDB query over the input
tables, not optimized for scale. The tests compare the job output with the query result.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\$\{([\w/]+)\}")


def load_sql(name: str) -> str:
    """Load the query ``package/file``, expanding each ``${package/file}`` into a subquery."""
    sql = (
        resources.files("tripmart").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", sql)
