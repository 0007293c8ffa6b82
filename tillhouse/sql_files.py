"""Load the DuckDB reference queries that tests use to verify the output of the built-in jobs.

Each package keeps its queries in a `sql` folder. They implement the business rules literally, without
optimization, and serve as an independent check on the Spark code.
"""

import re
from importlib.resources import files


def read_sql(name: str) -> str:
    """The statement `package/name`, such as `reports/holiday_impact`."""
    package, stem = name.split("/")
    return expand_sql_includes(
        files(f"tillhouse.{package}").joinpath("sql", f"{stem}.sql").read_text("utf-8")
    )


def expand_sql_includes(statement: str) -> str:
    """Replace each `{{package/name}}` placeholder with the SQL fragment it references."""
    return re.sub(r"\{\{(\w+/\w+)\}\}", lambda match: read_sql(match[1]), statement)
