"""DuckDB SQL that states, in the plainest way, what each query returns. The tests compare the two.

It expects each table and feed as a view of the same name. ``{{name}}`` stands for the statement in
``name.sql`` as a subquery; files that begin with an underscore are only used that way.
"""

import re
from importlib.resources import files


def get_query_sql(name: str) -> str:
    """The complete statement for the query function called ``name``."""
    text = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda part: f"(\n{get_query_sql(part[1])})", text)


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in names
        if name.endswith(".sql") and name[0] != "_"
    )
