"""Registry of jobs and their reference SQL.

A job is a function `run_<name>(spark, data_dir)` in `skytally.plans` or `skytally.streaming`. Jobs
that can be expressed in SQL have a `sql/<name>.sql` file next to their module. These queries target
DuckDB and favour readability over scalability. The tests check job output against them.
"""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skytally import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Discover all jobs and return them sorted by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith("run_") and member.__module__ == module_info.name:
                    jobs_by_name[name.removeprefix("run_")] = member
    return dict(sorted(jobs_by_name.items()))


@cache
def statements() -> dict[str, str]:
    """Return the contents of each SQL file by name. A query may reference another as a table."""
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in sorted(files)}


def defining_sql(name: str, cte_names: frozenset[str] = frozenset()) -> str:
    """Return the SQL for `name` with referenced queries inlined, so it reads only input tables.

    CTEs defined in a query's WITH clause stay in scope in the queries it references, so the same
    definition can be applied to a different delivery.
    """
    sql = statements()[name]
    cte_names |= set(re.findall(r"(\w+) AS \(", sql))

    def inline_reference(match: re.Match) -> str:
        is_statement = match[0] in statements() and match[0] not in cte_names
        return f"(\n{defining_sql(match[0], cte_names)})" if is_statement else match[0]

    return re.sub(r"(?<=FROM |JOIN )\w+", inline_reference, sql)
