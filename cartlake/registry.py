"""Job registry and lookup of each job's reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from cartlake.jobs import (
    behaviour,
    catalog,
    exports,
    graph,
    imports,
    models,
    orders,
    quality,
    recommendations,
    report_run,
    reports,
    sales,
    sessions,
    upkeep,
)
from cartlake.streaming import commerce, events, shoppers, trading

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    reports,
    report_run,
    exports,
    imports,
    catalog,
    behaviour,
    sessions,
    sales,
    graph,
    recommendations,
    orders,
    quality,
    upkeep,
    models,
)
_STREAM_MODULES = (events, shoppers, commerce, trading)
_SQL_FOLDERS = (files("cartlake.jobs") / "sql", files("cartlake.streaming") / "sql")

# Every public function defined in a job module is registered as a job.
JOBS: dict[str, Job] = {
    name: job
    for module in (*_BATCH_MODULES, *_STREAM_MODULES)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB query that computes a job's default output from the shop's tables, or None if there is none.

    The queries are as literal as possible and are not written to scale; the tests check the jobs against them. In a
    SQL file, `{{name}}` includes the query in `name.sql`.
    """
    for folder in _SQL_FOLDERS:
        if (file := folder / f"{name}.sql").is_file():
            return expand_sql_includes(file.read_text("utf-8"))
    return None


def expand_sql_includes(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the named reference query as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({get_reference_sql(match[1])})", sql
    )
