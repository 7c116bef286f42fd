"""Registry of jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from rentmill.plans import (
    crawl,
    drift,
    extract,
    history,
    identity,
    market,
    models,
    publish,
    quality,
    staging,
    steps,
)
from rentmill.streaming import ingest, monitor

Job = Callable[..., DataFrame]

_MODULES = (
    publish,
    extract,
    crawl,
    staging,
    drift,
    ingest,
    monitor,
    quality,
    history,
    identity,
    market,
    models,
    steps,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference queries, keyed by job name.

    Each query is a naive implementation of a job with default settings over the input tables,
    stored in the ``sql`` directory next to the job. Tests compare job output against these queries.
    """
    sql_files = {
        name: resources.files(job.__module__.rpartition(".")[0]) / f"sql/{name}.sql"
        for name, job in JOBS.items()
    }
    return {
        name: with_shared_sql_definitions(file.read_text(encoding="utf-8"))
        for name, file in sql_files.items()
        if file.is_file()
    }


def with_shared_sql_definitions(query: str) -> str:
    """Prepend the shared definitions (sightings, snapshots, etc.) to a DuckDB query."""
    definitions = (resources.files("rentmill.plans") / "sql/terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{definitions}SELECT * FROM (\n{query})"
