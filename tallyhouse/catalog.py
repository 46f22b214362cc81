"""Registry of all jobs, keyed by name."""

from collections.abc import Callable, Sequence
from importlib import import_module
from importlib.util import find_spec
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse import streaming
from tallyhouse.plans import (
    costs,
    customers,
    ingest,
    layout,
    markets,
    model_outputs,
    portfolio,
    quality,
    questions,
    refreshes,
    retrieval,
    shop,
    star,
    workload,
)

SUBJECTS = (
    *(ingest, star, markets, portfolio),
    *(shop, streaming, customers),
    *(costs, workload, refreshes),
    *(quality, layout),
    *(questions, model_outputs, retrieval),
)


def collect_jobs(subjects: Sequence[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported in each package's ``__all__``, keyed by name."""
    return {
        name: getattr(subject, name) for subject in subjects for name in subject.__all__
    }


JOBS = collect_jobs(SUBJECTS)


def _collect_sql_statements(subject: ModuleType) -> dict[str, str]:
    """Map job names to the matching upper-case constants in the package's ``sql`` module, if it has one."""
    module_name = f"{subject.__name__}.sql"
    constants = vars(import_module(module_name)) if find_spec(module_name) else {}
    return {
        name: constants[name.upper()]
        for name in subject.__all__
        if name.upper() in constants
    }


# DuckDB queries that reproduce a job's full result with default arguments, for jobs expressible in SQL.
SQL: dict[str, str] = {
    name: query
    for subject in SUBJECTS
    for name, query in _collect_sql_statements(subject).items()
}
