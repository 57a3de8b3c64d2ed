"""Registry of jobs that run on a directory of stored tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crashlens.plans import (
    audits,
    clusters,
    ingestion,
    population_models,
    preparation,
    profiles,
    promotion,
    quality,
    sample_models,
    scoring,
    screens,
)
from crashlens.streaming import intake, joining, learning, monitors, upsert

_JOB_MODULES = (
    ingestion,
    audits,
    preparation,
    profiles,
    screens,
    sample_models,
    population_models,
    scoring,
    promotion,
    quality,
    clusters,
    intake,
    joining,
    upsert,
    monitors,
    learning,
)

# A job is any public function in these modules whose first parameters are (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}


def get_job_description(name: str) -> str:
    return inspect.getdoc(JOBS[name]).splitlines()[0]
