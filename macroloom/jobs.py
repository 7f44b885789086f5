"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from macroloom import streaming
from macroloom.plans import (
    archive,
    catalog,
    ingest,
    regional,
    requests,
    research,
    series,
    serving,
    tags,
    vintages,
)

JOB_MODULES = (
    ingest,
    vintages,
    series,
    catalog,
    tags,
    regional,
    archive,
    requests,
    serving,
    research,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
