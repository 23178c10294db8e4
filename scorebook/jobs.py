"""Job registry.

A job is a public function that takes the Spark session and a directory, handles its own I/O, and
returns a DataFrame. Every such function in the modules below is also exposed as a CLI command.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scorebook.models import forecasts, identity, ratings, styles
from scorebook.plans import (
    clean,
    corrections,
    dimensions,
    facts,
    formats,
    load,
    refresh,
    rekey,
    star,
)
from scorebook.quality import clean as clean_checks
from scorebook.quality import constraints
from scorebook.quality import star as star_checks
from scorebook.reports import (
    landing,
    lineage,
    players,
    raw,
    scorecards,
    sketches,
    squads,
    standings,
    teams,
)
from scorebook.reports import star as star_reports
from scorebook.streaming import consumers, ingest, live, scores

JOB_MODULES = (
    refresh,
    star,
    corrections,
    rekey,
    load,
    formats,
    clean,
    dimensions,
    facts,
    ingest,
    consumers,
    live,
    scores,
    constraints,
    clean_checks,
    star_checks,
    landing,
    raw,
    lineage,
    scorecards,
    squads,
    star_reports,
    players,
    teams,
    standings,
    sketches,
    ratings,
    identity,
    forecasts,
    styles,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and _is_job(member)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return "spark" in signature.parameters and signature.return_annotation is DataFrame
